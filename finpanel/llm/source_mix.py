"""Mixing sources to target weights by Sainte-Laguë apportionment of token blocks."""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Where a word ends and white space begins: cuts a text into pieces of one word each.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def apportion(weights: list[float], seats: int) -> list[int]:
    """Sainte-Laguë: seats go to the highest quotients weight / (2 * own seats + 1).

    A divisor that gives out no seat too many is found by halving; the quotients decide
    on the seats that remain. Ties go to the earlier entry.
    """
    total = sum(weights)
    if total <= 0 or seats <= 0:
        return [0] * len(weights)

    def rounded(divisor: float) -> list[int]:
        return [math.floor(w / divisor + 0.5) for w in weights]

    low, high = 0.0, 2.0 * total
    while low < (middle := (low + high) / 2) < high and high - low > 1e-12 * high:
        low, high = (low, middle) if sum(rounded(middle)) <= seats else (middle, high)
    own = rounded(high)
    best = [(-w / (2 * n + 1), i) for i, (w, n) in enumerate(zip(weights, own, strict=True)) if w > 0]
    heapq.heapify(best)
    for _ in range(seats - sum(own)):
        i = best[0][1]
        own[i] += 1
        heapq.heapreplace(best, (-weights[i] / (2 * own[i] + 1), i))
    return own


def capped_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Shares of the total size by weight, none above `most` times its own size.

    What a source can't take is shared again among the others by weight.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * share > most * sizes[i]} or open_
        for i in full:
            targets[i] = min(weights[i] * share, float(most * sizes[i]))
            left -= targets[i]
        open_ -= full
    return targets


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(
    docs: DataFrame,
    cycle: tuple[float, ...] = (5.0, 2.0, 1.0),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most: int = 3,
    block_words: int = 64,
    shard_words: int = 4_000_000,
    seed: int = 11,
) -> DataFrame:
    """`docs` with a struct column `_mix` that says what the mix takes of each row.

    Sources in order of their names, null last, get the weights of `cycle` in turn and
    share the corpus' words by them, each at most `most` times its own size. A source's
    rows are dealt out to shards and lie there in seeded order, end to end. Blocks of
    `block_words` words are apportioned to sources, and a source's blocks to its shards.
    A shard takes its blocks from a seeded start on, round and round; so all but two
    documents of a shard are taken whole, and none more than `most` times.

    Fields of `_mix`: size, source_size, target, taken (words, repeats counted), passes
    (times taken whole), and two word ranges (from_1, to_1), (from_2, to_2) taken besides.
    Null and blank texts have size 0 and are never taken. Equal rows are taken on their own.
    The driver gets one row for each source.
    """
    spark = docs.sparkSession
    rows = docs.withColumn("_size", word_count(docs[text_col])).withColumn("_source", F.coalesce(F.concat(F.lit("="), docs[source_col]), F.lit("")))
    sizes = sorted((r for r in rows.groupBy("_source").agg(F.sum("_size").alias("size")).collect()), key=lambda r: (not r["_source"], r["_source"]))
    weights = [cycle[i % len(cycle)] for i in range(len(sizes))]
    targets = capped_targets([r["size"] for r in sizes], weights, most)
    blocks = apportion(targets, round(sum(r["size"] for r in sizes) / block_words))
    plan = spark.createDataFrame(
        [(r["_source"], r["size"], t, b, math.ceil(r["size"] / shard_words) or 1) for r, t, b in zip(sizes, targets, blocks, strict=True)],
        "_source string, source_size long, target double, blocks long, shards long",
    )

    order = F.xxhash64(F.lit(seed), id_col, text_col)
    # The plan has a row for each source, which the driver made; so no text moves for it.
    dealt = rows.join(F.broadcast(plan), "_source").withColumn("_order", order).withColumn("_shard", F.pmod("_order", "shards"))

    def deal_blocks(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("_shard")
        return shards.assign(quota=apportion(shards["size"].tolist(), int(shards["blocks"].iloc[0])))[["_source", "_shard", "quota"]]

    quotas = dealt.groupBy("_source", "_shard", "blocks").agg(F.sum("_size").alias("size")).groupBy("_source").applyInPandas(deal_blocks, "_source string, _shard long, quota long")
    both = dealt.join(quotas, ["_source", "_shard"])

    shard = Window.partitionBy("_source", "_shard")
    ends = F.sum("_size").over(shard.orderBy("_order", id_col).rowsBetween(Window.unboundedPreceding, 0))
    laid = both.withColumn("_end", ends).withColumn("_all", F.sum("_size").over(shard))
    total = F.least(F.col("quota") * block_words, F.col("_all") * most)
    start = F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), F.greatest(F.floor(F.col("_all") / block_words), F.lit(1))) * block_words
    part = laid.withColumn("_passes", F.when(F.col("_all") > 0, F.floor(total / F.col("_all"))).otherwise(0)).withColumn("_from", start)
    part = part.withColumn("_to", F.col("_from") + total - F.col("_passes") * F.col("_all"))

    begin = F.col("_end") - F.col("_size")

    def inside(position: Column) -> Column:
        return F.least(F.greatest(position - begin, F.lit(0)), F.col("_size"))

    # What runs over the shard's end goes on at its start.
    ranges = {"from_1": inside(F.lit(0)), "to_1": inside(F.col("_to") - F.col("_all")), "from_2": inside(F.col("_from")), "to_2": inside(F.col("_to"))}
    part = part.withColumns({f"_{k}": v.cast("long") for k, v in ranges.items()})
    taken = F.col("_passes") * F.col("_size") + F.col("_to_1") - F.col("_from_1") + F.col("_to_2") - F.col("_from_2")
    fields = {"size": F.col("_size"), "source_size": F.col("source_size"), "target": F.col("target"), "taken": taken, "passes": F.col("_passes")}
    fields |= {k: F.col(f"_{k}") for k in ranges}
    return part.select(*(part[c] for c in docs.columns), F.struct(*(v.alias(k) for k, v in fields.items())).alias("_mix"))


def mixed_documents(docs: DataFrame, text_col: str = "text", chars_col: str = "n_chars", **options) -> DataFrame:
    """The mix as rows with the columns of `docs`, a document once for each time it is taken.

    A document taken in part has just those words, with the white space between them, as
    its text, and `chars_col` tells the length of the text in each row.
    """
    rows = mix(docs, text_col=text_col, **options)
    m = rows["_mix"]
    ranges = F.concat(F.array_repeat(F.struct(F.lit(0).cast("long").alias("a"), m["size"].alias("b")), m["passes"].cast("int")), F.array(F.struct(m["from_1"].alias("a"), m["to_1"].alias("b")), F.struct(m["from_2"].alias("a"), m["to_2"].alias("b"))))
    each = rows.withColumn("_range", F.explode(F.filter(ranges, lambda r: r["b"] > r["a"])))
    a, b = each["_range"]["a"], each["_range"]["b"]
    words = F.array_join(F.slice(F.split(text_col, WORD_END), (a + 1).cast("int"), (b - a).cast("int")), "")
    text = F.when(b - a == each["_mix"]["size"], F.col(text_col)).otherwise(words)
    changed = {text_col: text} | ({chars_col: F.char_length(text).cast(docs.schema[chars_col].dataType)} if chars_col in docs.columns else {})
    return each.select(*(changed[c].alias(c) if c in changed else each[c] for c in docs.columns))
