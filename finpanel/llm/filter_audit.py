"""What each filter of a cleaning chain removes, in every order that the filters can have."""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm.exact_dedup import exact_groups

WORDS = r"[^\x20\x09-\x0D]+"


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, first, end): the orders, by rank, in which a row that fails the mask's filters goes at that step.

    An order's lexicographic (Lehmer) rank puts orders with the same first filters side by
    side: a beginning of s filters covers (filters - s)! ranks. A row goes at the end of each
    beginning whose last filter, and no earlier one, it fails.
    """
    found = []
    for step in range(1, filters + 1):
        width = factorial(filters - step)
        for place, (*before, last) in enumerate(permutations(range(filters), step)):
            free = [f for f in range(filters) if f != last and f not in before]
            for others in range(1 << len(free)):
                mask = 1 << last | sum(1 << f for i, f in enumerate(free) if others >> i & 1)
                found.append((mask, step, place * width, (place + 1) * width))
    return found


def audit_orders(rows: DataFrame, filters: dict[str, Column], part: Column, losses: dict[str, Column]) -> DataFrame:
    """One row for each part, order of the filters and step, with what the step's filter does there.

    `filters` says by name where a row fails, `losses` which rows are worth counting apart;
    null counts as false in both. A filter removes the rows that fail it and are still there.

    Columns: part, filter_order (the filters' names in a row), step; kept (rows left after the
    step), removed, redundant (failing, but removed before), unique_fails (failing no other
    filter), one column for each of `losses` (removed rows of that kind), and shapley, what the
    filter removes over all orders. All orders are counted from one histogram of the parts'
    combinations of failures, which has at most 2 ** len(filters) rows a part; its rows add to
    difference arrays over the orders' ranks. A table without rows has no parts.
    """
    spark, names, n = rows.sparkSession, list(filters), len(filters)
    orders = factorial(n)
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    lost = {f"lost_{i}": F.count_if(F.coalesce(c, F.lit(False))) for i, c in enumerate(losses.values())}
    histogram = rows.groupBy(part.alias("part"), mask.alias("mask")).agg(F.count("*").alias("removed"), *(c.alias(k) for k, c in lost.items()))

    fails = F.array(*(F.sum(F.when(F.col("mask").bitwiseAND(1 << i) > 0, F.col("removed")).otherwise(0)) for i in range(n)))
    alone = F.array(*(F.sum(F.when(F.col("mask") == 1 << i, F.col("removed")).otherwise(0)) for i in range(n)))
    parts = histogram.groupBy("part").agg(F.sum("removed").alias("rows"), fails.alias("fails"), alone.alias("alone"))

    counted = ["removed", *lost]
    intervals = spark.createDataFrame(removal_intervals(n), "mask int, step int, first int, end int")
    at_ends = F.array(*(F.struct(F.col(at).alias("rank"), *((F.col(c) * sign).alias(c) for c in counted)) for at, sign in (("first", 1), ("end", -1))))
    differences = histogram.join(F.broadcast(intervals), "mask").select("part", "step", F.inline(at_ends)).groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in counted))

    steps = spark.createDataFrame([(rank, step, "".join(names[f] for f in order), order[step - 1]) for rank, order in enumerate(permutations(range(n))) for step in range(1, n + 1)], "rank int, step int, filter_order string, filter int")
    grid = parts.select("*", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("rank")).join(F.broadcast(steps), "rank")
    over_ranks = Window.partitionBy("part", "step").orderBy("rank")
    over_steps = Window.partitionBy("part", "rank").orderBy("step")
    summed = grid.join(differences, ["part", "step", "rank"], "left").withColumns({c: F.coalesce(F.sum(c).over(over_ranks), F.lit(0)) for c in counted})
    return summed.select(
        "part",
        "filter_order",
        "step",
        (F.col("rows") - F.sum("removed").over(over_steps)).alias("kept"),
        "removed",
        (F.get("fails", F.col("filter")) - F.col("removed")).alias("redundant"),
        F.get("alone", F.col("filter")).alias("unique_fails"),
        *(F.col(k).alias(name) for k, name in zip(lost, losses, strict=True)),
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def text_failures(text: Column) -> dict[str, Column]:
    """Where a text fails the filters on length, variety, capitals and symbols. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """The audit of five filters over documents, by language: those of `text_failures`, and E, a text that a smaller id has too.

    `labels` (doc_id, quality, toxic) tells which removed documents were good or toxic; of
    several labels of a document the greatest count. A null language is the part ''. Rows
    that repeat an id and its text count each, and none is the other's copy.
    """
    flags = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(part_col, F.lit("")).alias("part"), F.struct(*(c.alias(k) for k, c in text_failures(F.col(text_col)).items())).alias("fails"))
    rows = exact_groups(flags, "id", "text", normal=lambda text: text, columns=("part", "fails"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    filters = {k: F.col("fails")[k] for k in "ABCD"} | {"E": ~F.col("kept")}
    return audit_orders(rows.join(known, "id", "left"), filters, F.col("part"), {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})
