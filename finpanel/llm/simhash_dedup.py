"""Near-duplicate groups of documents by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm import vantage_tree
from finpanel.llm.components import components
from finpanel.llm.storage import stored

HASH_SEED = 42
#: Distinct fingerprints that one task of the upper tree gets, before boundary copies.
SHARD_POINTS = 25_000


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set if more than half the shingles' hashes set it.

    Words are runs between ASCII white space, A-Z in lower case. Fewer words than a
    shingle has make one shingle; no word at all gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[start : start + 65_536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint's 64 bits are kept as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def near_links(points: DataFrame, radius: int, shard_points: int = SHARD_POINTS) -> DataFrame:
    """Links (high, low) that join all points (id, fingerprint) within `radius` bits.

    The upper tree deals the points out to shards, boundaries to several. Each shard
    compares its own points over a tree of its own and links each to the smallest id of
    its group there, so a dense group gives as many links as points, not as pairs.
    """
    levels = max(0, math.ceil(math.log2(max(points.count(), 1) / shard_points)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shard = vantage_tree.shards(batch.column(1).to_numpy().view(np.uint64), levels, radius)
            yield pa.RecordBatch.from_arrays([pa.array(shard), *(c.take(pa.array(rows)) for c in batch.columns)], ["shard", "id", "fingerprint"])

    def link(shard: pa.Table) -> pa.Table:
        ids = shard["id"].to_numpy()
        order = np.argsort(ids)
        ids, prints = ids[order], shard["fingerprint"].to_numpy()[order].view(np.uint64)
        low = ids[vantage_tree.groups(prints, radius)]
        return pa.table({"high": ids[ids > low], "low": low[ids > low]})

    dealt = points.select("id", "fingerprint").mapInArrow(deal, "shard long, id long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(link, "high long, low long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row (id, fingerprint, component_id) for each row of `docs`.

    Documents link if their fingerprints differ in at most `radius` bits; component_id is
    the smallest id reachable over links, the row's own included. Copies share one
    fingerprint and are compared once. Null, empty and blank texts have fingerprint 0 and
    link like any other. Repeated rows and ids keep their rows. A null id names no
    component: such a row has its group's smallest id, or null if the group has none.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    found = components(near_links(distinct.where("id is not null"), radius))
    named = distinct.join(found, distinct["id"] == found["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """`docs` with one document of each near-duplicate group, the one with the smallest id.

    All columns stay. Of rows equal in id and text one stays. Rows without an id stay
    unless another row has the same text.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    kept = found.where("id = component_id or id is null").select(F.col("id").alias("_kept_id")).distinct()
    stay = docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")
    return stay.withColumn("_same_text", F.xxhash64(text_col)).dropDuplicates([id_col, "_same_text"]).drop("_same_text")
