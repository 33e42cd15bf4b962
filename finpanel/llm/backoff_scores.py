"""Stupid-backoff language-model scores of documents against the whole corpus.

N-gram counts lie in a table partitioned by the n-grams' hashes. Documents are dealt out to
blocks. A block sends each partition of the table the distinct n-grams it has, with their
counts; these are added up over all blocks, joined back to the block's n-grams, and summed
for each document.

The n-grams that a block sends to one partition travel as one packed row, a third as large
as a row for each. Blocks send no empty rows, so there are never more rows than n-grams,
however many blocks there are. An n-gram that half of the corpus repeats reaches its
partition once a block, not once a place.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTOR = np.uint64(0x9E3779B97F4A7C15)

# With 56 bits, one n-gram in 7,000 shares its hash with another once there are 10^13 of them.
HASH_BITS = 56


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers whose bits all depend on all bits of `x` (the last step of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A number for each byte; white space counts as nothing.
BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * FACTOR)
BYTES[[*b" \t\n\v\f\r"]] = 0


def packed(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, so that leading zeros lie together and compress."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word, A-Z in lower case."""
    values = BYTES[np.frombuffer(text.lower(), np.uint8)]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint64)
    values = values[starts[0] :]
    lengths = np.diff(starts, append=starts[0] + len(values))
    place = np.arange(len(values)) - np.repeat(starts - starts[0], lengths)
    powers = np.cumprod(np.full(lengths.max(), FACTOR))
    return mixed(np.add.reduceat(values * powers[place], starts - starts[0]))


class Grams:
    """The n-grams of some texts, one array for each order.

    hashes[n][i] is the hash of the n + 1 words that end at word i, where `whole[n]` says
    that all of them are in the word's own text.
    """

    def __init__(self, texts: list[bytes | None], order: int) -> None:
        words = [word_hashes(text or b"") for text in texts]
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.text = np.repeat(np.arange(len(texts), dtype=np.uint64), self.lengths)
        at = np.arange(len(self.text)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        first = np.concatenate([np.empty(0, np.uint64), *words])
        full = [first]
        for _ in range(1, order):
            full.append(mixed(np.roll(full[-1], 1) * FACTOR + first))
        self.hashes = [h >> np.uint64(64 - HASH_BITS) for h in full]
        self.whole = [at >= n for n in range(order)]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """All n-grams' hashes in ascending order, and their counts."""
        return np.unique(np.concatenate([h[w] for h, w in zip(self.hashes, self.whole, strict=True)]), return_counts=True)


def places_of(wanted: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each wanted hash stands among distinct ascending ones, which must contain it.

    Hashes are spread evenly, so their leading bits tell the place but for a few steps. That
    takes a tenth of a binary search's time.
    """
    bits = len(hashes).bit_length()
    shift = np.uint64(HASH_BITS - bits)
    before = np.concatenate([[0], np.cumsum(np.bincount((hashes >> shift).astype(np.int64), minlength=1 << bits))])
    places = before[(wanted >> shift).astype(np.int64)]
    early = np.flatnonzero(hashes[places] < wanted)
    while len(early):
        places[early] += 1
        early = early[hashes[places[early]] < wanted[early]]
    return places


def bucket_edges(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of so many equal ranges of hashes begins in a sorted array, and its end."""
    starts = np.array([(i << HASH_BITS) // buckets for i in range(buckets)], np.uint64)
    return np.append(np.searchsorted(hashes, starts), len(hashes))


def text_scores(grams: Grams, hashes: np.ndarray, totals: np.ndarray, corpus_words: int, backoff: float) -> np.ndarray:
    """Natural logarithm of the backoff scores, summed for each text.

    A text's own n-grams don't vouch for it: they are taken off the totals. A word that no
    other text has counts as if found once.
    """
    counts = []
    for h, whole in zip(grams.hashes, grams.whole, strict=True):
        found = totals[places_of(h[whole], hashes)]
        shared = found > 1
        own = mixed(h[whole][shared] + grams.text[whole][shared] * FACTOR) >> np.uint64(64 - HASH_BITS)
        distinct, number = np.unique(own, return_counts=True)
        found[shared] -= number[places_of(own, distinct)]
        found[~shared] = 0
        total = np.zeros(len(h), np.int64)
        total[whole] = found
        counts.append(total)
    score = np.log(np.maximum(counts[0], 1) / corpus_words)
    for n in range(1, len(counts)):
        context = np.roll(counts[n - 1], 1)
        seen = grams.whole[n] & (counts[n] > 0)
        longer = np.log(np.where(seen, counts[n], 1)) - np.log(np.where(seen, np.maximum(context, 1), 1))
        score = np.where(seen, longer, score + np.where(grams.whole[n], math.log(backoff), 0.0))
    return np.bincount(grams.text.astype(np.int64), score, len(grams.lengths))


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 3, backoff: float = 0.4, block_bytes: int = 12_000_000) -> DataFrame:
    """(id, n_words, log_score, mean_log_score) of every row of `docs`.

    The n-gram counts, up to `order` words, are those of all other rows. Words are runs
    between ASCII white space, A-Z in lower case. A text without words, null included, has
    a log_score of 0 and no mean. Repeated rows are documents of their own, which vouch for
    each other; ids are only passed on.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text")), F.sum(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")))).first()
    parts, corpus_words = max(1, math.ceil((size[0] or 0) / block_bytes)), max(size[1] or 0, 1)
    # The row's place among equal rows doesn't matter: equal texts in one block are counted like others.
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))

    def ask(block: pa.Table) -> pa.Table:
        hashes, counts = Grams(block["text"].to_pylist(), order).distinct()
        edges = bucket_edges(hashes, parts)
        rows = [
            {"block": block["block"][0].as_py(), "bucket": i, "hashes": packed(np.diff(hashes[a:b], prepend=np.uint64(0))), "counts": packed(counts[a:b].astype(np.uint64))}
            for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
            if b > a
        ]
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())]))

    def answer(bucket: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpacked(x.as_py()), dtype=np.uint64) for x in bucket["hashes"]]
        counts = np.concatenate([unpacked(x.as_py()) for x in bucket["counts"]])
        places = np.unique(np.concatenate(hashes), return_inverse=True)[1]
        totals = np.bincount(places, counts).astype(np.uint64)[places]
        ends = np.cumsum([len(h) for h in hashes])
        return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "totals": pa.array([packed(t) for t in np.split(totals, ends[:-1])], pa.binary())})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(block["text"].to_pylist(), order)
        in_order = answers.sort_by("bucket")["totals"].to_pylist()
        totals = np.concatenate([np.empty(0, np.uint64), *(unpacked(x) for x in in_order)]).astype(np.int64)
        found = text_scores(grams, grams.distinct()[0], totals, corpus_words, backoff)
        return pa.table({"id": block["id"], "n_words": grams.lengths, "log_score": found})

    asked = blocks.groupBy("block").applyInArrow(ask, "block long, bucket long, hashes binary, counts binary")
    answered = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, totals binary")
    scored = blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(score, "id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
