"""Groups spelling variants: each rare word with the frequent word that it is one letter away from."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm.exact_dedup import lower_ascii
from finpanel.llm.position_index import PositionIndex
from finpanel.llm.storage import stored

#: Index entries, four a word, that one group of the search gets on average.
GROUP_ENTRIES = 16_384


def vocabulary(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A-Z in lower case, and how often each occurs."""
    runs = F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(rf"[a-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for each of the distinct `words` (word, n) that has near ones.

    Near words differ by one inserted, deleted or replaced letter; form is the most frequent
    of them, the first in order among equals. If the longer of two near words has k letters,
    they agree in the first k // 2 or in the letters behind those, so words with such a part
    in common are searched together, over a bit-sliced index.
    """
    groups = max(1, math.ceil(4 * words.count() / GROUP_ENTRIES))
    size, length = F.col("size"), F.char_length("word")
    half = F.floor(size / 2).cast("int")
    sized = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("size"))
    # The letters behind the first half are counted from the end: the word may lack one of the others.
    ends = F.array(F.struct(F.lit(True).alias("front"), F.left("word", half).alias("part")), F.struct(F.lit(False).alias("front"), F.right("word", size - half).alias("part")))
    entries = sized.select("word", "n", "size", F.inline(ends)).withColumn("group", F.pmod(F.xxhash64("size", "front", "part"), F.lit(groups)))

    def search(group: pa.Table) -> pa.Table:
        words, counts = np.array(group["word"].to_pylist(), object), group["n"].to_numpy()
        sizes, front = group["size"].to_numpy(), group["front"].to_numpy()
        found = []
        for size in np.unique(sizes):
            for side in (True, False):
                own = np.flatnonzero((sizes == size) & (front == side))
                if len(own) < 2:
                    continue
                own = own[np.lexsort((words[own].astype(str), -counts[own]))]
                a, b = PositionIndex(words[own], int(size), side).pairs()
                best = np.full(len(own), len(own))
                np.minimum.at(best, a, b)
                some = np.unique(a)
                found.append((words[own[some]], np.bincount(a, minlength=len(own))[some], words[own[best[some]]], counts[own[best[some]]]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[]] * 4
        return pa.table({"word": pa.array(columns[0], pa.string()), "n_near": pa.array(columns[1], pa.int64()), "form": pa.array(columns[2], pa.string()), "form_n": pa.array(columns[3], pa.int64())})

    found = entries.drop("part").groupBy("group").applyInArrow(search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form"), F.col("form_n")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", "best.form_n")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for links (word, form) without circles: where following the links ends.

    Each pass follows all links twice as far.
    """
    links = stored(forms.toDF("word", "root"), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) for each frequent enough word of all texts.

    A word's form is its most frequent near word, if that occurs at least `times` as often as
    the word, else null. root follows the forms to the last, and is the word itself without
    one. n_near counts the near words. Null and empty texts have no words; repeated rows count
    each. A table without words gives no rows.
    """
    words = stored(vocabulary(docs, text_col, least_letters, least_count), "vocabulary")
    near = near_words(words)
    rare = F.col("form_n") >= times * F.col("n")
    formed = stored(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(rare, F.col("form")).alias("form"), F.when(rare, F.col("form_n")).alias("form_n")), "near-words")
    ends = roots(formed.where("form is not null").select("word", "form"))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
