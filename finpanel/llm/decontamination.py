"""Finding benchmark items in documents, by comparing every item-sized window of words.

All steps are DataFrame operations:

1. Words are runs of letters and digits, in lower case; a shingle is a run of words.
2. A window similar to an item shares so much of the item's weight that it has at least one
   of the item's rarest shingles. Only documents with one of those are compared with it, so
   no match is missed.
3. Each place of a shingle in a document adds its weight to the windows that hold it. Running
   sums of these additions give the exact similarity of all windows, in time linear in the
   document's length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm.storage import stored

NO_WORD = r"[^\p{L}\p{N}]+"
#: How many short hashes of keys there are: a table of all of them fits in any task's memory.
SHORT_HASHES = 1 << 22


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD), lambda w: w != "")


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """`df` with a column that is worked out once a row, however often later lambdas refer to it.

    A plain projection would be merged into those lambdas and run for each element.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def shingles(tokens: str, length: int, make: Callable[[Column], Column]) -> Column:
    """`make` of every run of `length` tokens; fewer tokens make one run, none make none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - length + 1, F.lit(1)))
    return F.transform(F.when(F.size(tokens) > 0, starts).otherwise(F.array().cast("array<int>")), lambda i: make(F.slice(tokens, i, length)))


def weighed(tokens: Column) -> Column:
    """A shingle's hash, and its weight: as much as it has characters."""
    return F.struct(F.xxhash64(tokens).alias("shingle"), F.char_length(F.array_join(tokens, " ")).cast("long").alias("weight"))


def rarest(parts: DataFrame, least_similarity: float) -> DataFrame:
    """(item, shingle): so many of each item's rarest shingles that the others weigh too little for a match."""
    ranked = parts.join(parts.groupBy("shingle").agg(F.count("*").alias("n_items")), "shingle")
    before = F.sum("weight").over(Window.partitionBy("item").orderBy("n_items", "shingle").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("weight")
    # The small addition keeps rounding from leaving out a shingle.
    return ranked.withColumn("before", before).where(F.col("before") <= (1 - least_similarity + 1e-9) * F.col("item_weight")).select("item", "shingle")


def window_similarities(places: DataFrame) -> DataFrame:
    """(key, item, first_word, similarity) of all windows, from (key, item, item_weight, length, at, previous, weight, shared).

    A window is `length` shingles long, or shorter at the text's end. A shingle that it
    repeats counts once: at its first place in the window.
    """
    shared = F.when(F.col("shared"), F.col("weight")).otherwise(0)
    first = F.greatest(F.coalesce(F.col("previous") + 1, F.lit(0)), F.col("at") - F.col("length") + 1)
    enters = F.struct(first.alias("first_word"), F.col("weight").alias("own"), shared.alias("common"))
    leaves = F.struct((F.col("at") + 1).alias("first_word"), (-F.col("weight")).alias("own"), (-shared).alias("common"))
    changes = places.select("key", "item", "item_weight", F.inline(F.array(enters, leaves)))
    summed = changes.groupBy("key", "item", "item_weight", "first_word").agg(F.sum("own").alias("own"), F.sum("common").alias("common"))
    so_far = Window.partitionBy("key", "item").orderBy("first_word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = summed.select("key", "item", "item_weight", "first_word", F.sum("own").over(so_far).alias("own"), F.sum("common").over(so_far).alias("common"))
    return held.select("key", "item", "first_word", (F.col("common") / (F.col("own") + F.col("item_weight") - F.col("common"))).alias("similarity"))


def of_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of `texts` whose key is in `keys`, without a shuffle of all texts.

    Short hashes of the keys are few enough for every task, however many keys there are.
    They leave little more than the wanted rows, and these are compared by the whole key.
    """
    short = F.pmod(F.xxhash64("key"), F.lit(SHORT_HASHES)).cast("int").alias("short")
    likely = texts.select("*", short).join(F.broadcast(keys.select(short).distinct()), "short", "left_semi").drop("short")
    return likely.join(keys, "key", "left_semi")


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    least_similarity: float = 0.8,
) -> DataFrame:
    """(id, item_id, similarity, first_word): benchmark items that documents contain.

    A document contains an item if one of its windows of the item's length has a weighted
    Jaccard similarity of at least `least_similarity` with it, over distinct shingles. The
    best window counts. Rows of `docs` with the same id are one document each for matching,
    and one row in the result. Null and blank texts match nothing, nor do null item ids'
    texts get lost: their matches have a null item_id. Both tables may be empty.
    """
    worded = with_value(benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item_text")), "item_words", words(F.col("item_text"))).where(F.size("item_words") > 0)
    items = with_value(worded, "item", F.unhex(F.sha2(F.array_join("item_words", " "), 256)))
    length = F.greatest(F.size("item_words") - shingle_words + 1, F.lit(1))
    parts = with_value(items, "length", length).select("item", "length", F.inline(shingles("item_words", shingle_words, weighed))).distinct()
    sizes = parts.groupBy("item", "length").agg(F.sum("weight").alias("item_weight"))
    # Once it is stored its size is known, and documents aren't shuffled to meet a small benchmark.
    rare = stored(rarest(parts.join(sizes.drop("length"), "item"), least_similarity), "rare-shingles")

    texts = with_value(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("doc_text")), "key", F.unhex(F.sha2("doc_text", 256)))
    found = with_value(texts, "doc_words", words(F.col("doc_text"))).select("id", "key", F.explode(shingles("doc_words", shingle_words, F.xxhash64)).alias("shingle")).join(rare, "shingle")
    pairs = stored(found.select("id", "key", "item").distinct(), "benchmark-pairs")

    held = of_keys(texts.select("key", "doc_text"), pairs.select("key").distinct()).dropDuplicates(["key"])
    runs = with_value(held, "doc_words", words(F.col("doc_text"))).select("key", F.posexplode(shingles("doc_words", shingle_words, weighed)).alias("at", "run")).select("key", "at", "run.*")
    previous = F.lag("at").over(Window.partitionBy("key", "shingle").orderBy("at"))
    compared = runs.withColumn("previous", previous).join(pairs.select("key", "item").distinct(), "key").join(sizes, "item")
    places = compared.join(parts.select("item", "shingle", F.lit(True).alias("shared")), ["item", "shingle"], "left")

    similar = window_similarities(places).where(F.col("similarity") >= least_similarity)
    matches = pairs.join(similar, ["key", "item"]).join(items.select("item_id", "item").distinct(), "item")
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"))).alias("best")
    return matches.groupBy("id", "item_id").agg(best).select("id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of `docs` that contain no benchmark item, repeats included; all columns stay.

    Rows that share their id with a contaminated one go with it. A row without an id is
    told by its text, so it only goes if that contains an item.
    """
    own = F.coalesce(F.concat(F.lit("id "), F.col(id_col).cast("string")), F.concat(F.lit("text "), F.sha2(text_col, 256)))
    keyed = docs.withColumn("_row_key", own)
    found = benchmark_matches(keyed, benchmark, id_col="_row_key", text_col=text_col, **options).select(F.col("id").alias("_row_key")).distinct()
    return keyed.join(found, "_row_key", "left_anti").select(*docs.columns)
