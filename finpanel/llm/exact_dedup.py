"""Exact duplicates by 128-bit content hashes, with the texts of equal hashes compared."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.llm.storage import stored


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else as it was."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normal: Callable[[Column], Column] = lower_ascii,
    content_hash: Callable[[Column], Column] = md5_bytes,
    columns: tuple[str, ...] = (),
) -> DataFrame:
    """One row (id, keep_id, group_size, kept, text_sha256, then `columns` of `docs`) for each row of `docs`.

    Rows are in one group if `normal` gives the same text for them, null texts being empty.
    The row with the smallest or largest id, as `keep` says, stays. Only texts whose hash
    occurs again are compared, each once a task and group, and rows find their group by
    both digests; so a hash collision joins no groups and a frequent text gathers nowhere.

    Rows that repeat the id that stays are all kept. A null id never stands for others: its
    row is kept only if no row of the group has an id, and then keep_id is null.
    """
    text = normal(F.coalesce(F.col(text_col), F.lit("")))
    own = F.struct(F.col(id_col).alias("id"), *(F.col(c) for c in columns)).alias("own")
    rows = docs.select(own, text.alias("text")).withColumn("hash", content_hash(F.col("text")))
    prints = stored(rows.select("own", "hash", F.sha2("text", 256).alias("text_sha256")), "content-hashes")
    repeated = stored(prints.groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes")

    pick = {"smallest": F.min, "largest": F.max}[keep]
    alike = rows.join(repeated, "hash", "left_semi").groupBy("hash", "text").agg(pick("own.id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(alike.where("group_size > 1").select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "equal-texts")

    keep_id = F.when(F.col("group_size").isNull(), F.col("own.id")).otherwise(F.col("keep_id"))
    return prints.join(groups, ["hash", "text_sha256"], "left").select(
        "own.id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("own.id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
        *(F.col("own")[c].alias(c) for c in columns),
    )
