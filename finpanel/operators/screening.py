"""Screening a table of logged SQL texts with column expressions.

The texts are never executed.  Each verdict is a pure function of one text,
so screening is a narrow projection: it scales with the log and never shuffles.
Only counting recurring questions does, after counting within each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.defaults import FORBIDDEN_SQL_WORDS
from finpanel.functions.sqltext import (
    REASON_OK,
    question_shape,
    reason_from_body,
    statement_body,
    strip_code_fences,
    strip_sql_comments,
)


def strip_code_fences_log(log: DataFrame) -> DataFrame:
    """(query_id, clean_text): texts without an accidental code fence."""
    return log.select("query_id", strip_code_fences(F.col("sql_text")).alias("clean_text"))


def strip_sql_comments_log(log: DataFrame) -> DataFrame:
    """(query_id, stripped_text): comments replaced by one space."""
    return log.select("query_id", strip_sql_comments(F.col("sql_text")).alias("stripped_text"))


def screen_sql(log: DataFrame, text_column: str = "sql_text", words=FORBIDDEN_SQL_WORDS) -> DataFrame:
    """Add `ok` and `reason`: the first screening rule a text breaks.  The
    cleaned body is its own projection, so each row strips comments once."""
    text = F.col(text_column)
    with_body = log.withColumn("_body", statement_body(text))
    reason = reason_from_body(text, F.col("_body"), words)
    return (
        with_body.withColumn("reason", reason)
        .withColumn("ok", F.col("reason") == F.lit(REASON_OK))
        .drop("_body")
    )


def screen_sql_log(log: DataFrame) -> DataFrame:
    """(query_id, ok, reason) for every logged text."""
    return screen_sql(log).select("query_id", "ok", "reason")


def recurring_questions(log: DataFrame) -> DataFrame:
    """Logged queries that ask the same with other values, as one row per
    question: its first query, how often and by how many users it was asked,
    and how many of its queries pass the screening.  Texts without content
    are left out."""
    asked = screen_sql(log).select(
        "query_id", "user_name", "ok", question_shape(strip_code_fences(F.col("sql_text"))).alias("question")
    )
    return (
        asked.where(F.col("question") != F.lit(""))
        .groupBy("question")
        .agg(
            F.min("query_id").alias("first_query_id"),
            F.count(F.lit(1)).alias("n_queries"),
            F.count_distinct("user_name").alias("n_users"),
            F.count_if("ok").alias("n_ok"),
        )
        .drop("question")
    )
