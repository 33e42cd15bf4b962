"""What must hold for the screen on any text, whatever its verdict."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from finpanel.functions.sqltext import strip_code_fences, strip_sql_comments
from finpanel.operators.screening import screen_sql

# Made-up query texts: pieces of SQL, comments, quotes and white space in any order.
PIECES = ["select ", "With ", "from t ", "drop ", "Update", "(", "x1 ", "; ", "-- note", "/* c */", "/*", "*/", "'", "\n", "\t", "é "]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(23)
    made = {"".join(rng.choices(PIECES, k=rng.randint(1, 10))) for _ in range(1500)}
    return spark.createDataFrame([(t,) for t in sorted(made) if t.strip()], "sql_text string")


def verdicts_differ(texts, changed):
    both = screen_sql(texts.withColumn("changed", changed)).withColumnRenamed("reason", "before").drop("ok")
    return screen_sql(both, "changed").where(F.col("reason") != F.col("before")).collect()


def test_a_comment_at_the_end_changes_no_verdict(texts):
    assert not verdicts_differ(texts, F.concat("sql_text", F.lit("\n-- drop; it")))


def test_letter_case_changes_no_verdict(texts):
    assert not verdicts_differ(texts, F.upper("sql_text"))


def test_a_second_statement_is_always_refused(texts):
    more = screen_sql(texts.select(F.concat("sql_text", F.lit("\n; select 1")).alias("sql_text")))
    assert {r["reason"] for r in more.select("reason").distinct().collect()} == {"Multiple statements are not allowed."}


def test_a_fence_comes_off_whole(texts):
    fenced = F.concat(F.lit("```sql\n"), "sql_text", F.lit("\n```"))
    assert texts.where(strip_code_fences(fenced) != strip_code_fences(F.col("sql_text"))).count() == 0


def test_stripped_texts_hold_no_closed_comment(texts):
    stripped = texts.select(strip_sql_comments(F.col("sql_text")).alias("t"))
    assert stripped.where(F.col("t").contains("--")).count() == 0
