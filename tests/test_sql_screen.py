"""Screening rules, code fences and comment stripping on made-up query texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from finpanel.functions.sqltext import strip_code_fences, strip_sql_comments
from finpanel.operators.screening import screen_sql

EMPTY = "Empty query."
MULTIPLE = "Multiple statements are not allowed."
START = "Query must start with SELECT or WITH."

FENCED = "```sql\nSELECT 1\n```"

CASES = [
    ("with totals as (select 1 as n) select n from totals ;", "ok"),
    ("VALUES (1)", START),
    ("select 1 ; -- and then\n select 2", MULTIPLE),
    ("select vacuum, attach, load", "Forbidden keyword(s): attach, load, vacuum."),
    ("values (1); vacuum", MULTIPLE),
    ("vacuum", START),
    (None, EMPTY),
    ("/* delete */ select created_at from t", "ok"),
    ("SELECT replace(a, 'x', 'y') FROM t", "Forbidden keyword(s): replace."),
    ("SELECT ';'", MULTIPLE),
    ("SELECT a FROM t;;", MULTIPLE),
    ("-- only a comment", START),
    ("(SELECT 1)", START),
    ("SELECT set1 FROM t", "Forbidden keyword(s): set."),
    ("SELECT set FROM t", "Forbidden keyword(s): set."),
    (FENCED, START),
    (" 　\n", EMPTY),
    ("\r\n  SELECT Drop_Table, DROP FROM t ;  \r\n", "Forbidden keyword(s): drop."),
    ("select '--' ; drop", "ok"),
    ("SELECT 1 /* unclosed", "ok"),
    ("SELECT 1 /* a */ ; /* b */", "ok"),
    ("WITHIN_GROUP", "ok"),
    ("SeLeCt CREATE, Insert, insert FROM t", "Forbidden keyword(s): create, insert."),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(i, text) for i, (text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "query_id bigint, sql_text string")
    return {r["query_id"]: (r["ok"], r["reason"]) for r in screen_sql(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_screen_case(verdicts, i):
    text, reason = CASES[i]
    assert verdicts[i] == (reason == "ok", reason), text


def test_fenced_query_passes_after_fence_removal(spark):
    df = spark.createDataFrame([(1, FENCED)], "query_id bigint, sql_text string")
    cleaned = df.select("query_id", strip_code_fences(F.col("sql_text")).alias("sql_text"))
    assert cleaned.first()["sql_text"] == "SELECT 1"
    assert screen_sql(cleaned).first()["reason"] == "ok"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("  ```SQL\nselect 2\n```  ", "select 2"),
        ("```select 3```", "select 3"),
        ("```sql select 4```", "sql select 4"),
        ("\tSELECT 5 \r\n", "SELECT 5"),
        ("``` \nsqlish\nselect 6\n```", "sqlish\nselect 6"),
        (None, None),
    ],
)
def test_strip_code_fences(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strip_code_fences(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a -- x\nb", "a  \nb"),
        ("a /* x\n y */ b", "a   b"),
        ("a /* x -- y */ b -- z", "a   b  "),
        ("a -- /* x\nb */ c", "a  \nb */ c"),
        ("a /* open", "a /* open"),
        ("'--' x", "' "),
        (None, None),
    ],
)
def test_strip_sql_comments(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strip_sql_comments(F.col("t"))).first()[0] == expected
