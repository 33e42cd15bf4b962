"""Logged queries grouped by what they ask, against a plain reading of the texts
character by character. All texts are made up."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from builders import write_tables
from finpanel import jobs
from finpanel.sources.tables import Inputs

DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ_"


def number_end(text: str, at: int) -> int:
    while at < len(text) and text[at] in DIGITS:
        at += 1
    return at


def literal_end(text: str, at: int) -> int | None:
    """Where the literal that opens at `at` ends, None if it never does."""
    at += 1
    while at < len(text):
        if text[at] == "'":
            if text[at + 1 : at + 2] != "'":
                return at + 1
            at += 1
        at += 1
    return None


def read(text: str) -> tuple:
    text, found, at = re.sub(r"(?s)--[^\n]*|/\*.*?\*/", " ", text), [], 0
    while at < len(text):
        c, end = text[at], at + 1
        if c == "'" and literal_end(text, at):
            end, token = literal_end(text, at), 0
        elif c in DIGITS:
            end, token = number_end(text, at), 0
            if text[end : end + 1] == "." and number_end(text, end + 1) > end + 1:
                end = number_end(text, end + 1)
        elif c in LETTERS or ord(c) > 127:
            while end < len(text) and (text[end] in LETTERS + DIGITS or ord(text[end]) > 127):
                end += 1
            token = "".join(x.lower() if x in LETTERS else x for x in text[at:end])
        else:
            token = c
        if c not in " \t\n\r":
            before = len(found)
            while before and found[before - 1] == ",":
                before -= 1
            if token == 0 and before < len(found) and before and found[before - 1] == 0:
                del found[before:]
            else:
                found.append(token)
        at = end
    while found and found[-1] == ";":
        found.pop()
    return tuple(found)


def expected(spark, folder: str) -> list[tuple]:
    texts = {r["query_id"]: r["clean_text"] for r in jobs.strip_code_fences(spark, folder).collect()}
    passed = {r["query_id"]: r["ok"] for r in jobs.screen_sql_log(spark, folder).collect()}
    groups = defaultdict(list)
    for r in Inputs(spark, folder).query_log.collect():
        if texts[r["query_id"]] is not None and (shape := read(texts[r["query_id"]])):
            groups[shape].append(r)
    return sorted((min(r["query_id"] for r in g), len(g), len({r["user_name"] for r in g}), sum(passed[r["query_id"]] for r in g)) for g in groups.values())


def found(spark, folder: str) -> list[tuple]:
    return sorted(map(tuple, jobs.recurring_questions(spark, folder).collect()))


TEXTS = [
    "SELECT a FROM t WHERE b = 1", "select A\nfrom T where b='x''y' ;;", "```sql\nSELECT a FROM t WHERE b = 2.50 -- note\n```", "select a from t where b = ?",
    "select a from t where b in (1, 2,3)", "select a from t where b in ('it''s')", "select a from t where b in (1 2)", "select a from t where b in (1,,2)",
    "select a0, 1 from t", "select a0, 1, 2 from t", "select a0 from t", "select 1a", "select 1 a", "select 1.", "select .5", "select . 7",
    "select 'open", "select ' open", "select 'a''b", "select É", "select é", "select é x1", "a\x0cb", "a b", "\U0001f600 x", "x ; y", "x;y;",
    None, "", " \n", ";", " ; ;", "-- only a comment", "/* a */ ;", "/* never closed", "'", "''", "'','',0",
    "select " + ", ".join(map(str, range(50_000))), "select '" + "''" * 50_000 + "'", "select " + "x" * 100_000,
]


def test_made_up_texts(spark):
    log = [(i, dt.datetime(2024, 1, 1), f"user{i % 3}", text) for i, text in enumerate(TEXTS)]
    folder = write_tables(spark, query_log=log)
    groups = found(spark, folder)
    assert groups == expected(spark, folder)
    # Screening reads the texts as logged: the second holds two semicolons, the third a code fence.
    assert groups[0] == (0, 3, 3, 1)
    assert sum(g[1] for g in groups) == len(TEXTS) - 7


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_logged_texts(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    groups = found(spark, folder)
    assert groups == expected(spark, folder)
    assert any(n > 1 for _, n, _, _ in groups)
