"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "reported_facts", "companies", "concept_tags", "series_catalog", "macro_observations",
    "landed_files", "peer_pairs", "query_log",
)


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, f"{float(v):.6e}"))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isnan(a) and math.isnan(b) or math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the SQL result ([] if equal)."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    problems = []
    if list(spark_df.columns) != names:
        problems.append(f"columns differ: spark={spark_df.columns} sql={names}")
        return problems
    if len(got) != len(expected):
        problems.append(f"row counts differ: spark={len(got)} sql={len(expected)}")
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        if len(g) != len(e) or not all(_same(a, b) for a, b in zip(g, e)):
            problems.append(f"row {i}: spark={g} sql={e}")
            if len(problems) > 5:
                break
    return problems
