"""Small input tables built by tests, written as Parquet in a fresh folder.

All names, numbers and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

SCHEMAS = {
    "reported_facts": (
        "cik string, taxonomy string, concept string, unit string, start string, `end` string, val string, "
        "fy int, fp string, form string, filed string, frame string, accn string, landed_at timestamp"
    ),
    "companies": "company_id string, company_name string, cik string, ticker string, strategy string",
    "concept_tags": "concept string, metric string, priority int",
    "series_catalog": "series_id string, measure string, label string, frequency string, units string",
    "macro_observations": "series_id string, label string, date string, value string",
    "peer_pairs": "pair_id bigint, company_a string, company_b string",
    "query_log": "query_id bigint, submitted_at timestamp, user_name string, sql_text string",
    "landed_files": "path string, body string, landed_at timestamp",
}

# One concept per metric, plus a fallback revenue tag.
CONCEPT_TAGS = [
    ("Revenues", "revenue", 0),
    ("SalesRevenueNet", "revenue", 1),
    ("CostOfRevenue", "cost_of_revenue", 0),
    ("GrossProfit", "gross_profit", 0),
    ("OperatingIncomeLoss", "operating_income", 0),
    ("NetIncomeLoss", "net_income", 0),
    ("ProfitLoss", "net_income", 1),
    ("Assets", "assets", 0),
    ("Liabilities", "liabilities", 0),
]

CATALOG = [
    ("CPI1", "cpi", "Consumer prices", "M", "index"),
    ("RS1", "retail_sales", "Retail sales", "M", "usd"),
    ("CS1", "consumer_sentiment", "Sentiment", "M", "index"),
    ("UR1", "unemployment", "Unemployment", "M", "percent"),
    ("FF1", "fed_funds", "Policy rate", "D", "percent"),
]

LANDED = dt.datetime(2024, 1, 1)


def fact(cik, concept, start, end, val, filed="2022-01-01", unit="USD", taxonomy="us-gaap", form="10-Q", fy=2020, fp="Q1"):
    """A raw fact row; `val` may be given as a number."""
    text = None if val is None else (str(val) if not isinstance(val, str) else val)
    return (cik, taxonomy, concept, unit, start, end, text, fy, fp, form, filed, None, f"acc-{cik}", LANDED)


def company(cid, cik, strategy="cost leadership", name=None):
    return (cid, name or f"Company {cid}", cik, cid, strategy)


def write_tables(spark, folder: str | None = None, **tables) -> str:
    """Write each `name=rows` as `<folder>/<name>.parquet`; missing tables
    are written empty (concept tags and catalog default to the lists above)."""
    folder = folder or tempfile.mkdtemp(prefix="finpanel-data-")
    defaults = {"concept_tags": CONCEPT_TAGS, "series_catalog": CATALOG}
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, defaults.get(name, []))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
