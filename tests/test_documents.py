"""Landed JSON documents: flattening, latest version per path, bad bodies,
and an exact round trip from flat facts to documents and back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import write_tables
from finpanel.operators.ingest import ingest_macro_series
from finpanel.sources import documents

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)

# Made-up documents for the tests.
DOC_OLD = '{"cik": 7, "facts": {"us-gaap": {"Revenues": {"units": {"USD": [{"start": "2020-01-01", "end": "2020-03-31", "val": 1, "fy": 2020}]}}}}}'
DOC_NEW = (
    '{"cik": 7, "facts": {"us-gaap": {"Revenues": {"units": {"USD": [{"end": "2020-03-31", "val": 2.5, "form": "10-Q"}],'
    ' "EUR": [{"end": "2020-03-31", "val": 3}]}}}, "dei": {"Shares": {"units": {"shares": [{"end": "2020-03-31", "val": 4}]}}}}}'
)
DOC_EMPTY = '{"cik": 8, "facts": {}}'
DOC_NO_ARRAY = '{"cik": 9, "facts": {"us-gaap": {"Revenues": {"units": {"USD": []}}}}}'
DOC_BROKEN = '{"cik": 10, "facts": {"us-gaap": {"Rev'
SERIES = '{"observations": [{"date": "2012-12-01", "value": "1"}, {"date": "2013-01-01", "value": "."}, {"date": "2013-13-01", "value": "2"}]}'
SERIES_EMPTY = '{"observations": []}'


def landed(spark):
    rows = [
        ("companyfacts/CIK0000000007.json", DOC_OLD, T0),
        ("companyfacts/CIK0000000007.json", DOC_NEW, T1),
        ("companyfacts/CIK0000000008.json", DOC_EMPTY, T0),
        ("companyfacts/CIK0000000009.json", DOC_NO_ARRAY, T0),
        ("companyfacts/CIK0000000010.json", DOC_BROKEN, T0),
        ("series/CPI1.json", SERIES, T0),
        ("series/RS1.json", SERIES_EMPTY, T0),
    ]
    return spark.createDataFrame(rows, "path string, body string, landed_at timestamp")


def test_flatten_company_facts_latest_version_only(spark):
    rows = documents.flatten_company_facts(landed(spark)).collect()
    assert sorted((r["cik"], r["unit"], r["val"]) for r in rows) == [("0000000007", "EUR", "3"), ("0000000007", "USD", "2.5")]
    usd = [r for r in rows if r["unit"] == "USD"][0]
    assert usd["start"] is None and usd["form"] == "10-Q" and usd["fy"] is None


def test_empty_and_broken_documents_give_no_rows_and_keep_schema(spark):
    only_bad = landed(spark).where(~F.col("path").contains("0000000007"))
    flat = documents.flatten_company_facts(only_bad)
    assert flat.count() == 0
    assert flat.columns == ["cik", "concept", "unit", "start", "end", "val", "fy", "fp", "form", "filed", "frame"]
    parsed = documents.parse_documents(documents.latest_documents(landed(spark), "companyfacts/"), documents.COMPANY_FACTS_SCHEMA)
    bad = documents.unparseable_documents(parsed).collect()
    assert [r["path"] for r in bad] == ["companyfacts/CIK0000000010.json"]


def test_series_flatten_and_ingest(spark):
    flat = documents.flatten_series_observations(landed(spark)).collect()
    assert sorted((r["series_id"], r["date"], r["value"]) for r in flat) == [
        ("CPI1", "2012-12-01", "1"), ("CPI1", "2013-01-01", "."), ("CPI1", "2013-13-01", "2")
    ]
    folder = write_tables(spark)
    catalog = spark.read.parquet(f"{folder}/series_catalog.parquet")
    got = ingest_macro_series(landed(spark), catalog).collect()
    assert [(r["series_id"], r["label"], r["date"], r["value"]) for r in got] == [("CPI1", "Consumer prices", "2013-01-01", ".")]


def test_documents_round_trip_the_raw_facts(spark, sf0001):
    """Group the raw facts of each filer into one document, land it, flatten
    it again: the flat rows come back exactly (integer values as text)."""
    raw = spark.read.parquet(f"{sf0001}/reported_facts.parquet").where(F.col("val").rlike(r"^-?[0-9]+$"))
    obs = F.struct("start", "end", "val", "accn", "fy", "fp", "form", "filed", "frame")
    by_unit = raw.groupBy("cik", "taxonomy", "concept", "unit").agg(F.collect_list(obs).alias("obs"))
    by_concept = by_unit.groupBy("cik", "taxonomy", "concept").agg(F.map_from_entries(F.collect_list(F.struct("unit", "obs"))).alias("units"))
    by_tax = by_concept.groupBy("cik", "taxonomy").agg(
        F.map_from_entries(F.collect_list(F.struct("concept", F.struct(F.col("units").alias("units"))))).alias("concepts")
    )
    docs = by_tax.groupBy("cik").agg(F.map_from_entries(F.collect_list(F.struct("taxonomy", "concepts"))).alias("facts"))
    body = F.regexp_replace(F.to_json(F.struct("facts")), r'"val":"(-?[0-9]+)"', '"val":$1')
    landed_docs = docs.select(F.concat(F.lit("companyfacts/CIK"), F.col("cik"), F.lit(".json")).alias("path"), body.alias("body"), F.lit(T0).alias("landed_at"))
    parsed = documents.parse_documents(documents.latest_documents(landed_docs, "companyfacts/"), documents.COMPANY_FACTS_SCHEMA)
    back = documents.flatten_facts(parsed).select("cik", "taxonomy", "concept", "unit", "start", "end", "val", "accn", "fy", "fp", "form", "filed", "frame")
    original = raw.where(F.col("cik").rlike(r"^[0-9]{10}$")).select(*back.columns)
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_scan_landed_folder_reads_documents_like_the_table(spark, sf0001, tmp_path):
    """Write the current documents as files, scan the folder, and flatten:
    the same observations come back as from the table."""
    table = spark.read.parquet(f"{sf0001}/landed_files.parquet")
    current = documents.latest_documents(table, "").select("path", "body").collect()
    for row in current:
        target = tmp_path / row["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(row["body"], encoding="utf-8")
    scanned = documents.scan_landed_folder(spark, str(tmp_path))
    assert sorted((r["path"], r["body"]) for r in scanned.select("path", "body").collect()) == sorted(
        (r["path"], r["body"]) for r in current
    )
    from_files = documents.flatten_company_facts(scanned)
    from_table = documents.flatten_company_facts(table)
    assert from_files.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_files).count() == 0
    series_files = documents.flatten_series_observations(scanned)
    series_table = documents.flatten_series_observations(table)
    assert series_files.exceptAll(series_table).count() == 0 and series_table.exceptAll(series_files).count() == 0


def fact_document(val: str, rest: str = "", end: str = "") -> str:
    return '{%s"facts": {"us-gaap": {"Revenues": {"units": {"USD": [{"end": "2020-03-31", "val": %s, "fy": "2020"}]}}}}}%s' % (rest, val, end)


def test_number_text_is_kept_and_only_whole_documents_count(spark):
    """Made-up documents: any number keeps its text, text fields in place of
    numbers do no harm, and a body that is not one document is set aside."""
    bodies = [fact_document(v, '"cik": "0000000001", ') for v in ("1.50", "12345678.25", "-1.5e3", "7")]
    broken = [fact_document("1", end=e) for e in (" more", "}", "]", "}]", fact_document("2"), ", " + fact_document("3"))]
    broken += [fact_document(v) for v in ("1.2.3", "12e", "007", "1.", "NaN", "- 1")] + ["", "{"]
    rows = [(f"companyfacts/CIK{i:010d}.json", b, dt.datetime(2024, 1, 1)) for i, b in enumerate(bodies + broken)]
    parsed = documents.parsed_company_facts(spark.createDataFrame(rows, "path string, body string, landed_at timestamp"))
    found = documents.company_fact_rows(parsed).orderBy("cik").collect()
    assert [(r["val"], r["fy"]) for r in found] == [(v, 2020) for v in ("1.50", "12345678.25", "-1.5e3", "7")]
    assert sorted(r["body"] for r in documents.unparseable_documents(parsed).collect()) == sorted(broken)
