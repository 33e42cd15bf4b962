"""The mended company dimension, filers it lacks, stored reports and the
inventory of a folder of downloads."""

from __future__ import annotations

from collections import defaultdict

from builders import company, fact, write_tables
from finpanel import jobs
from finpanel.operators import companies as company_rows
from finpanel.operators import quality, reports
from finpanel.sources import documents


def delivered() -> list[tuple]:
    """Made-up deliveries: repeats, other spellings, and ids that contradict themselves."""
    return [
        company("AAA", "0000000001", "Cost Leadership "), company("AAA", "0000000001", None, name="AAA company"),
        company("BBB", "0000000002", "focus"), company("BBB", "0000000002", "focus"),
        company("CCC", "0000000003"), company("CCC", "0000000004"),
        company("DDD", "0000000005"), company("DDD", "0000000005", "differentiation"),
        ("EEE", "Company EEE", "0000000006", None, None), ("aaa", "Other", "0000000007", "x", "differentiation"),
        (None, "Nameless", "0000000008", None, None),
    ]


def test_each_company_is_conformed_or_set_aside(spark):
    table = spark.createDataFrame(delivered(), "company_id string, company_name string, cik string, ticker string, strategy string")
    verdicts = company_rows.company_verdicts(table)
    dim = company_rows.conform_companies(verdicts)
    found = {r["company_id"]: r for r in dim.collect()}
    assert {k: r["strategy"] for k, r in found.items()} == {"AAA": "cost leadership", "BBB": None, "EEE": None, "aaa": "differentiation"}
    assert found["AAA"]["cik"] == "0000000001" and found["EEE"]["ticker"] is None
    aside = defaultdict(list)
    for r in company_rows.contradicting_companies(table, verdicts).collect():
        aside[r["company_id"]].append(r["reason"])
    assert aside == {"CCC": [company_rows.SEVERAL_FILERS] * 2, "DDD": [company_rows.SEVERAL_STRATEGIES] * 2, None: [company_rows.NO_ID]}
    checks = quality.quality_report(dim, jobs.fct_profitability(spark, write_tables(spark))).collect()
    assert all(r["failing"] == 0 for r in checks if r["check_name"].startswith("dim_company"))


def test_adding_a_company_removes_just_its_filer(spark):
    """Made-up facts of three filers, one of them known."""
    rows = [fact(f"000000000{i}", concept, "2020-01-01", "2020-03-31", v, filed) for i in (1, 2, 3) for concept, v, filed in (("Revenues", 1, "2020-05-01"), ("SalesRevenueNet", None, "2020-06-31"), ("Assets", 3, "2020-04-01"), ("Unmapped", 4, "2024-01-01"))]
    rows += [rows[4], fact("0000000002", "Revenues", None, None, 1, None, unit="EUR"), fact("0000000004", "Unmapped", None, None, 1)]

    def filers(known):
        folder = write_tables(spark, reported_facts=rows, companies=known)
        return {r["cik"]: (r["n_facts"], r["n_metrics"], str(r["last_filed"])) for r in jobs.unmatched_filers(spark, folder).collect()}

    known = [company("AAA", "0000000001")]
    assert filers(known) == {"0000000002": (4, 2, "2020-05-01"), "0000000003": (3, 2, "2020-05-01")}
    assert filers([*known, company("BBB", "0000000002")]) == {"0000000003": (3, 2, "2020-05-01")}


def test_stored_reports_are_those_of_their_queries(spark, sf0001):
    chosen = {"margin": "net_margin", "macro": "unemployment", "lo": 2015, "hi": 2020}
    first = jobs.publish_reports(spark, sf0001, **chosen).collect()
    counts = dict(map(tuple, jobs.publish_reports(spark, sf0001, **chosen).collect()))
    assert counts == dict(map(tuple, first)) and len(counts) == 6
    root = jobs.default_warehouse(spark, sf0001, "reports").root
    fact = reports.filter_year_range(jobs.fct_profitability(spark, sf0001), 2015, 2020)
    pairs = spark.read.parquet(f"{sf0001}/peer_pairs.parquet")
    expected = {
        "kpi_snapshot": jobs.kpi_snapshot(spark, sf0001, 2015, 2020),
        "macro_overlay": jobs.macro_overlay(spark, sf0001, "net_margin", "unemployment", 2015, 2020),
        "margin_gap": reports.pair_margins(fact, pairs, "net_margin"),
        "widest_margin_gap": reports.widest_margin_gap(reports.pair_margins(fact, pairs, "net_margin")),
        "margin_series": reports.margin_series(fact, "net_margin"),
        "revenue_billions": reports.revenue_billions(fact),
    }
    for name, report in expected.items():
        stored = spark.read.parquet(f"{root}/reports.db/{name}")
        assert stored.columns == report.columns
        assert counts[name] == stored.count()
        assert sorted(map(str, stored.collect())) == sorted(map(str, report.collect())), name


def test_queries_can_read_the_published_marts(spark, sf0001, scratch):
    from finpanel.plans import warehouse as wh

    target = wh.Warehouse(f"{scratch}/published")
    wh.build_warehouse(jobs.models(spark, sf0001), target, fail_on_check_failure=False)
    answer = jobs.adhoc_sql(spark, sf0001, published=target)
    assert "reported_facts" not in answer._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, answer.collect())) == sorted(map(str, jobs.adhoc_sql(spark, sf0001).collect()))


def test_inventory_tells_readable_files_from_others(spark, tmp_path):
    """Made-up downloads, most of them deliberately damaged."""
    facts = '\n {"facts": {"us-gaap": {"R": {"units": {"USD": [{"val": 1}, {"val": 1}], "EUR": [2]}}, "S": {}, "T": null}, "dei": {}}}\n'
    series = {
        "A B+%": ('{"observations": [1, null,\n {"a": 1}]}', True, 3), "none": ('{"observations": []}', True, 0), "other": ("{}", True, 0),
        "empty": ("", False, 0), "cut": ('{"observations": [3', False, 0), "more": ('{"observations": [3]} x', False, 0),
        "bracket": ('{"observations": [3]}]', False, 0), "brace": ('{"observations": [3]}}', False, 0), "two": ('{"observations": [3]}, {}', False, 0),
        "list": ('[{"observations": [3]}]', False, 0), "null": ("null", False, 0), "number": ('{"observations": [1.2.3]}', False, 0), "quotes": ("{'observations': [3]}", False, 0),
    }
    files = {f"series/{k}.json": v[0] for k, v in series.items()} | {"companyfacts/CIK0000000012.json": facts, "companyfacts/readme.json": "{}", "series/notes.txt": "x"}
    for path, body in files.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(body, encoding="utf-8")
    found = {r["path"]: tuple(r)[1:] for r in documents.landed_inventory(spark, str(tmp_path)).collect()}
    expected = {f"series/{k}.json": ("series", k, readable, n) for k, (_, readable, n) in series.items()}
    assert found == expected | {"companyfacts/CIK0000000012.json": ("companyfacts", "0000000012", True, 3)}
