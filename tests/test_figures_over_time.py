"""Value history, trailing-year sums, macro revisions, exact medians and
strategy durability against plain versions over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import CATALOG, company, fact, write_tables
from finpanel import jobs
from finpanel.operators import history, medians, panel
from finpanel.plans.models import Models
from finpanel.sources.tables import Inputs

QUARTERS = [("2020-01-01", "2020-03-31"), ("2020-04-01", "2020-06-30"), ("2020-07-01", "2020-09-30")]


def refiled_facts() -> list[tuple]:
    """Made-up filings: two revenue tags, refilings with and without a change, returning values, undated ones."""
    rng = random.Random(4)
    rows = []
    for cik in ("0000000001", "0000000002"):
        for start, end in QUARTERS:
            for _ in range(12):
                concept = rng.choice(["Revenues", "SalesRevenueNet", "NetIncomeLoss"])
                filed = rng.choice(["2020-05-01", "2020-05-02", "2020-08-01", "2021-02-03", "2021-02-04", None])
                rows.append(fact(cik, concept, start, end, rng.choice([10, 20, 30]), filed))
            rows.append(fact(cik, "Assets", None, end, rng.choice([5, 6]), rng.choice(["2020-05-01", "2021-02-03"])))
    return [*rows, *rows[:9], fact("0000000001", "Revenues", None, "2020-13-01", 1, "2020-05-01")]


@pytest.fixture(scope="module")
def refiled(spark):
    folder = write_tables(spark, reported_facts=refiled_facts(), companies=[company("AAA", "0000000001"), company("BBB", "0000000002")])
    return folder, Models(Inputs(spark, folder)).stg_sec_financials


def test_history_gives_what_resolution_gave_on_each_day(spark, refiled):
    folder, staged = refiled
    found = jobs.figure_history(spark, folder).checkpoint()
    for day in ("2020-04-30", "2020-05-01", "2020-05-02", "2020-07-31", "2020-08-01", "2021-02-03", "2021-02-04", "2026-01-01"):
        day = dt.date.fromisoformat(day)
        then = panel.panel_long_facts(staged.where(F.col("filed") <= F.lit(day)))
        known = history.known_on(found, day)
        assert sorted(map(str, known.collect())) == sorted(map(str, then.collect())), day


def test_history_has_no_gaps_and_no_row_without_a_change(refiled):
    figures = defaultdict(list)
    for r in history.figure_history(refiled[1]).collect():
        figures[r["company_id"], r["quarter_start"], r["metric"]].append((r["valid_from"], r["valid_to"], r["value"]))
    assert figures
    for stretches in figures.values():
        stretches.sort()
        assert stretches[-1][1] is None
        for (_, end, value), (start, _, following) in zip(stretches, stretches[1:]):
            assert end == start and value != following


def test_trailing_year_needs_four_quarters_and_derives_the_fourth(spark):
    """A made-up filer with no standalone fourth quarter; its second year misses a quarter."""
    cik, rows = "0000000001", []
    for year in (2020, 2021):
        for n, (start, end) in enumerate(QUARTERS, 1):
            if (year, n) != (2021, 2):
                start, end = start.replace("2020", str(year)), end.replace("2020", str(year))
                rows += [fact(cik, "Revenues", start, end, 100 * n), fact(cik, "CostOfRevenue", start, end, 60 * n), fact(cik, "NetIncomeLoss", start, end, n)]
        for concept, nine, whole in (("Revenues", 600, 1000), ("CostOfRevenue", 360, 600), ("NetIncomeLoss", 6, 10)):
            rows += [fact(cik, concept, f"{year}-01-01", f"{year}-09-30", nine), fact(cik, concept, f"{year}-01-01", f"{year}-12-31", whole)]
    folder = write_tables(spark, reported_facts=rows, companies=[company("AAA", cik)])
    found = {str(r["quarter_start"]): r for r in jobs.trailing_year_profitability(spark, folder).collect()}
    assert sorted(found) == ["2020-01-01", "2020-04-01", "2020-07-01", "2020-10-01", "2021-01-01", "2021-07-01", "2021-10-01"]
    assert [q for q, r in sorted(found.items()) if r["revenue"]] == ["2020-10-01", "2021-01-01"]
    last = found["2020-10-01"]
    assert (last["revenue"], last["gross_profit"], last["operating_income"], last["net_income"]) == (1000, 400, None, 10)
    assert (last["gross_margin"], last["operating_margin"], last["net_margin"]) == (0.4, None, 0.01)


def test_macro_revisions_compares_numbers_of_landed_series(spark):
    """Made-up downloads: one revised, one empty, one broken."""
    stored = [("CPI1", "a", "2020-01-01", "3.0"), ("CPI1", "a", "2020-02-01", "4"), ("CPI1", "a", "2020-02-01", "5"), ("CPI1", "a", "2020-03-01", "6"), ("CPI1", "a", "2020-13-01", "7"), ("RS1", "a", "2020-01-01", "1"), ("FF1", "a", "2020-01-01", "1")]
    landed_at = dt.datetime(2024, 1, 1)
    listed = ", ".join(f'{{"date": "{d}", "value": "{v}"}}' for d, v in [("2020-01-01", "3"), ("2020-02-01", "5.5"), ("2020-04-01", "8"), ("2020-05-01", "."), ("2020-06-01", None)])
    landed = [("series/CPI1.json", f'{{"observations": [{listed}]}}', landed_at), ("series/RS1.json", '{"observations": []}', landed_at), ("series/FF1.json", '{"observations": [', landed_at), ("series/NEW.json", '{"observations": [{"date": "2020-01-01", "value": "1"}]}', landed_at)]
    found = jobs.macro_revisions(spark, write_tables(spark, macro_observations=stored, landed_files=landed)).collect()
    assert sorted((r["series_id"], str(r["obs_date"]), r["stored_value"], r["landed_value"], r["change"]) for r in found) == [
        ("CPI1", "2020-02-01", 5.0, 5.5, "revised"),
        ("CPI1", "2020-03-01", 6.0, None, "removed"),
        ("CPI1", "2020-04-01", None, 8.0, "added"),
        ("NEW", "2020-01-01", None, 1.0, "added"),
    ]


def test_medians_are_exact_over_many_tasks(spark):
    rng = random.Random(2)
    groups = {("a", 1): [rng.gauss(0, 1) for _ in range(501)], ("a", 2): [rng.randint(0, 3) + 0.0 for _ in range(400)], (None, 1): [1.0, 2.0], (None, None): [7.0], ("b", 2): [0.0] * 90 + [5.0] * 90}
    rows = [(*k, v) for k, values in groups.items() for v in [*values, None]] + [("empty", 1, None)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "name string, number int, value double").repartition(6)
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalescing)
    spark.conf.set(coalescing, "false")  # small rows would share one task
    try:
        found = {(r["name"], r["number"]): r["median"] for r in medians.exact_medians(table, ["name", "number"], "value").collect()}
    finally:
        spark.conf.set(coalescing, before)
    assert found == pytest.approx({k: statistics.median(v) for k, v in groups.items()})


def test_durability_splits_quarters_by_phase_and_counts_companies(spark):
    """Two made-up companies of one strategy, written differently, while prices rise, then fall."""
    prices = {"2019": [10, 10, 10], "2020": [11, 9, 10]}
    macro = [("CPI1", "x", f"{year}-{m}-15", str(v)) for year, values in prices.items() for m, v in zip(("02", "05", "08"), values)]
    margins = {"0000000001": [10, 30, 50], "0000000002": [20, 40, 70], "0000000003": [5, 5, 5]}
    rows = [fact(cik, concept, start, end, v) for cik, values in margins.items() for (start, end), m in zip(QUARTERS, values) for concept, v in (("Revenues", 100), ("OperatingIncomeLoss", m))]
    rows.append(fact("0000000001", "Revenues", "2019-01-01", "2019-03-31", 100))
    rows.append(fact("0000000001", "OperatingIncomeLoss", "2019-01-01", "2019-03-31", 90))
    companies = [company("AAA", "0000000001", "Differentiation "), company("BBB", "0000000002", "differentiation"), company("CCC", "0000000003", None)]
    folder = write_tables(spark, reported_facts=rows, companies=companies, macro_observations=macro, series_catalog=CATALOG)
    found = {(r["strategy"], r["phase"]): tuple(r)[2:] for r in jobs.strategy_durability(spark, folder).collect()}
    assert found == {
        ("differentiation", "rising"): (2, 2, pytest.approx(0.15), None),
        ("differentiation", "falling"): (2, 2, pytest.approx(0.35), None),
        ("differentiation", "flat"): (2, 2, pytest.approx(0.6), None),
        ("differentiation", "unknown"): (1, 1, pytest.approx(0.9), None),
        (None, "rising"): (1, 1, pytest.approx(0.05), None),
        (None, "falling"): (1, 1, pytest.approx(0.05), None),
        (None, "flat"): (1, 1, pytest.approx(0.05), None),
    }
    whole = {(r["strategy"], r["phase"]): tuple(r)[2:] for r in jobs.strategy_durability(spark, folder, macro="unemployment", lo=2020).collect()}
    swings = [statistics.stdev([0.1, 0.3, 0.5]), statistics.stdev([0.2, 0.4, 0.7])]
    assert whole["differentiation", "unknown"] == (2, 6, pytest.approx(0.35), pytest.approx(statistics.mean(swings)))
    assert whole[None, "unknown"] == (1, 3, pytest.approx(0.05), pytest.approx(0))
