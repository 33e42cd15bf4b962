"""A hand-worked example through the whole chain: resolution, periods,
pivot, derived gross profit, margins, row-based YoY, macro join and reports.
Made-up companies A, B and Z (Z is missing from the dimension)."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import company, fact, write_tables
from finpanel import jobs
from finpanel.operators import quality, reports
from finpanel.plans.models import Models
from finpanel.sources.tables import Inputs

A, B, Z = "0000000001", "0000000002", "0000000026"

FACTS = [
    fact(A, "SalesRevenueNet", "2020-02-01", "2020-04-30", 90, filed="2021-06-01"),
    fact(A, "Revenues", "2020-02-01", "2020-04-30", 98, filed="2020-06-01"),
    fact(A, "Revenues", "2020-02-01", "2020-04-30", 100, filed="2021-05-01"),
    fact(A, "CostOfRevenue", "2020-02-01", "2020-04-30", 75),
    fact(A, "OperatingIncomeLoss", "2020-02-01", "2020-04-30", 5),
    fact(A, "NetIncomeLoss", "2020-02-01", "2020-04-30", 3),
    fact(A, "Assets", None, "2020-04-30", 400),
    fact(A, "Revenues", "2020-05-01", "2020-07-31", 110),
    fact(A, "CostOfRevenue", "2020-05-01", "2020-07-31", 80),
    fact(A, "GrossProfit", "2020-05-01", "2020-07-31", 33),
    fact(A, "Revenues", "2020-02-01", "2020-07-31", 210),
    fact(A, "Revenues", "2020-08-01", "2020-10-31", 0),
    fact(A, "OperatingIncomeLoss", "2020-08-01", "2020-10-31", -2),
    fact(A, "Revenues", "2020-02-01", "2021-01-31", 350),
    fact(A, "Assets", None, "2021-01-31", 420),
    fact(A, "Revenues", "2021-02-01", "2021-04-30", 120),
    fact(A, "Revenues", "2021-08-01", "2021-10-31", 143),
    fact(B, "Revenues", "2020-02-02", "2020-05-02", 50),
    fact(B, "GrossProfit", "2020-02-02", "2020-05-02", 15),
    fact(B, "Revenues", "2020-05-03", "2020-08-01", 60),
    fact(B, "GrossProfit", "2020-05-03", "2020-08-01", 12),
    fact(Z, "Revenues", "2020-02-01", "2020-04-30", 10),
]

MACRO = [
    ("CPI1", "Consumer prices", "2020-04-01", "100"),
    ("CPI1", "Consumer prices", "2020-05-01", "."),
    ("CPI1", "Consumer prices", "2020-06-01", "104"),
]

EXPECTED = {
    # id: (revenue, gross_profit, assets, gross_margin, operating_margin, net_margin, revenue_yoy, cpi)
    "A-2020-04-01": (100, 25, 400, 0.25, 0.05, 0.03, None, 102),
    "A-2020-07-01": (110, 33, None, 0.30, None, None, None, None),
    "A-2020-10-01": (0, None, None, None, None, None, None, None),
    "A-2021-01-01": (None, None, 420, None, None, None, None, None),
    "A-2021-04-01": (120, None, None, None, None, None, 0.20, None),
    "A-2021-10-01": (143, None, None, None, None, None, 0.30, None),
    "B-2020-04-01": (50, 15, None, 0.30, None, None, None, 102),
    "B-2020-07-01": (60, 12, None, 0.20, None, None, None, None),
}

COLUMNS = ("revenue", "gross_profit", "assets", "gross_margin", "operating_margin", "net_margin", "revenue_yoy", "cpi")


@pytest.fixture(scope="module")
def golden(spark):
    folder = write_tables(
        spark,
        reported_facts=FACTS,
        companies=[company("A", A), company("B", B, "differentiation")],
        macro_observations=MACRO,
        peer_pairs=[(1, "A", "B")],
    )
    return folder, Models(Inputs(spark, folder))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-12


def test_fact_matches_hand_worked_values(golden):
    _, m = golden
    rows = {r["profitability_id"]: r for r in m.fct_profitability.collect()}
    assert set(rows) == set(EXPECTED)
    for key, values in EXPECTED.items():
        got = tuple(rows[key][c] for c in COLUMNS)
        assert all(_close(g, e) for g, e in zip(got, values)), (key, got, values)


def test_unknown_filer_never_reaches_panel_or_fact(golden):
    _, m = golden
    assert {r["company_id"] for r in m.int_quarterly_metrics.collect()} == {"A", "B"}
    rel = {r["target"]: r["failing"] for r in quality.check_relationships(m.fct_profitability, m.int_quarterly_metrics, m.dim_company).collect()}
    assert rel == {"fct_profitability.company_id": 0, "int_quarterly_metrics.company_id": 0}


def test_relationship_check_counts_unknown_and_null_ids(golden, spark):
    _, m = golden
    panel = spark.createDataFrame([("A",), ("Z",), (None,)], "company_id string")
    assert quality.relationship_violations(panel, m.dim_company, "company_id").first()["failing"] == 2


def test_gross_margin_gap_and_widest(golden):
    _, m = golden
    pairs = m.inputs.peer_pairs
    gaps = {r["quarter_start"]: r["margin_gap"] for r in reports.pair_margins(m.fct_profitability, pairs, "gross_margin").collect()}
    assert set(gaps) == {dt.date(2020, 4, 1), dt.date(2020, 7, 1)}
    assert _close(gaps[dt.date(2020, 4, 1)], -0.05) or abs(gaps[dt.date(2020, 4, 1)] + 0.05) < 1e-12
    assert abs(gaps[dt.date(2020, 7, 1)] - 0.10) < 1e-12
    widest = reports.widest_margin_gap(reports.pair_margins(m.fct_profitability, pairs, "gross_margin")).collect()
    assert len(widest) == 1 and widest[0]["quarter_start"] == dt.date(2020, 7, 1)
    assert widest[0]["quarter_label"] == "2020 Q3"


def test_operating_margin_gap_is_empty(golden):
    _, m = golden
    assert reports.pair_margins(m.fct_profitability, m.inputs.peer_pairs, "operating_margin").count() == 0


def test_kpi_shows_yoy_only_with_prior_year_in_range(golden, spark):
    folder, m = golden
    full = {r["company_id"]: r for r in jobs.format_kpis(spark, folder).collect()}
    assert full["A"]["yoy_text"] == "+30.0%"
    assert full["A"]["gross_margin_text"] == "n/a"
    one_year = reports.kpi_snapshot(reports.filter_year_range(m.fct_profitability, 2021, 2021)).collect()
    a = [r for r in one_year if r["company_id"] == "A"][0]
    assert a["quarter_start"] == dt.date(2021, 10, 1) and a["revenue_yoy"] is None


def test_half_and_annual_facts_stay_out_of_the_panel(golden):
    _, m = golden
    a_q3 = [r for r in m.fct_profitability.collect() if r["profitability_id"] == "A-2020-07-01"][0]
    assert a_q3["revenue"] == 110
