"""Period sums, yearly returns, tag candidates, peers by size and revenue gaps
over small made-up filings whose results are worked out by hand or by plain search."""

from __future__ import annotations

import random

import pytest

from builders import company, fact, write_tables
from finpanel import jobs
from finpanel.operators import peers

ONE, TWO, THREE = "0000000001", "0000000002", "0000000003"


def texts(df, *columns) -> list[tuple]:
    return sorted(tuple(str(r[c]) for c in columns) for r in df.collect())


@pytest.mark.parametrize("half, expected", [(205.4, None), (207, 205.0), (207.5, 205.0), (208, 210.0), (210, None), (209.5, 210.0)])
def test_the_nearest_chain_of_quarters_counts(spark, half, expected):
    """Two chains cover the made-up half year: 100 + 110 and, a day earlier between them, 90 + 115."""
    rows = [
        fact(ONE, "Revenues", "2020-01-01", "2020-03-31", 100), fact(ONE, "Revenues", "2020-04-01", "2020-06-30", 110),
        fact(ONE, "Revenues", "2020-01-01", "2020-03-30", 90), fact(ONE, "Revenues", "2020-03-31", "2020-06-30", 115),
        fact(ONE, "Revenues", "2020-01-01", "2020-06-30", half), fact(ONE, "Revenues", "2020-01-01", "2020-06-30", 1, filed="2021-01-01"),
        fact(ONE, "SalesRevenueNet", "2020-01-01", "2020-06-30", 7, filed="2023-01-01"),
    ]
    found = jobs.reconcile_periods(spark, write_tables(spark, reported_facts=[*rows, *rows], companies=[company("AAA", ONE)])).collect()
    assert [(r["period_type"], r["value"], r["quarters_sum"]) for r in found] == ([("half", half, expected)] if expected else [])


def test_only_periods_wholly_covered_are_checked(spark):
    """Made-up filers: one with four quarters, one whose third is missing, one whose quarters belong to another metric."""
    quarters = [("2020-01-01", "2020-03-31"), ("2020-04-01", "2020-06-30"), ("2020-07-01", "2020-09-30"), ("2020-10-01", "2020-12-31")]
    longer = [("2020-01-01", "2020-06-30", 3), ("2020-01-01", "2020-09-30", 6.5), ("2020-01-01", "2020-12-31", 11), ("2020-07-01", "2020-12-31", 7)]
    rows = [fact(cik, "NetIncomeLoss", s, e, n) for cik in (ONE, TWO) for n, (s, e) in enumerate(quarters, 1) if (cik, n) != (TWO, 3)]
    rows += [fact(THREE, "OperatingIncomeLoss", s, e, 9) for s, e in quarters]
    rows += [fact(cik, "NetIncomeLoss", s, e, v) for cik in (ONE, TWO, THREE) for s, e, v in longer]
    folder = write_tables(spark, reported_facts=rows, companies=[company("AAA", ONE), company("BBB", TWO), company("CCC", THREE)])
    found = jobs.reconcile_periods(spark, folder)
    assert texts(found, "company_id", "period_type", "value", "quarters_sum") == [("AAA", "annual", "11.0", "10.0"), ("AAA", "ytd9", "6.5", "6.0")]


def test_return_on_equity_is_the_product_of_its_drivers(spark):
    """Made-up years: complete, without equity, without balances, and of a company with two strategies."""
    year, end = ("2020-01-01", "2020-12-31"), "2020-12-31"
    rows = [fact(ONE, "Revenues", *year, 200), fact(ONE, "NetIncomeLoss", *year, 20), fact(ONE, "Assets", None, end, 400), fact(ONE, "Liabilities", None, end, 300)]
    rows += [fact(TWO, "Revenues", *year, 50), fact(TWO, "Assets", None, end, 10), fact(TWO, "Liabilities", None, end, 10)]
    rows += [fact(THREE, "Revenues", *year, 0), fact(THREE, "NetIncomeLoss", "2020-01-02", end, 5), fact(THREE, "Assets", None, "2020-12-30", 10)]
    companies = [company("AAA", ONE, " Differentiation"), company("BBB", TWO), company("BBB", TWO, "differentiation"), company("CCC", THREE, None)]
    folder = write_tables(spark, reported_facts=rows, companies=companies)
    found = {r["company_id"]: tuple(r)[1:2] + tuple(r)[4:] for r in jobs.annual_return_drivers(spark, folder).collect()}
    assert found == {
        "AAA": ("differentiation", 200, 20, 400, 300, pytest.approx(0.1), pytest.approx(0.5), pytest.approx(4), pytest.approx(0.2)),
        "BBB": (None, 50, None, 10, 10, None, 5, None, None),
        "CCC": (None, 0, None, None, None, None, None, None, None),
    }


def test_candidates_share_periods_and_numbers_with_a_metric(spark):
    """Made-up concepts; equal numbers are written differently, and some rows are unusable."""
    q1, q2, q3 = ("2020-01-01", "2020-03-31"), ("2020-04-01", "2020-06-30"), (None, "2020-06-30")
    rows = [fact(ONE, "Revenues", *q1, "150000000"), fact(ONE, "Sales", *q1, "1.5E8"), fact(ONE, "Sales", *q1, "1.5E8"), fact(ONE, "Sales", *q1, "3")]
    rows += [fact(ONE, "SalesRevenueNet", *q2, "7"), fact(ONE, "Sales", *q2, "8"), fact(TWO, "Sales", *q2, "7"), fact(ONE, "Sales", *q3, "7")]
    rows += [fact(ONE, "Assets", *q3, "7"), fact(ONE, "sales", *q3, "6"), fact(ONE, "Alone", "2019-01-01", "2019-03-31", "7")]
    rows += [fact(ONE, "Euros", *q1, "150000000", unit="EUR"), fact(ONE, "Text", *q1, "n/a"), fact(ONE, "Undated", "2020-02-30", "2020-03-31", "7")]
    found = jobs.find_tag_candidates(spark, write_tables(spark, reported_facts=[*rows, *rows]))
    assert sorted(map(tuple, found.collect())) == [("Sales", "assets", 1, 1, 3), ("Sales", "revenue", 2, 1, 2), ("sales", "assets", 1, 0, 0)]


def test_peers_are_the_nearest_of_all(spark):
    rng = random.Random(5)
    strategies = {f"C{i:02}": rng.choice(["cost leadership", "differentiation", None]) for i in range(40)}
    rows = [(c, q, float(rng.randint(1, 30)), rng.choice([None, 0.1, 0.2, 0.5])) for c in strategies for q in ("2020-01-01", "2020-04-01", None)]
    rows.append(("C98", "2021-01-01", 5.0, 0.5))
    strategies["C98"] = "cost leadership"
    measures = spark.createDataFrame(rows, "company_id string, q string, revenue double, net_margin double").selectExpr("company_id", "date(q) AS quarter_start", "revenue", "net_margin")
    dimension = spark.createDataFrame(list(strategies.items()), "company_id string, strategy string")
    expected = []
    for c, q, revenue, margin in rows:
        others = [(abs(revenue - r), o, r, m) for o, p, r, m in rows if p == q and m is not None and strategies[o] == "differentiation"]
        if q and margin is not None and strategies[c] == "cost leadership" and others:
            _, peer, size, other = min(others)
            expected.append((c, q, peer, revenue, size, margin - other))
    found = peers.match_peers_by_size(measures, dimension, "net_margin").collect()
    assert len(expected) > 10
    assert sorted((r[0], str(r[1]), *r[2:]) for r in found) == sorted(expected)
    with pytest.raises(ValueError):
        peers.match_peers_by_size(measures, dimension, "revenue")


def test_every_gap_has_its_first_reason(spark):
    """A made-up filer whose quarters of 2019 and 2020 lack revenue for different reasons."""
    def assets(end):
        return fact(ONE, "Assets", None, end, 1)

    rows = [
        fact(ONE, "Revenues", "2019-01-01", "2019-03-31", 5),
        fact(ONE, "Revenues", "2019-01-01", "2019-06-30", 9),
        fact(ONE, "Revenues", "2019-01-01", "2019-09-30", 12), fact(ONE, "Revenues", "2019-01-01", "2019-12-31", 20),
        fact(ONE, "Revenues", "2020-01-01", "2020-03-31", None), assets("2020-03-31"),
        fact(ONE, "SalesRevenueNet", "2020-04-01", "2020-06-30", 4, unit="EUR"), assets("2020-06-30"),
        assets("2020-09-30"),
        fact(ONE, "Revenues", "2020-10-01", "2020-12-32", 4), fact(TWO, "Revenues", "2020-10-01", "2020-12-31", 4),
        assets("2021-02-01"), fact(ONE, "Revenues", "2021-01-01", "2021-03-31", 6),
    ]
    folder = write_tables(spark, reported_facts=[*rows, *rows[::-1]], companies=[company("AAA", ONE), company("BBB", TWO), company("EMPTY", THREE)])
    assert texts(jobs.explain_revenue_gaps(spark, folder), "company_id", "quarter_start", "reason") == [
        ("AAA", "2019-04-01", "other period length"),
        ("AAA", "2019-07-01", "other period length"),
        ("AAA", "2019-10-01", "derivable"),
        ("AAA", "2020-01-01", "no value"),
        ("AAA", "2020-04-01", "other currency or taxonomy"),
        ("AAA", "2020-07-01", "no revenue concept"),
        ("AAA", "2020-10-01", "nothing reported"),
    ]


@pytest.mark.parametrize("name", ["reconcile_periods", "annual_return_drivers", "find_tag_candidates", "match_peers_by_size", "explain_revenue_gaps"])
def test_empty_tables_give_no_rows(spark, name):
    assert getattr(jobs, name)(spark, write_tables(spark)).count() == 0
