"""Edge cases of periods, resolution, growth, macro cleaning and checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import company, fact, write_tables
from finpanel.functions import classify_period
from finpanel.operators import quality, reports
from finpanel.plans.models import Models
from finpanel.sources.tables import Inputs

A = "0000000001"


@pytest.mark.parametrize(
    "days, expected",
    [
        (79, "other"), (80, "quarter"), (100, "quarter"), (101, "other"),
        (169, "other"), (170, "half"), (195, "half"), (196, "other"),
        (259, "other"), (260, "ytd9"), (285, "ytd9"), (286, "other"),
        (349, "other"), (350, "annual"), (380, "annual"), (381, "other"),
        (0, "other"), (-1, "other"), (None, "instant"),
    ],
)
def test_period_bands(spark, days, expected):
    df = spark.createDataFrame([(days,)], "d int")
    assert df.select(classify_period("d")).first()[0] == expected


def _models(spark, facts, **tables):
    folder = write_tables(spark, reported_facts=facts, companies=tables.pop("companies", [company("A", A)]), **tables)
    return Models(Inputs(spark, folder))


def test_unparseable_end_gives_null_quarter_sorted_last(spark):
    m = _models(
        spark,
        [
            fact(A, "Assets", None, "not-a-date", 7),
            fact(A, "Revenues", "2020-01-01", "2020-03-31", 10),
            fact(A, "Revenues", "2020-04-01", "2020-06-30", 11),
            fact(A, "Revenues", "2020-07-01", "2020-09-30", 12),
            fact(A, "Revenues", "2020-10-01", "2020-12-31", 13),
        ],
    )
    staged = [r for r in m.stg_sec_financials.collect() if r["metric"] == "assets"]
    assert staged[0]["quarter_start"] is None and staged[0]["period_type"] == "instant"
    rows = m.fct_profitability.collect()
    null_row = [r for r in rows if r["quarter_start"] is None][0]
    assert null_row["profitability_id"] is None and null_row["assets"] == 7
    # the NULL quarter is the fifth row in order, so it lags onto the first quarter
    assert null_row["revenue_yoy"] is None


def test_dated_filing_beats_undated_at_equal_priority(spark):
    m = _models(
        spark,
        [
            fact(A, "Revenues", "2020-01-01", "2020-03-31", 10, filed=None),
            fact(A, "Revenues", "2020-01-01", "2020-03-31", 20, filed="2020-05-01"),
        ],
    )
    assert m.fct_profitability.first()["revenue"] == 20


def test_preferred_tag_beats_newer_fallback_tag(spark):
    m = _models(
        spark,
        [
            fact(A, "Revenues", "2020-01-01", "2020-03-31", 10, filed="2020-05-01"),
            fact(A, "SalesRevenueNet", "2020-01-01", "2020-03-31", 30, filed="2023-05-01"),
        ],
    )
    assert m.fct_profitability.first()["revenue"] == 10


def test_growth_and_margin_edges(spark):
    quarters = [("2019-01-01", "2019-03-31"), ("2019-04-01", "2019-06-30"), ("2019-07-01", "2019-09-30"),
                ("2019-10-01", "2019-12-31"), ("2020-01-01", "2020-03-31"), ("2020-04-01", "2020-06-30"),
                ("2020-07-01", "2020-09-30")]
    revenue = [0, -50, 40, 40, 70, 100, -50]
    facts = [fact(A, "Revenues", s, e, v) for (s, e), v in zip(quarters, revenue)]
    facts.append(fact(A, "OperatingIncomeLoss", "2020-07-01", "2020-09-30", 5))
    m = _models(spark, facts)
    rows = {r["quarter_start"]: r for r in m.fct_profitability.collect()}
    assert rows[dt.date(2020, 1, 1)]["revenue_yoy"] is None  # base revenue 0
    assert rows[dt.date(2020, 4, 1)]["revenue_yoy"] == pytest.approx(-3.0)  # 100 / -50 - 1
    assert rows[dt.date(2020, 7, 1)]["operating_margin"] is None  # negative revenue
    assert rows[dt.date(2020, 7, 1)]["revenue_yoy"] == pytest.approx(-50 / 40 - 1)


def test_macro_quarter_of_junk_exists_and_of_dots_does_not(spark):
    m = _models(
        spark,
        [],
        macro_observations=[
            ("CPI1", "x", "2020-01-15", "n/a"),
            ("CPI1", "x", "2020-04-15", "."),
            ("CPI1", "x", "2020-07-15", "5"),
            ("CPI1", "x", "2020-07-20", "7"),
            ("NOPE", "x", "2020-10-15", "9"),
        ],
    )
    rows = {r["quarter_start"]: r for r in m.stg_fred_macro.collect()}
    assert set(rows) == {dt.date(2020, 1, 1), dt.date(2020, 7, 1)}
    assert rows[dt.date(2020, 1, 1)]["cpi"] is None
    assert rows[dt.date(2020, 7, 1)]["cpi"] == 6.0


def test_widest_gap_tie_takes_earlier_quarter(spark):
    gaps = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), -0.25), (1, dt.date(2020, 4, 1), 0.25)], "pair_id bigint, quarter_start date, margin_gap double"
    )
    row = reports.widest_margin_gap(gaps).first()
    assert row["quarter_start"] == dt.date(2020, 1, 1) and row["margin_gap"] == -0.25


def test_check_counting_rules(spark):
    keys = spark.createDataFrame([(1,), (1,), (1,), (None,)], "k int")
    assert keys.agg(quality.unique_violations("k")).first()[0] == 3
    labels = spark.createDataFrame([("cost leadership",), (None,), ("Differentiation",), ("differentiation ",)], "s string")
    assert labels.agg(quality.accepted_values_violations("s", ["cost leadership", "differentiation"])).first()[0] == 2
    margins = spark.createDataFrame([(-1.0,), (1.0,), (1.01,), (None,)], "m double")
    assert margins.agg(quality.range_violations("m", -1.0, 1.0)).first()[0] == 1


def test_quality_gate_raises_after_report(spark):
    dim = spark.createDataFrame([company("A", A, "Focus"), company("A", A, "focus")], "company_id string, company_name string, cik string, ticker string, strategy string")
    fact_rows = spark.createDataFrame(
        [("A-2020-01-01", "A", dt.date(2020, 1, 1), 2.0, 0.1)],
        "profitability_id string, company_id string, quarter_start date, gross_margin double, operating_margin double",
    )
    rows = quality.quality_report(dim, fact_rows).collect()
    status = {r["check_name"]: (r["failing"], r["status"]) for r in rows}
    assert status["dim_company.company_id unique"] == (1, "FAIL")
    assert status["dim_company.strategy accepted_values"] == (2, "FAIL")
    assert status["fct_profitability.gross_margin accepted_range"] == (1, "FAIL")
    assert status["fct_profitability.company_id relationships"] == (0, "PASS")
    with pytest.raises(quality.QualityCheckFailed):
        quality.enforce_quality(rows)


def test_repeated_raw_rows_and_order_do_not_change_the_fact(spark, sf0001):
    base = Models(Inputs(spark, sf0001))
    raw = base.reported_facts
    doubled = raw.unionByName(raw).orderBy(F.rand(7)).repartition(5)
    again = Models(Inputs(spark, sf0001), reported_facts=doubled)
    assert base.fct_profitability.exceptAll(again.fct_profitability).count() == 0
    assert again.fct_profitability.exceptAll(base.fct_profitability).count() == 0


def test_shuffle_join_fallback_gives_the_same_fact(spark, sf0001):
    """When Spark broadcasts no lookup (all beyond its size threshold), the
    planner's shuffle joins give the same fact as the broadcast plan."""
    expected = Models(Inputs(spark, sf0001)).fct_profitability.collect()
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k in settings:
            spark.conf.set(k, "-1")
        with_shuffles = Models(Inputs(spark, sf0001)).fct_profitability
        plan = with_shuffles._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        got = with_shuffles.collect()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected), key=str)


NOT_NUMBERS = ["NaN", "Infinity", "-inf", "5f", "1.5d", "0x1p3", "1e999", "", "1 2", "."]


def test_only_decimal_text_is_a_number(spark):
    """Made-up values that a cast would take as numbers are none, in macro
    values, in quarantine and in staging."""
    from finpanel.functions.finance import decimal_number, strict_double
    from finpanel.operators.quarantine import first_failing_reason
    from finpanel.operators.staging import clean_observations

    texts = spark.createDataFrame([(t,) for t in NOT_NUMBERS], "val string")
    cleaned = clean_observations(texts.selectExpr("'A' series_id", "'2020-01-01' date", "val value"))
    assert cleaned.where(F.col("value").isNotNull()).count() == 0
    facts = texts.selectExpr("val", "'2020-03-31' `end`", "'2020-01-01' start", "'2020-04-30' filed")
    assert {r[0] for r in facts.select(first_failing_reason()).collect()} == {"bad val"}
    for text in NOT_NUMBERS:
        with pytest.raises(Exception, match="non-numeric"):
            texts.where(F.col("val") == text).select(strict_double(F.col("val"))).collect()
    good = spark.createDataFrame([("1.50",), ("-1.5e3",), ("+2",), (".5",), ("7.",)], "val string")
    assert [r[0] for r in good.select(decimal_number(F.col("val"))).collect()] == [1.5, -1500.0, 2.0, 0.5, 7.0]


def test_constant_series_have_no_correlation(spark):
    """A flat margin and a flat macro series (made up) each give NULL."""
    from finpanel.operators.reports import macro_lag_correlation

    quarters = [f"20{y}-{m}-01" for y in (20, 21) for m in ("01", "04", "07", "10")]
    margins = [(c, q, 0.1 if c == "flat" else i / 10) for c in ("flat", "rising") for i, q in enumerate(quarters)]
    fact = spark.createDataFrame(margins, "company_id string, q string, operating_margin double")
    macro = spark.createDataFrame([(q, 5.0, i / 7) for i, q in enumerate(quarters)], "q string, cpi double, retail_sales double")
    dated = [df.withColumn("quarter_start", F.to_date("q")) for df in (fact, macro)]
    found = macro_lag_correlation(*dated, max_lag=1, measures=("cpi", "retail_sales")).collect()
    assert len(found) == 8
    for r in found:
        known = r["company_id"] == "rising" and r["measure"] == "retail_sales"
        assert (r["correlation"] is not None) == known
        assert not known or abs(r["correlation"] - 1) < 1e-9
