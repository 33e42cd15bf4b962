"""Reports checked against brute-force pandas versions and exact formats."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from finpanel import jobs
from finpanel.functions import format_billions, format_percent, format_signed_percent
from finpanel.operators import reports


@pytest.fixture(scope="module")
def fact_pdf(spark, sf001):
    return jobs.fct_profitability(spark, sf001).toPandas()


@pytest.mark.parametrize(
    "value, billions, percent, signed",
    [
        (0.25, "$0.2B", "25.0%", "+25.0%"),
        (1234.5678, "$1,234.6B", "123456.8%", "+123456.8%"),
        (-1234.56, "$-1,234.6B", "-123456.0%", "-123456.0%"),
        (0.0, "$0.0B", "0.0%", "+0.0%"),
        (0.00015, "$0.0B", "0.0%", "+0.0%"),
        (-0.0004, "$-0.0B", "-0.0%", "-0.0%"),
        (None, "n/a", "n/a", None),
    ],
)
def test_display_formats(spark, value, billions, percent, signed):
    df = spark.createDataFrame([(value,)], "x double")
    row = df.select(format_billions(F.col("x")), format_percent(F.col("x")), format_signed_percent(F.col("x"))).first()
    assert tuple(row) == (billions, percent, signed)


def test_formats_round_like_python(spark):
    values = [0.15, 0.25, 0.35, 0.045, 2.675, 1e-7, 12.345, 0.305, 0.2449999, 1.0005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(format_percent(F.col("x"))).collect()]
    assert got == [f"{v * 100:.1f}%" for v in values]


def test_format_kpis_matches_snapshot(spark, sf001):
    snap = {r["company_id"]: r for r in jobs.kpi_snapshot(spark, sf001).collect()}
    for r in jobs.format_kpis(spark, sf001).collect():
        s = snap[r["company_id"]]
        rev = s["revenue_b"]
        assert r["revenue_text"] == ("n/a" if rev is None else f"${rev:,.1f}B")
        gm = s["gross_margin"]
        assert r["gross_margin_text"] == ("n/a" if gm is None else f"{gm * 100:.1f}%")
        yoy = s["revenue_yoy"]
        assert r["yoy_text"] == (None if yoy is None else ("-" if yoy < 0 else "+") + f"{abs(yoy) * 100:.1f}%")


def test_peer_quantiles_within_rank_bound(spark, sf001, fact_pdf):
    got = jobs.peer_margin_quantiles(spark, sf001).toPandas()
    per = fact_pdf.dropna(subset=["operating_margin"]).groupby(["quarter_start", "company_id"])["operating_margin"].max()
    assert len(got) == per.reset_index()["quarter_start"].nunique()
    for _, row in got.iterrows():
        values = sorted(per.loc[row["quarter_start"]].tolist())
        n = len(values)
        assert row["n_companies"] == n
        for col, q in (("p25", 25), ("p50", 50), ("p75", 75)):
            target = max(1, math.ceil(q / 100 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_margin_stability_brute_force(spark, sf001, fact_pdf):
    got = jobs.margin_stability(spark, sf001).toPandas().set_index("company_id")
    per = fact_pdf.dropna(subset=["operating_margin", "year"]).groupby(["company_id", "quarter_start"])["operating_margin"].max()
    expected = per.groupby(level=0).agg(["count", "mean", "std"])
    assert set(got.index) == set(expected.index)
    for cid, e in expected.iterrows():
        g = got.loc[cid]
        assert g["n_quarters"] == e["count"]
        assert g["mean_margin"] == pytest.approx(e["mean"], rel=1e-9)
        if e["count"] == 1:
            assert pd.isna(g["stddev_margin"])
        else:
            assert g["stddev_margin"] == pytest.approx(e["std"], rel=1e-9)


def test_pivot_companies_brute_force(spark, sf001, fact_pdf):
    fact = jobs.fct_profitability(spark, sf001)
    ids = sorted(fact_pdf["company_id"].unique())[:3]
    got = reports.pivot_companies(fact, ids, "gross_margin").toPandas().set_index("quarter_start")
    sub = fact_pdf[fact_pdf["company_id"].isin(ids)].dropna(subset=["gross_margin"])
    expected = sub.pivot_table(index="quarter_start", columns="company_id", values="gross_margin", aggfunc="first")
    assert list(got.columns) == ids
    assert sorted(got.index) == sorted(expected.index)
    for q, row in expected.iterrows():
        for cid in ids:
            e = row.get(cid)
            g = got.loc[q, cid]
            assert (pd.isna(e) and pd.isna(g)) or g == pytest.approx(e)


def test_pivot_companies_default_uses_first_pair(spark, sf001):
    df = jobs.pivot_companies(spark, sf001)
    assert df.columns[0] == "quarter_start" and 2 <= len(df.columns) <= 3
    assert df.count() > 0


def test_macro_overlay_labels_macro_line(spark, sf001):
    rows = jobs.macro_overlay(spark, sf001).collect()
    labels = {r["series"] for r in rows if not r["series"].endswith(" operating margin")}
    assert len(labels) == 1
    assert all(" operating margin" in r["series"] for r in rows if r["series"] not in labels)


def test_year_range_filter_bounds(spark, sf001, fact_pdf):
    fact = jobs.fct_profitability(spark, sf001)
    lo, hi = int(fact_pdf["year"].min()) + 2, int(fact_pdf["year"].min()) + 4
    got = reports.filter_year_range(fact, lo, hi).count()
    assert got == int(((fact_pdf["year"] >= lo) & (fact_pdf["year"] <= hi)).sum())
    assert reports.filter_year_range(fact).count() == int(fact_pdf["year"].notna().sum())


def test_peer_gap_distribution_brute_force(spark, sf001):
    gaps = jobs.margin_gap(spark, sf001).toPandas()
    got = jobs.peer_gap_distribution(spark, sf001).toPandas().set_index("quarter_start")
    expected = gaps.groupby("quarter_start")["margin_gap"]
    assert sorted(got.index) == sorted(expected.groups)
    for q, values in expected:
        row = got.loc[q]
        assert row["n_pairs"] == len(values)
        assert row["mean_gap"] == pytest.approx(values.mean(), rel=1e-9, abs=1e-12)
        assert row["mean_abs_gap"] == pytest.approx(values.abs().mean(), rel=1e-9, abs=1e-12)
        assert row["p50"] in set(values)


def test_macro_lag_correlation_brute_force(spark, sf001, fact_pdf):
    got = jobs.macro_lag_correlation(spark, sf001).toPandas()
    macro = jobs.stg_fred_macro(spark, sf001).toPandas().dropna(subset=["quarter_start"]).set_index("quarter_start")
    margins = fact_pdf.dropna(subset=["operating_margin"]).groupby(["company_id", "quarter_start"])["operating_margin"].max()
    checked = 0
    for _, row in got[got["measure"] == "cpi"].iterrows():
        series = margins.loc[row["company_id"]]
        pairs = []
        for q, value in series.items():
            base = (pd.Timestamp(q) - pd.DateOffset(months=3 * int(row["lag"]))).date()
            if base in macro.index and pd.notna(macro.loc[base, "cpi"]):
                pairs.append((value, macro.loc[base, "cpi"]))
        assert row["n_quarters"] == len(pairs)
        frame = pd.DataFrame(pairs, columns=["m", "c"])
        expected = frame["m"].corr(frame["c"]) if len(pairs) > 1 else float("nan")
        if pd.isna(expected):
            assert pd.isna(row["correlation"]) or len(pairs) < 2
        else:
            assert row["correlation"] == pytest.approx(expected, rel=1e-6, abs=1e-9)
        checked += 1
    assert checked > 0


def test_swapping_a_pair_negates_its_gaps(spark, sf001):
    fact = jobs.fct_profitability(spark, sf001)
    pairs = spark.read.parquet(f"{sf001}/peer_pairs.parquet")
    swapped = pairs.select("pair_id", F.col("company_b").alias("company_a"), F.col("company_a").alias("company_b"))
    forward = {(r["pair_id"], r["quarter_start"]): r["margin_gap"] for r in reports.pair_margins(fact, pairs).collect()}
    backward = {(r["pair_id"], r["quarter_start"]): r["margin_gap"] for r in reports.pair_margins(fact, swapped).collect()}
    assert forward and set(forward) == set(backward)
    assert all(forward[k] == pytest.approx(-backward[k], abs=1e-15) for k in forward)


def test_fact_grain_is_unique_when_the_dimension_is(spark, sf001):
    fact = jobs.fct_profitability(spark, sf001)
    assert fact.count() == fact.select("company_id", "quarter_start").distinct().count()
    assert fact.where(F.col("profitability_id").isNull()).count() == fact.where(F.col("quarter_start").isNull()).count()
