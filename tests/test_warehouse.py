"""Publishing jobs: reruns replace, missing inputs fail, the gate fails
after reporting, ad-hoc SQL is screened."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from builders import company, fact, write_tables
from finpanel.operators.quality import QualityCheckFailed
from finpanel.plans import warehouse as wh
from finpanel.plans.models import Models
from finpanel.sources.sinks import write_parquet
from finpanel.sources.tables import Inputs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_build_twice_gives_identical_tables(spark, sf0001):
    target = wh.Warehouse(tempfile.mkdtemp(prefix="finpanel-wh-"), "raw_t1", "marts_t1")
    models = Models(Inputs(spark, sf0001))
    first = _rows(wh.build_warehouse(models, target, fail_on_check_failure=False))
    second = _rows(wh.build_warehouse(Models(Inputs(spark, sf0001)), target, fail_on_check_failure=False))
    assert first == second == _rows(models.fct_profitability)
    assert spark.table("`marts_t1`.`dim_company`").count() == models.dim_company.count()
    for view in ("stg_sec_financials", "stg_fred_macro", "int_quarterly_metrics"):
        assert spark.table(view).columns


def test_build_fails_after_publishing_when_a_check_fails(spark):
    folder = write_tables(
        spark,
        reported_facts=[fact("0000000001", "Revenues", "2020-01-01", "2020-03-31", 10)],
        companies=[company("A", "0000000001", "Differentiation")],
    )
    target = wh.Warehouse(tempfile.mkdtemp(prefix="finpanel-wh-"), "raw_t2", "marts_t2")
    with pytest.raises(QualityCheckFailed):
        wh.build_warehouse(Models(Inputs(spark, folder)), target)
    assert spark.table("`marts_t2`.`fct_profitability`").count() == 1


def test_load_raw_tables_counts_and_missing_input(spark, sf0001):
    target = wh.Warehouse(tempfile.mkdtemp(prefix="finpanel-wh-"), "raw_t3", "marts_t3")
    counts = {r["table_name"]: r["row_count"] for r in wh.load_raw_tables(spark, sf0001, target).collect()}
    assert counts["reported_facts"] == spark.read.parquet(f"{sf0001}/reported_facts.parquet").count()
    again = {r["table_name"]: r["row_count"] for r in wh.load_raw_tables(spark, sf0001, target).collect()}
    assert again == counts
    empty = tempfile.mkdtemp(prefix="finpanel-missing-")
    with pytest.raises(AnalysisException):
        wh.load_raw_tables(spark, empty, target)


def test_sink_overwrites(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="finpanel-sink-"), "facts")
    facts = Models(Inputs(spark, sf0001)).tagged_facts
    write_parquet(facts, path)
    assert write_parquet(facts, path).count() == facts.count()


def test_full_refresh_reports_and_gates(spark, sf001):
    target = wh.Warehouse(tempfile.mkdtemp(prefix="finpanel-wh-"), "raw_t4", "marts_t4")
    report = {r["check_name"]: r["status"] for r in wh.full_refresh(Inputs(spark, sf001), target, False).collect()}
    assert len(report) == 10
    with pytest.raises(QualityCheckFailed):
        wh.full_refresh(Inputs(spark, sf001), target)


def test_adhoc_sql_is_screened(spark, sf0001):
    fact = Models(Inputs(spark, sf0001)).fct_profitability
    out = wh.adhoc_sql(spark, "SELECT count(*) AS n FROM fct_profitability;", {"fct_profitability": fact})
    assert out.first()["n"] == fact.count()
    with pytest.raises(ValueError, match="Multiple statements"):
        wh.adhoc_sql(spark, "SELECT 1; DROP TABLE fct_profitability")


def test_scan_of_a_missing_path_fails(spark):
    from finpanel import jobs

    with pytest.raises(AnalysisException):
        jobs.scan_raw_parquet(spark, tempfile.mkdtemp(prefix="finpanel-empty-"))


def test_second_full_refresh_changes_nothing(spark, sf0001):
    target = wh.Warehouse(tempfile.mkdtemp(prefix="finpanel-wh-"), "raw_t5", "marts_t5")
    first = _rows(wh.full_refresh(Inputs(spark, sf0001), target, False))
    fact_first = _rows(spark.table("`marts_t5`.`fct_profitability`"))
    second = _rows(wh.full_refresh(Inputs(spark, sf0001), target, False))
    assert first == second
    assert _rows(spark.table("`marts_t5`.`fct_profitability`")) == fact_first


def test_batch_runner_fails_after_reporting_a_failed_check(spark, sf001, capsys):
    from finpanel.__main__ import main

    assert main(["check", "--data", sf001]) == 1
    out = capsys.readouterr().out
    assert "FAIL  dim_company.strategy accepted_values" in out
    assert main(["show", "distinct_years", "--data", sf001, "--rows", "3"]) == 0
