"""The flagship plan stays on the JVM, prunes and pushes down at the scan,
never builds a Cartesian product and keeps the exchanges it needs."""

from __future__ import annotations

import re

from finpanel import jobs
from finpanel.plans.models import Models
from finpanel.sources.tables import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_shape(spark, sf001):
    plan = _plan(Models(Inputs(spark, sf001)).fct_profitability)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert banned not in plan
    scans = [line for line in plan.splitlines() if "reported_facts.parquet" in line]
    assert len(scans) == 1, "the raw facts are scanned once"
    scan = scans[0]
    assert "EqualTo(taxonomy,us-gaap)" in scan and "EqualTo(unit,USD)" in scan
    assert "landed_at" not in scan and "accn" not in scan and "frame" not in scan
    assert "WindowGroupLimit" in plan
    # one company-keyed exchange serves the pivot and the growth window
    assert plan.count("REPARTITION_BY_COL") == 1
    assert not re.search(r"hashpartitioning\(company_id#\d+, quarter_start#\d+, \d+\)", plan)


def test_published_fact_reads_the_written_table(spark, sf001):
    plan = _plan(jobs.fct_profitability(spark, sf001))
    assert "reported_facts.parquet" not in plan


def test_reports_reading_the_fact_twice_compute_it_once(spark, sf001):
    for name in ("kpi_snapshot", "quality_report", "margin_gap", "check_relationships"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "reported_facts.parquet" not in plan, name


def test_screen_plan_has_no_shuffle(spark, sf001):
    plan = _plan(jobs.screen_sql_log(spark, sf001))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_year_partitioned_fact_prunes_years(spark, sf001):
    from finpanel.operators import reports

    published = jobs.fact_by_year_partitions(spark, sf001)
    assert published.columns == Models(Inputs(spark, sf001)).fct_profitability.columns
    plan = _plan(reports.filter_year_range(published, 2015, 2016))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
