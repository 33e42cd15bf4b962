"""Every query whose result SQL can state is compared with DuckDB SQL over the
same tables, at sf0.001 and on a copy with nulls and repeats; the headline
queries also at sf0.01."""

from __future__ import annotations

import os

import pytest

from finpanel import jobs
from finpanel.operators import (
    candidates_sql,
    companies_sql,
    durability_sql,
    figures_sql,
    gaps_sql,
    history_sql,
    ingest_sql,
    panel_sql,
    peers_sql,
    quality_sql,
    quarantine_sql,
    reports_sql,
    resolve_sql,
    revisions_sql,
    screening_sql,
    staging_sql,
    tagging_sql,
    trailing_sql,
)
from oracle import compare, duckdb_connection

CASES = {
    "dim_company": tagging_sql.DIM_COMPANY_SQL,
    "tag_concepts": tagging_sql.TAG_CONCEPTS_SQL,
    "tag_companies": tagging_sql.TAG_COMPANIES_SQL,
    "tag_series": tagging_sql.TAG_SERIES_SQL,
    "filter_unit": tagging_sql.FILTER_UNIT_SQL,
    "filter_observation_start": tagging_sql.FILTER_OBSERVATION_START_SQL,
    "drop_incomplete_facts": staging_sql.DROP_INCOMPLETE_FACTS_SQL,
    "cast_fact_columns": staging_sql.CAST_FACT_COLUMNS_SQL,
    "stg_sec_financials": staging_sql.STG_SEC_FINANCIALS_SQL,
    "period_days": staging_sql.PERIOD_DAYS_SQL,
    "classify_period": staging_sql.CLASSIFY_PERIOD_SQL,
    "quarter_of_period_end": staging_sql.QUARTER_OF_PERIOD_END_SQL,
    "clean_observations": staging_sql.CLEAN_OBSERVATIONS_SQL,
    "resample_quarterly": staging_sql.RESAMPLE_QUARTERLY_SQL,
    "pivot_macro": staging_sql.PIVOT_MACRO_SQL,
    "stg_fred_macro": staging_sql.STG_FRED_MACRO_SQL,
    "resolve_facts": resolve_sql.RESOLVE_FACTS_SQL,
    "filter_flow_facts": resolve_sql.FILTER_FLOW_FACTS_SQL,
    "filter_balance_facts": resolve_sql.FILTER_BALANCE_FACTS_SQL,
    "union_flow_balance": resolve_sql.UNION_FLOW_BALANCE_SQL,
    "competing_fact_groups": resolve_sql.COMPETING_FACT_GROUPS_SQL,
    "restatement_report": resolve_sql.RESTATEMENT_REPORT_SQL,
    "derive_q4_flows": resolve_sql.DERIVE_Q4_FLOWS_SQL,
    "restated_quarter_impact": resolve_sql.RESTATED_QUARTER_IMPACT_SQL,
    "pivot_metrics": panel_sql.PIVOT_METRICS_SQL,
    "year_quarter": panel_sql.YEAR_QUARTER_SQL,
    "derived_gross_profit": panel_sql.DERIVED_GROSS_PROFIT_SQL,
    "margins": panel_sql.MARGINS_SQL,
    "surrogate_key": panel_sql.SURROGATE_KEY_SQL,
    "revenue_yoy": panel_sql.REVENUE_YOY_SQL,
    "calendar_revenue_yoy": panel_sql.CALENDAR_REVENUE_YOY_SQL,
    "join_macro": panel_sql.JOIN_MACRO_SQL,
    "int_quarterly_metrics": panel_sql.INT_QUARTERLY_METRICS_SQL,
    "join_company": panel_sql.JOIN_COMPANY_SQL,
    "fct_profitability": panel_sql.FCT_PROFITABILITY_SQL,
    "filter_year_range": reports_sql.FILTER_YEAR_RANGE_SQL,
    "distinct_years": reports_sql.DISTINCT_YEARS_SQL,
    "preview_rows": reports_sql.PREVIEW_ROWS_SQL,
    "latest_quarter": reports_sql.LATEST_QUARTER_SQL,
    "has_prior_year": reports_sql.HAS_PRIOR_YEAR_SQL,
    "kpi_snapshot": reports_sql.KPI_SNAPSHOT_SQL,
    "format_kpis": reports_sql.FORMAT_KPIS_SQL,
    "adhoc_sql": reports_sql.ADHOC_MARGINS_BY_YEAR_SQL,
    "margin_series": reports_sql.MARGIN_SERIES_SQL,
    "revenue_billions": reports_sql.REVENUE_BILLIONS_SQL,
    "quarter_label": reports_sql.QUARTER_LABEL_SQL,
    "macro_by_quarter": reports_sql.MACRO_BY_QUARTER_SQL,
    "macro_overlay": reports_sql.MACRO_OVERLAY_SQL,
    "margin_gap": reports_sql.MARGIN_GAP_SQL,
    "widest_margin_gap": reports_sql.WIDEST_MARGIN_GAP_SQL,
    "margin_stability": reports_sql.MARGIN_STABILITY_SQL,
    "check_not_null": quality_sql.CHECK_NOT_NULL_SQL,
    "check_unique": quality_sql.CHECK_UNIQUE_SQL,
    "check_accepted_values": quality_sql.CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": quality_sql.CHECK_RELATIONSHIPS_SQL,
    "check_accepted_range": quality_sql.CHECK_ACCEPTED_RANGE_SQL,
    "quality_report": quality_sql.QUALITY_REPORT_SQL,
    "check_coverage": quality_sql.CHECK_COVERAGE_SQL,
    "row_counts": quality_sql.ROW_COUNTS_SQL,
    "screen_sql_log": screening_sql.SCREEN_SQL_LOG_SQL,
    "strip_code_fences": screening_sql.STRIP_CODE_FENCES_SQL,
    "strip_sql_comments": screening_sql.STRIP_SQL_COMMENTS_SQL,
    "quarantine_raw_facts": quarantine_sql.QUARANTINE_RAW_FACTS_SQL,
    "flatten_company_facts": ingest_sql.FLATTEN_COMPANY_FACTS_SQL,
    "flatten_series_observations": ingest_sql.FLATTEN_SERIES_OBSERVATIONS_SQL,
    "ingest_company_facts": ingest_sql.INGEST_COMPANY_FACTS_SQL,
    "ingest_macro_series": ingest_sql.INGEST_MACRO_SERIES_SQL,
    "stack_sources": ingest_sql.STACK_SOURCES_SQL,
    "load_raw_tables": ingest_sql.LOAD_RAW_TABLES_SQL,
    "full_refresh": ingest_sql.FULL_REFRESH_SQL,
    "scan_raw_parquet": "SELECT * FROM reported_facts",
    "sink_raw_facts": tagging_sql.TAG_COMPANIES_SQL,
    "figure_history": history_sql.FIGURE_HISTORY_SQL,
    "macro_revisions": revisions_sql.MACRO_REVISIONS_SQL,
    "strategy_durability": durability_sql.STRATEGY_DURABILITY_SQL,
    "trailing_year_profitability": trailing_sql.TRAILING_YEAR_PROFITABILITY_SQL,
    "publish_reports": reports_sql.PUBLISH_REPORTS_SQL,
    "unmatched_filers": companies_sql.UNMATCHED_FILERS_SQL,
    "reconcile_periods": figures_sql.RECONCILE_PERIODS_SQL,
    "annual_return_drivers": figures_sql.ANNUAL_RETURN_DRIVERS_SQL,
    "find_tag_candidates": candidates_sql.FIND_TAG_CANDIDATES_SQL,
    "match_peers_by_size": peers_sql.MATCH_PEERS_BY_SIZE_SQL,
    "explain_revenue_gaps": gaps_sql.EXPLAIN_REVENUE_GAPS_SQL,
    "conform_companies": companies_sql.CONFORM_COMPANIES_SQL,
}

ORDERED = {"ordered_fact": reports_sql.ORDERED_FACT_SQL, "distinct_years": reports_sql.DISTINCT_YEARS_SQL}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    from conftest import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables under TEST_DATA_DIR")
    return path, duckdb_connection(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, scale, name):
    path, con = scale
    problems = compare(getattr(jobs, name)(spark, path), con, CASES[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ["fct_profitability", "quality_report", "screen_sql_log"])
def test_headline_queries_match_sql_at_sf001(spark, sf001, name):
    problems = compare(getattr(jobs, name)(spark, sf001), duckdb_connection(sf001), CASES[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_queries_keep_order(spark, sf001, name):
    con = duckdb_connection(sf001)
    df = getattr(jobs, name)(spark, sf001)
    keys = ["company_id", "quarter_start"] if name == "ordered_fact" else ["year"]
    rows = [tuple(r[k] for k in keys) for r in df.collect()]
    def nulls_last(row):
        return tuple((v is None, v) for v in row)
    assert rows == sorted(rows, key=nulls_last)
    assert not compare(df, con, ORDERED[name])
