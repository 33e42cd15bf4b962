"""One function per warehouse query, each taking `(spark, data_dir)`.

`data_dir` is a folder holding the input tables as `<name>.parquet`.  Each
function builds its result lazily from those tables and returns the
DataFrame; only jobs that publish something (tables, views, stream output)
run Spark actions before returning.  Reports use their default parameters;
the operators in `finpanel.operators` take the parameters explicitly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.functions.dates import parse_iso_date, period_days as days_between, quarter_start
from finpanel.functions.finance import surrogate_key as row_key
from finpanel.functions.periods import classify_period as period_type
from finpanel.operators import companies as company_rows
from finpanel.operators import (
    candidates, durability, figures, gaps, history, ingest, panel, peers, quality, quarantine, reports, resolve,
    revisions, screening, staging, tagging, trailing,
)
from finpanel.plans import publishing
from finpanel.plans import warehouse as wh
from finpanel.plans.models import Models
from finpanel.session import job_folder
from finpanel.sources import documents
from finpanel.sources.sinks import publish_view, save_partitioned_table, save_table, write_parquet
from finpanel.sources.tables import INPUT_SCHEMAS, Inputs, scan_parquet, table_path


def models(spark: SparkSession, data_dir: str) -> Models:
    """The model graph over the input tables of `data_dir`."""
    return Models(Inputs(spark, data_dir))


def report_models(spark: SparkSession, data_dir: str) -> Models:
    """Models for reports that read the fact or the panel more than once:
    the panel is materialized once instead of recomputed per use."""
    return Models(Inputs(spark, data_dir), materialize_panel=True)


def default_warehouse(spark: SparkSession, data_dir: str, purpose: str = "build") -> wh.Warehouse:
    """Published tables live under the session's shared work folder, in a
    folder of their own per data folder and purpose, so building one data
    folder never overwrites what another build returned."""
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return wh.Warehouse(job_folder(spark, "warehouse", purpose, key))


# ---- marts and staging models ------------------------------------------------


def _publish_table(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Write `df` as mart table `name` (replacing it) and read it back."""
    target = default_warehouse(spark, data_dir, name)
    target.ensure(spark, target.marts_namespace)
    return save_table(df, *target.table(target.marts_namespace, name))


def fct_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company-by-quarter profitability fact, written as a table
    (replacing it) and read back."""
    return _publish_table(spark, data_dir, models(spark, data_dir).fct_profitability, "fct_profitability")


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension, written as a table (replacing it) and read back."""
    return _publish_table(spark, data_dir, models(spark, data_dir).dim_company, "dim_company")


def int_quarterly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-by-quarter panel before company attributes are attached,
    published as a replaceable view."""
    return publish_view(models(spark, data_dir).int_quarterly_metrics, "int_quarterly_metrics")


def stg_sec_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, classified staging facts, published as a replaceable view."""
    return publish_view(models(spark, data_dir).stg_sec_financials, "stg_sec_financials")


def stg_fred_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide quarterly macro table, published as a replaceable view."""
    return publish_view(models(spark, data_dir).stg_fred_macro, "stg_fred_macro")


# ---- tagging and filters -----------------------------------------------------


def tag_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw facts of mapped concepts with metric and priority, any taxonomy and unit."""
    m = models(spark, data_dir)
    return tagging.tag_concepts(m.reported_facts, m.concept_tags)


def tag_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw long fact table."""
    return models(spark, data_dir).tagged_facts


def tag_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of catalogued series with the catalog's label."""
    return models(spark, data_dir).tagged_series


def filter_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw facts reported in US dollars."""
    return tagging.filter_unit(models(spark, data_dir).reported_facts)


def filter_observation_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro observations on or after the default start date."""
    return tagging.filter_observation_start(models(spark, data_dir).macro_observations)


# ---- staging steps -----------------------------------------------------------


def drop_incomplete_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged facts with a value and a period end."""
    return staging.drop_incomplete_facts(models(spark, data_dir).tagged_facts)


def cast_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed complete facts."""
    return staging.cast_fact_columns(staging.drop_incomplete_facts(models(spark, data_dir).tagged_facts))


def period_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in days of each raw fact's reporting window."""
    facts = models(spark, data_dir).reported_facts
    return facts.select(
        "cik", "accn", "start", "end",
        days_between(parse_iso_date("start"), parse_iso_date("end")).alias("period_days"),
    )


def classify_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period type of each raw fact's reporting window."""
    facts = models(spark, data_dir).reported_facts
    days = days_between(parse_iso_date("start"), parse_iso_date("end"))
    return facts.select(
        "cik", "accn", "concept", "start", "end", days.alias("period_days"), period_type(days).alias("period_type")
    )


def quarter_of_period_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar quarter of each raw fact's period end."""
    facts = models(spark, data_dir).reported_facts
    return facts.select("cik", "accn", "end", quarter_start(parse_iso_date("end")).alias("quarter_start"))


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro observations without missing markers, read leniently."""
    return staging.clean_observations(models(spark, data_dir).macro_observations)


def resample_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly mean per series, every series kept."""
    return staging.resample_quarterly(staging.clean_observations(models(spark, data_dir).macro_observations))


def pivot_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly means of catalogued series, one column per measure."""
    m = models(spark, data_dir)
    quarterly = staging.resample_quarterly(staging.clean_observations(m.tagged_series))
    return staging.pivot_macro(quarterly, m.series_catalog)


# ---- resolution --------------------------------------------------------------


def resolve_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staged fact per company, quarter, metric and period type."""
    return resolve.resolve_facts(models(spark, data_dir).stg_sec_financials)


def filter_flow_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved standalone-quarter income-statement facts."""
    return resolve.filter_flow_facts(resolve.resolve_facts(models(spark, data_dir).stg_sec_financials))


def filter_balance_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved point-in-time balance-sheet facts."""
    return resolve.filter_balance_facts(resolve.resolve_facts(models(spark, data_dir).stg_sec_financials))


def union_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved flow and balance facts in one long table."""
    return panel.panel_long_facts(models(spark, data_dir).stg_sec_financials)


def competing_fact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution groups with more than one candidate fact."""
    return resolve.competing_fact_groups(models(spark, data_dir).stg_sec_financials)


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose value changed across filings."""
    return resolve.restatement_report(models(spark, data_dir).stg_sec_financials)


def derive_q4_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourth-quarter flows as annual minus nine-month figures."""
    return resolve.derive_q4_flows(resolve.resolve_facts(models(spark, data_dir).stg_sec_financials))


def figure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of each panel figure, with the days on which it was the known one."""
    return history.figure_history(models(spark, data_dir).stg_sec_financials)


def reconcile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-year, nine-month and annual figures that don't equal the sum of their quarters."""
    return figures.reconcile_periods(models(spark, data_dir).stg_sec_financials)


def find_tag_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmapped concepts that carry a metric's figures, and how many missing ones each could fill."""
    m = models(spark, data_dir)
    return candidates.find_tag_candidates(m.reported_facts, m.concept_tags)


# ---- panel steps -------------------------------------------------------------


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved facts pivoted to one row per company and quarter."""
    return panel.pivot_metrics(panel.panel_long_facts(models(spark, data_dir).stg_sec_financials))


def pivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved facts pivoted to one row per company and quarter."""
    return _wide(spark, data_dir).select(*panel.PIVOT_COLUMNS)


def year_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year and quarter number of each panel row."""
    return _wide(spark, data_dir).select(
        "company_id", "quarter_start", F.year("quarter_start").alias("year"), F.quarter("quarter_start").alias("quarter")
    )


def derived_gross_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported gross profit, else revenue minus cost, per panel row."""
    return panel.add_measures(_wide(spark, data_dir)).select("company_id", "quarter_start", "gross_profit")


def margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross, operating and net margin per panel row."""
    return panel.add_measures(_wide(spark, data_dir)).select(
        "company_id", "quarter_start", "gross_margin", "operating_margin", "net_margin"
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact's row key per panel row."""
    return _wide(spark, data_dir).select(
        "company_id", "quarter_start", row_key(F.col("company_id"), F.col("quarter_start")).alias("profitability_id")
    )


def revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-based revenue growth per panel row."""
    return panel.revenue_yoy(_wide(spark, data_dir)).select("company_id", "quarter_start", "revenue_yoy")


def calendar_revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue growth against the same calendar quarter a year earlier."""
    return panel.calendar_revenue_yoy(_wide(spark, data_dir))


def join_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro values of the exact quarter per panel row."""
    m = models(spark, data_dir)
    return panel.join_macro(_wide(spark, data_dir), m.stg_fred_macro).select(
        "company_id", "quarter_start", *panel.MACRO_MEASURES
    )


def join_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company attributes per panel row; unknown companies dropped."""
    m = models(spark, data_dir)
    return panel.join_company(m.int_quarterly_metrics, m.dim_company).select(
        "company_id", "quarter_start", "company_name", "ticker", "strategy"
    )


# ---- reports -----------------------------------------------------------------


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profitability fact, computed lazily from the raw tables."""
    return models(spark, data_dir).fct_profitability


def filter_year_range(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """The fact over a year range, by default its full one."""
    return reports.filter_year_range(_fact(spark, data_dir), lo, hi)


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years present in the fact, ascending."""
    return reports.distinct_years(_fact(spark, data_dir))


def ordered_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact in reading order."""
    return reports.ordered_fact(_fact(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty rows of the ordered fact."""
    return reports.preview_rows(_fact(spark, data_dir))


def latest_quarter(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Each company's latest fact row, by default over all years."""
    return reports.latest_quarter(reports.filter_year_range(_fact(spark, data_dir), lo, hi))


def has_prior_year(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Whether each company's latest quarter has its prior-year quarter."""
    fact = reports.filter_year_range(report_models(spark, data_dir).fct_profitability, lo, hi)
    return reports.has_prior_year(reports.latest_quarter(fact), fact).select("company_id", "quarter_start", "has_prior")


def kpi_snapshot(
    spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None, companies: list[str] | None = None
) -> DataFrame:
    """KPI snapshot per company, by default of all companies over all years."""
    fact = report_models(spark, data_dir).fct_profitability
    return reports.kpi_snapshot(reports.filter_year_range(fact, lo, hi), companies)


def format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the KPI snapshot."""
    return reports.format_kpis(kpi_snapshot(spark, data_dir))


def margin_series(
    spark: SparkSession, data_dir: str, margin: str = "operating_margin", companies: list[str] | None = None
) -> DataFrame:
    """One margin per company and quarter."""
    return reports.margin_series(_fact(spark, data_dir), margin, companies)


def revenue_billions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue in billions per company and quarter."""
    return reports.revenue_billions(_fact(spark, data_dir))


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable quarter label per fact row."""
    return reports.quarter_labels(_fact(spark, data_dir))


def macro_by_quarter(spark: SparkSession, data_dir: str, macro: str = "cpi") -> DataFrame:
    """One macro measure per quarter of the fact."""
    return reports.macro_by_quarter(_fact(spark, data_dir), macro)


def macro_overlay(
    spark: SparkSession, data_dir: str, margin: str = "operating_margin", macro: str = "cpi",
    lo: int | None = None, hi: int | None = None, companies: list[str] | None = None,
) -> DataFrame:
    """A margin of every company, or of those listed, next to a macro measure, in long form."""
    m = report_models(spark, data_dir)
    return reports.macro_overlay(
        reports.filter_year_range(m.fct_profitability, lo, hi), m.series_catalog, margin=margin, macro=macro, companies=companies
    )


def margin_gap(spark: SparkSession, data_dir: str, margin: str = "operating_margin") -> DataFrame:
    """Margin gap per peer pair and common quarter."""
    m = report_models(spark, data_dir)
    return reports.pair_margins(m.fct_profitability, m.inputs.peer_pairs, margin)


def widest_margin_gap(spark: SparkSession, data_dir: str, margin: str = "operating_margin") -> DataFrame:
    """Widest margin gap per peer pair."""
    return reports.widest_margin_gap(margin_gap(spark, data_dir, margin))


def pivot_companies(
    spark: SparkSession, data_dir: str, companies: list[str] | None = None, margin: str = "operating_margin"
) -> DataFrame:
    """A margin per quarter with one column for each listed company, by
    default those of the first peer pair of two different companies."""
    m = models(spark, data_dir)
    if companies is None:
        pairs = m.inputs.peer_pairs.where(F.col("company_a") != F.col("company_b"))
        companies = list(pairs.orderBy("pair_id").select("company_a", "company_b").first() or ())
    return reports.pivot_companies(m.fct_profitability, companies, margin)


def margin_stability(
    spark: SparkSession, data_dir: str, margin: str = "operating_margin", lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """Spread of one margin of each company over time."""
    return reports.margin_stability(reports.filter_year_range(_fact(spark, data_dir), lo, hi), margin)


def peer_margin_quantiles(spark: SparkSession, data_dir: str, margin: str = "operating_margin") -> DataFrame:
    """Approximate quartiles of one margin across companies per quarter."""
    return reports.peer_margin_quantiles(_fact(spark, data_dir), margin)


def strategy_durability(
    spark: SparkSession, data_dir: str, margin: str = "operating_margin", macro: str = "cpi",
    lo: int | None = None, hi: int | None = None,
) -> DataFrame:
    """Level and steadiness of each strategy's margins while a macro measure rises or falls."""
    m = models(spark, data_dir)
    return durability.strategy_durability(
        reports.filter_year_range(m.fct_profitability, lo, hi), m.stg_fred_macro, margin, macro
    )


def trailing_year_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit figures and margins over the last four quarters, per company and quarter."""
    return trailing.trailing_year_profitability(models(spark, data_dir).stg_sec_financials)


def _conformed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension without contradicting ids, computed but not published."""
    return company_rows.conform_companies(company_rows.company_verdicts(Inputs(spark, data_dir).companies))


def annual_return_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on equity of every reported year, split into margin, asset turnover and leverage."""
    return figures.annual_return_drivers(models(spark, data_dir).stg_sec_financials, _conformed_companies(spark, data_dir))


def match_peers_by_size(spark: SparkSession, data_dir: str, margin: str = "operating_margin") -> DataFrame:
    """Every cost leader beside the differentiator of the nearest revenue, per quarter."""
    measures = panel.add_measures(_wide(spark, data_dir))
    return peers.match_peers_by_size(measures, _conformed_companies(spark, data_dir), margin)


def explain_revenue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters without revenue inside each company's panel, and why it is missing."""
    m = models(spark, data_dir)
    return gaps.explain_revenue_gaps(m.stg_sec_financials, m.reported_facts, m.concept_tags, m.companies)


def publish_reports(
    spark: SparkSession, data_dir: str, margin: str = "operating_margin", macro: str = "cpi",
    lo: int | None = None, hi: int | None = None,
) -> DataFrame:
    """Build the fact once, store the six dashboard reports from it and return their row counts."""
    return publishing.publish_reports(
        models(spark, data_dir), default_warehouse(spark, data_dir, "reports"), margin, macro, lo, hi
    )


# ---- quality -----------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts in the key columns of the dimension and the fact."""
    m = models(spark, data_dir)
    return quality.check_not_null(m.dim_company, m.fct_profitability)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key repeats in the dimension and the fact (NULL keys count)."""
    m = models(spark, data_dir)
    return quality.check_unique(m.dim_company, m.fct_profitability)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy labels outside the accepted list."""
    return quality.check_accepted_values(models(spark, data_dir).dim_company)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact and panel rows whose company has no dimension row."""
    m = report_models(spark, data_dir)
    return quality.check_relationships(m.fct_profitability, m.int_quarterly_metrics, m.dim_company)


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and operating margins outside [-1, 1]."""
    return quality.check_accepted_range(_fact(spark, data_dir))


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected companies and series missing from the raw tables."""
    m = models(spark, data_dir)
    return ingest.check_coverage(m.companies, m.series_catalog, m.tagged_facts, m.tagged_series)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten checks with counts and PASS/FAIL, printed, with a warning when
    one fails; the batch runner (`python -m finpanel check`) then fails."""
    m = report_models(spark, data_dir)
    return wh.run_checks(m.dim_company, m.fct_profitability, fail_on_check_failure=False)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per company, per series and per raw table."""
    m = models(spark, data_dir)
    return ingest.row_counts(
        m.tagged_facts,
        m.tagged_series,
        {"reported_facts": m.reported_facts, "macro_observations": m.macro_observations},
    )


def conform_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dimension row per company; ids whose rows contradict each other are
    set aside, with all their rows and the reason, in a table of their own."""
    delivered = Inputs(spark, data_dir).companies
    target = default_warehouse(spark, data_dir, "companies")
    target.ensure(spark, target.marts_namespace)
    verdicts = save_table(company_rows.company_verdicts(delivered), *target.table(target.marts_namespace, "company_verdicts"))
    save_table(
        company_rows.contradicting_companies(delivered, verdicts),
        *target.table(target.marts_namespace, "contradicting_companies"),
    )
    return company_rows.conform_companies(verdicts)


def unmatched_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filers missing from the company dimension, with what each would add."""
    m = models(spark, data_dir)
    return company_rows.unmatched_filers(m.reported_facts, m.concept_tags, m.companies)


# ---- screening and validation ------------------------------------------------


def screen_sql_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and reason for every logged SQL text."""
    return screening.screen_sql_log(Inputs(spark, data_dir).query_log)


def recurring_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions that the logged SQL texts ask again with other values, and how often."""
    return screening.recurring_questions(Inputs(spark, data_dir).query_log)


def strip_code_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged SQL texts without an accidental code fence."""
    return screening.strip_code_fences_log(Inputs(spark, data_dir).query_log)


def strip_sql_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged SQL texts with comments replaced by one space."""
    return screening.strip_sql_comments_log(Inputs(spark, data_dir).query_log)


def quarantine_raw_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw facts that staging would drop or misread: write them to
    their own table, print counts per reason, return the table."""
    target = default_warehouse(spark, data_dir, "quarantine")
    target.ensure(spark, target.raw_namespace)
    rows = quarantine.quarantine_raw_facts(Inputs(spark, data_dir).reported_facts)
    written = save_table(rows, *target.table(target.raw_namespace, "quarantined_facts"))
    for r in quarantine.quarantine_counts(written).orderBy("reason").collect():
        print(f"{r['reason']}: {r['row_count']}")
    return written


# ---- sources and sinks -------------------------------------------------------


def scan_raw_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw fact table as it is; a missing path is an error."""
    return scan_parquet(spark, table_path(data_dir, "reported_facts"), INPUT_SCHEMAS["reported_facts"])


def flatten_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current company-facts documents flattened to us-gaap observations;
    unparseable documents are set aside, with their path, in a table."""
    landed = Inputs(spark, data_dir).landed_files
    target = default_warehouse(spark, data_dir, "flatten")
    target.ensure(spark, target.raw_namespace)
    parsed = save_table(documents.parsed_company_facts(landed), *target.table(target.raw_namespace, "parsed_documents"))
    save_table(documents.unparseable_documents(parsed), *target.table(target.raw_namespace, "unparseable_documents"))
    return documents.company_fact_rows(parsed)


def flatten_series_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current series documents, one row per observation."""
    return documents.flatten_series_observations(Inputs(spark, data_dir).landed_files)


def ingest_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land company-facts documents as the raw fact table (written, with bad
    documents set aside and counts per company printed) and return it."""
    return wh.land_company_facts(Inputs(spark, data_dir), default_warehouse(spark, data_dir, "ingest"))


def ingest_macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land series documents as the raw macro table (written, with counts
    per series printed) and return it."""
    return wh.land_macro_series(Inputs(spark, data_dir), default_warehouse(spark, data_dir, "ingest"))


def macro_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the landed series documents would change in the stored macro table."""
    i = Inputs(spark, data_dir)
    return revisions.macro_revisions(i.macro_observations, documents.flatten_series_observations(i.landed_files))


def stack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw facts and flattened documents stacked by column name."""
    i = Inputs(spark, data_dir)
    return ingest.stack_sources(i.reported_facts, i.landed_files)


def sink_raw_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw long fact table as Parquet (replacing the folder) and
    return what reads back."""
    return write_parquet(models(spark, data_dir).tagged_facts, f"{default_warehouse(spark, data_dir, 'raw_facts').root}/raw_facts")


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw inputs as tables and return their row counts."""
    return wh.load_raw_tables(spark, data_dir, default_warehouse(spark, data_dir, "raw"))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish views and mart tables, run the checks (reporting failures as
    warnings here; the batch runner fails on them) and return the fact."""
    return wh.build_warehouse(models(spark, data_dir), default_warehouse(spark, data_dir), fail_on_check_failure=False)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild from landed documents and return the quality report (failures
    reported as warnings here; the batch runner fails on them)."""
    return wh.full_refresh(Inputs(spark, data_dir), default_warehouse(spark, data_dir, "refresh"), fail_on_check_failure=False)


ADHOC_EXAMPLE_SQL = """
SELECT company_id, year, count(*) AS quarters, avg(gross_margin) AS avg_gross_margin,
       avg(operating_margin) AS avg_operating_margin
FROM fct_profitability
WHERE year IS NOT NULL
GROUP BY company_id, year
"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, sql: str = ADHOC_EXAMPLE_SQL, published: wh.Warehouse | None = None
) -> DataFrame:
    """Run a SELECT (by default: margins per company and year) over the marts:
    those in the warehouse `published`, or else computed from the raw tables."""
    if published:
        return wh.adhoc_sql(spark, sql, publishing.read_marts(spark, published))
    m = models(spark, data_dir)
    return wh.adhoc_sql(spark, sql, {"fct_profitability": m.fct_profitability, "dim_company": m.dim_company})


# ---- streaming -----------------------------------------------------------------


def streaming_sql_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the query log as a stream into an append-only verdict table
    (resuming from saved progress) and return the verdicts."""
    from finpanel.streaming.sql_screen import ScreenStream, screen_available

    source = table_path(data_dir, "query_log")
    stream = ScreenStream.for_source(job_folder(spark, "streams", "sql_screen"), source)
    return screen_available(spark, source, stream)


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the profitability fact from raw facts read as a stream
    (resuming from saved progress) and return the maintained table."""
    from finpanel.streaming.fact_refresh import FactRefresh, refresh_available

    source = table_path(data_dir, "reported_facts")
    refresh = FactRefresh.for_source(job_folder(spark, "streams", "fact_refresh"), source)
    return refresh_available(spark, source, Inputs(spark, data_dir), refresh)


# ---- further analyses ----------------------------------------------------------


def peer_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of operating-margin gaps over all peer pairs, per quarter."""
    return reports.peer_gap_distribution(margin_gap(spark, data_dir))


def macro_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each company's operating margin with each macro series
    at lags of 0 to 4 quarters."""
    m = models(spark, data_dir)
    return reports.macro_lag_correlation(m.fct_profitability, m.stg_fred_macro)


def fact_by_year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profitability fact published in one folder per calendar year, so
    year-range reports over the table read only the years they ask for."""
    target = default_warehouse(spark, data_dir, "fact_by_year")
    target.ensure(spark, target.marts_namespace)
    return save_partitioned_table(
        models(spark, data_dir).fct_profitability,
        *target.table(target.marts_namespace, "fct_profitability_by_year"),
        "year",
    )


def restated_quarter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far restatements moved each company's quarterly revenue."""
    return resolve.restated_quarter_impact(models(spark, data_dir).stg_sec_financials)
