"""The company-by-quarter panel and the published profitability fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.defaults import MACRO_MEASURES, METRIC_COLUMNS, YOY_LAG_ROWS
from finpanel.functions.dates import quarter_of, year_of
from finpanel.functions.finance import derived_gross_profit, growth, margin, surrogate_key
from finpanel.operators.resolve import LONG_COLUMNS, panel_scope, resolve_facts

PANEL_KEYS = ("company_id", "quarter_start")

PIVOT_COLUMNS = PANEL_KEYS + tuple(col for _, col in METRIC_COLUMNS)

MEASURE_COLUMNS = (
    "revenue", "cost_of_revenue", "gross_profit", "operating_income", "net_income",
    "assets", "liabilities", "gross_margin", "operating_margin", "net_margin", "revenue_yoy",
)

PANEL_COLUMNS = PANEL_KEYS + ("year", "quarter") + MEASURE_COLUMNS + MACRO_MEASURES

FACT_COLUMNS = (
    ("profitability_id",) + PANEL_KEYS[:1] + ("company_name", "ticker", "strategy")
    + PANEL_KEYS[1:] + ("year", "quarter") + MEASURE_COLUMNS + MACRO_MEASURES
)


def panel_long_facts(staged: DataFrame) -> DataFrame:
    """Resolved long facts that feed the panel: one value per company,
    quarter and metric, flows from standalone quarters and balances from
    instants.  The flow and balance scopes are disjoint, so one resolution
    over their union equals resolving each and stacking the results."""
    return resolve_facts(staged.where(panel_scope()), tie_break=False).select(*LONG_COLUMNS)


def pivot_metrics(long_facts: DataFrame, metric_columns=METRIC_COLUMNS) -> DataFrame:
    """One wide row per company and quarter (NULL quarter included), one
    column per metric; gaps in the quarter sequence stay gaps."""
    return long_facts.groupBy(*PANEL_KEYS).agg(
        *[F.max(F.when(F.col("metric") == F.lit(m), F.col("value"))).alias(c) for m, c in metric_columns]
    )


def company_quarter_window() -> Window:
    """Each company's panel rows by quarter, a NULL quarter last."""
    return Window.partitionBy("company_id").orderBy(F.col("quarter_start").asc_nulls_last())


def revenue_yoy(wide: DataFrame, lag_rows: int = YOY_LAG_ROWS) -> DataFrame:
    """Add `revenue_yoy`: revenue against the revenue `lag_rows` panel rows
    earlier.  It counts rows, not quarters, so after a gap it compares other
    periods; balance-only rows count.  NULL on a missing or zero base."""
    base = F.lag("revenue", lag_rows).over(company_quarter_window())
    return wide.withColumn("revenue_yoy", growth(F.col("revenue"), base))


def calendar_revenue_yoy(wide: DataFrame) -> DataFrame:
    """Revenue against the same company's quarter exactly one year earlier,
    whatever gaps lie between.  A range frame over a quarter index finds that
    row inside the per-company window, without a self-join."""
    index = F.year("quarter_start") * 4 + F.quarter("quarter_start")
    w = Window.partitionBy("company_id").orderBy(index).rangeBetween(-4, -4)
    base = F.first("revenue").over(w)
    return wide.select(
        *PANEL_KEYS,
        F.when(F.col("quarter_start").isNotNull(), growth(F.col("revenue"), base)).alias("revenue_yoy_calendar"),
    )


def add_measures(wide: DataFrame) -> DataFrame:
    """Calendar year and quarter, derived gross profit and the three margins."""
    revenue = F.col("revenue")
    gross = derived_gross_profit(F.col("gross_profit_reported"), revenue, F.col("cost_of_revenue"))
    return wide.select(
        "*",
        year_of("quarter_start").alias("year"),
        quarter_of("quarter_start").alias("quarter"),
        gross.alias("gross_profit"),
        margin(gross, revenue).alias("gross_margin"),
        margin(F.col("operating_income"), revenue).alias("operating_margin"),
        margin(F.col("net_income"), revenue).alias("net_margin"),
    )


def join_macro(panel: DataFrame, macro: DataFrame, measures=MACRO_MEASURES) -> DataFrame:
    """Attach the macro columns of the exact same quarter (left join, no
    carry-forward; a NULL quarter matches nothing).

    The macro table is grouped by calendar quarter of a `yyyy-mm-dd` date, so
    it has at most 4 rows per year of four-digit years (under 40,000 rows of
    six numbers) however large the observations grow: its broadcast is
    bounded by construction and needs no runtime check."""
    quarterly = macro.select("quarter_start", *measures).where(F.col("quarter_start").isNotNull())
    return panel.join(F.broadcast(quarterly), "quarter_start", "left")


def int_quarterly_metrics(staged: DataFrame, macro: DataFrame) -> DataFrame:
    """Company-by-quarter panel: metrics, derived gross profit, margins,
    row-based year-over-year growth and macro context.

    The resolved facts are hash-partitioned by company once; the pivot
    (grouped by company and quarter) and the growth window (per company) both
    reuse that partitioning, so the panel costs one exchange after resolution.
    A company has at most one row per calendar quarter here, so even the
    largest filer's partition is small.
    """
    long_facts = panel_long_facts(staged).repartition("company_id")
    wide = pivot_metrics(long_facts)
    panel = revenue_yoy(add_measures(wide))
    return join_macro(panel, macro).select(*PANEL_COLUMNS)


def join_company(panel: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach company name, ticker and strategy; panel rows of companies
    missing from the dimension are dropped, and an id with two dimension rows
    gives two rows."""
    attrs = dim.select("company_id", "company_name", "ticker", "strategy")
    return panel.join(attrs, "company_id", "inner")


def fct_profitability(panel: DataFrame, dim: DataFrame) -> DataFrame:
    """The published profitability fact: the panel with company attributes
    and its row key."""
    joined = join_company(panel, dim)
    return joined.withColumn(
        "profitability_id", surrogate_key(F.col("company_id"), F.col("quarter_start"))
    ).select(*FACT_COLUMNS)
