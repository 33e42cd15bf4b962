"""Figures by the exact period they were reported for: sums that don't add up
and the drivers of a year's return on equity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.defaults import FLOW_METRICS
from finpanel.session import shared_work_dir

FIGURE_KEYS = ("company_id", "metric", "period_start", "period_end", "period_type")

# Periods of two, three and four quarters.  By the bands that define the
# period types, no other number of quarters is as long.
PERIODS_OF_QUARTERS = ("half", "ytd9", "annual")


def period_figures(staged: DataFrame) -> DataFrame:
    """One value per company, metric and reporting period: that of the
    preferred tag, then the latest filing, then the greatest value.  The
    maximum is taken before the shuffle too, so refilings don't travel."""
    preference = F.struct((-F.col("concept_priority")).alias("tag"), "filed", "value")
    return staged.groupBy(*FIGURE_KEYS).agg(F.max(preference)["value"].alias("value"))


def reconcile_periods(staged: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Half-year, nine-month and annual figures that differ by `tolerance` or
    more from the quarters that cover them without gap or overlap.  Of several
    such chains of quarters the one with the nearest sum counts.

    Chains grow by a join on the day after the last quarter's end.  They work
    on one row per figure, stored once, not on the filed facts."""
    shared_work_dir(staged.sparkSession)
    dated = F.col("period_start").isNotNull() & F.col("period_end").isNotNull()
    wanted = F.col("metric").isin(*FLOW_METRICS) & F.col("period_type").isin("quarter", *PERIODS_OF_QUARTERS)
    figures = period_figures(staged.where(dated & wanted)).checkpoint()
    quarters = figures.where(F.col("period_type") == F.lit("quarter"))
    following = quarters.select(
        "company_id", "metric", F.date_sub("period_start", 1).alias("chain_end"),
        F.col("period_end").alias("_end"), F.col("value").alias("_value"),
    )
    chains = quarters.select("company_id", "metric", "period_start", F.col("period_end").alias("chain_end"), F.col("value").alias("total"))
    covered = []
    for period_type in PERIODS_OF_QUARTERS:
        chains = chains.join(following, ["company_id", "metric", "chain_end"]).select(
            "company_id", "metric", "period_start", F.col("_end").alias("chain_end"), (F.col("total") + F.col("_value")).alias("total")
        )
        longer = figures.where(F.col("period_type") == F.lit(period_type))
        sums = chains.withColumnRenamed("chain_end", "period_end")
        covered.append(longer.join(sums, ["company_id", "metric", "period_start", "period_end"]))
    half, nine_months, annual = covered
    difference = F.abs(F.col("value") - F.col("total"))
    return (
        half.unionByName(nine_months).unionByName(annual)
        .groupBy(*FIGURE_KEYS, "value")
        .agg(F.min(F.struct(difference.alias("difference"), "total")).alias("_nearest"))
        .where(F.col("_nearest.difference") >= tolerance)
        .select(*FIGURE_KEYS, "value", F.col("_nearest.total").alias("quarters_sum"))
    )


def ratio(numerator: str, divisor: str) -> Column:
    """A quotient, defined only for a divisor above zero."""
    return F.when(F.col(divisor) > 0, F.col(numerator) / F.col(divisor))


def annual_return_drivers(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return on equity of every reported year, split into net margin, asset
    turnover and leverage, with the company's strategy.

    Income is that of exactly the same period and balances are those of its
    last day.  A company absent from `dimension` has no strategy."""
    shared_work_dir(staged.sparkSession)
    flow = F.col("metric").isin("revenue", "net_income") & (F.col("period_type") == F.lit("annual"))
    balance = F.col("metric").isin("assets", "liabilities") & F.col("period_start").isNull() & F.col("period_end").isNotNull()
    figures = period_figures(staged.where(flow | balance)).checkpoint()

    def of(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == F.lit(metric), F.col("value"))).alias(metric)

    years = figures.where(flow).groupBy("company_id", "period_start", "period_end").agg(of("revenue"), of("net_income"))
    balances = figures.where(balance).groupBy("company_id", "period_end").agg(of("assets"), of("liabilities"))
    return (
        years.where(F.col("revenue").isNotNull())
        .join(balances, ["company_id", "period_end"], "left")
        .join(dimension.select("company_id", "strategy"), "company_id", "left")
        .withColumn("equity", F.col("assets") - F.col("liabilities"))
        .select(
            "company_id", "strategy", "period_start", "period_end", "revenue", "net_income", "assets", "liabilities",
            ratio("net_income", "revenue").alias("net_margin"),
            ratio("revenue", "assets").alias("asset_turnover"),
            ratio("assets", "equity").alias("leverage"),
            ratio("net_income", "equity").alias("return_on_equity"),
        )
    )
