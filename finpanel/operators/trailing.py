"""Profitability over the last four quarters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.defaults import FLOW_METRICS
from finpanel.functions.finance import derived_gross_profit, margin
from finpanel.operators.panel import PANEL_KEYS, pivot_metrics
from finpanel.operators.resolve import quarterly_flows

SUMMED_METRICS = ("revenue", "gross_profit", "operating_income", "net_income")


def trailing_year(flows: DataFrame) -> DataFrame:
    """Sums and margins over a quarter and the three calendar quarters before
    it, for every company and quarter with a figure in `flows` (long facts).

    A sum is NULL unless all four quarters have the figure: the frame goes by
    the calendar, so an older quarter never stands in for a missing one.  One
    exchange on the company serves the pivot and the frame."""
    dated = flows.where(F.col("quarter_start").isNotNull()).repartition("company_id")
    wide = pivot_metrics(dated, [(m, m) for m in FLOW_METRICS]).withColumn(
        "gross_profit", derived_gross_profit(F.col("gross_profit"), F.col("revenue"), F.col("cost_of_revenue"))
    )
    number = F.year("quarter_start") * 4 + F.quarter("quarter_start")
    last_four = Window.partitionBy("company_id").orderBy(number).rangeBetween(-3, 0)

    def complete_sum(metric: str) -> Column:
        return F.when(F.count(metric).over(last_four) == 4, F.sum(metric).over(last_four)).alias(metric)

    sums = wide.select(*PANEL_KEYS, *(complete_sum(m) for m in SUMMED_METRICS))
    return sums.select(
        "*",
        margin(F.col("gross_profit"), F.col("revenue")).alias("gross_margin"),
        margin(F.col("operating_income"), F.col("revenue")).alias("operating_margin"),
        margin(F.col("net_income"), F.col("revenue")).alias("net_margin"),
    )


def trailing_year_profitability(staged: DataFrame) -> DataFrame:
    """Trailing-year figures of staged facts.  Fourth quarters, which filers
    report only within the year, are filled in from annual and nine-month
    figures."""
    return trailing_year(quarterly_flows(staged))
