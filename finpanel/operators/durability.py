"""Which strategy holds its margins while the economy rises or falls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.defaults import MACRO_MEASURES, MARGIN_COLUMNS
from finpanel.functions.sqltext import strip_outer_whitespace
from finpanel.operators.medians import exact_medians
from finpanel.session import shared_work_dir

#: Two macro values this close, relative to the larger, are equal.
FLAT_TOLERANCE = 1e-9


def strategy_label(strategy: Column) -> Column:
    """A delivered strategy label in lower case, without outer white space."""
    return F.lower(strip_outer_whitespace(strategy))


def economic_phases(macro: DataFrame, measure: str = "cpi") -> DataFrame:
    """Per quarter of the macro table, whether `measure` is `rising`, `falling`
    or `flat` against the same quarter one year earlier; `unknown` where either
    value is missing."""
    now = macro.where(F.col("quarter_start").isNotNull()).select("quarter_start", F.col(measure).alias("_now"))
    earlier = now.select(F.add_months("quarter_start", 12).alias("quarter_start"), F.col("_now").alias("_earlier"))
    change = F.col("_now") - F.col("_earlier")
    flat = F.abs(change) <= FLAT_TOLERANCE * F.greatest(F.abs("_now"), F.abs("_earlier"))
    phase = F.when(change.isNull(), "unknown").when(flat, "flat").when(change > 0, "rising").otherwise("falling")
    return now.join(F.broadcast(earlier), "quarter_start", "left").select("quarter_start", phase.alias("phase"))


def strategy_durability(
    fact: DataFrame, macro: DataFrame, margin: str = "operating_margin", measure: str = "cpi"
) -> DataFrame:
    """Per strategy and economic phase: companies, company-quarters, the median
    margin over these, and the median swing, which is the median over companies
    with two or more quarters there of the standard deviation of their margins.

    High margins with a small swing in falling phases are what the question
    behind the panel asks for.  Strategies are few and hold very many quarters
    each, so the medians are taken over a range-sorted table and no strategy
    gathers in one task.  The macro table has one row per calendar quarter,
    whatever the input, so it is broadcast."""
    if margin not in MARGIN_COLUMNS or measure not in MACRO_MEASURES:
        raise ValueError(f"unknown margin {margin!r} or macro measure {measure!r}")
    shared_work_dir(fact.sparkSession)
    quarters = (
        fact.where(F.col(margin).isNotNull())
        .groupBy("company_id", "quarter_start", strategy_label(F.col("strategy")).alias("strategy"))
        .agg(F.max(margin).alias("value"))
    )
    placed = quarters.join(F.broadcast(economic_phases(macro, measure)), "quarter_start", "left").select(
        "company_id", "strategy", F.coalesce("phase", F.lit("unknown")).alias("phase"), "value"
    ).checkpoint()
    companies = placed.groupBy("strategy", "phase", "company_id").agg(
        F.count(F.lit(1)).alias("quarters"), F.stddev_samp("value").alias("swing")
    )
    counts = companies.groupBy("strategy", "phase").agg(
        F.count(F.lit(1)).alias("n_companies"), F.sum("quarters").alias("n_quarters")
    )
    values = placed.select("strategy", "phase", F.lit("margin").alias("kind"), "value").unionByName(
        companies.select("strategy", "phase", F.lit("swing").alias("kind"), F.col("swing").alias("value"))
    )
    medians = exact_medians(values, ["strategy", "phase", "kind"], "value")

    def median_of(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == F.lit(kind), F.col("median")))

    # Grouping, unlike a join, keeps the companies without a strategy together.
    return counts.unionByName(medians, allowMissingColumns=True).groupBy("strategy", "phase").agg(
        F.max("n_companies").alias("n_companies"),
        F.max("n_quarters").alias("n_quarters"),
        median_of("margin").alias("median_margin"),
        median_of("swing").alias("median_swing"),
    )
