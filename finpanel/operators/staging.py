"""Staging: typed, classified filing facts and cleaned macro observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.defaults import MACRO_MEASURES
from finpanel.functions.dates import parse_iso_date, period_days, quarter_start
from finpanel.functions.finance import decimal_number, strict_double
from finpanel.functions.periods import classify_period

CAST_FACT_COLUMNS = (
    "company_id", "company_name", "cik", "metric", "concept", "concept_priority",
    "value", "period_start", "period_end", "fy", "fp", "form", "filed",
)

STAGED_FACT_COLUMNS = CAST_FACT_COLUMNS + ("period_days", "quarter_start", "period_type")


def drop_incomplete_facts(tagged: DataFrame) -> DataFrame:
    """Tagged facts with both a value and a period end, judged on the raw
    text: an end that is not a real date is kept here."""
    return tagged.where(F.col("val").isNotNull() & F.col("end").isNotNull())


def cast_fact_columns(complete: DataFrame) -> DataFrame:
    """Type the complete facts: `val` as a double (non-numeric text fails the
    job), period bounds and filing date as dates (NULL when not a real date);
    unit and frame are dropped."""
    return complete.select(
        "company_id", "company_name", "cik", "metric", "concept", "concept_priority",
        strict_double(F.col("val"), "val").alias("value"),
        parse_iso_date("start").alias("period_start"),
        parse_iso_date("end").alias("period_end"),
        "fy", "fp", "form",
        parse_iso_date("filed").alias("filed"),
    )


def classify_facts(typed: DataFrame) -> DataFrame:
    """Add period length, calendar quarter of the period end and period type."""
    days = period_days("period_start", "period_end")
    return typed.select(
        *CAST_FACT_COLUMNS,
        days.alias("period_days"),
        quarter_start("period_end").alias("quarter_start"),
        classify_period(days).alias("period_type"),
    )


def stg_sec_financials(tagged: DataFrame) -> DataFrame:
    """Typed, classified staging facts, one per complete tagged fact."""
    return tagged.transform(drop_incomplete_facts).transform(cast_fact_columns).transform(classify_facts)


def clean_observations(observations: DataFrame) -> DataFrame:
    """Drop NULL and `.` values, then read date and value leniently: junk
    dates and values become NULL but their rows stay."""
    return observations.where(F.col("value").isNotNull() & (F.col("value") != F.lit("."))).select(
        "series_id",
        parse_iso_date("date").alias("obs_date"),
        decimal_number(F.col("value")).alias("value"),
    )


def resample_quarterly(clean: DataFrame) -> DataFrame:
    """Plain mean of each series per calendar quarter; a quarter whose values
    are all junk still exists with a NULL mean."""
    return clean.groupBy("series_id", quarter_start("obs_date").alias("quarter_start")).agg(
        F.avg("value").alias("value")
    )


def pivot_macro(quarterly: DataFrame, series_catalog: DataFrame, measures=MACRO_MEASURES) -> DataFrame:
    """One row per quarter any catalogued series has, one column per measure:
    the largest quarterly mean among series carrying that measure.  Written as
    conditional aggregates so it costs a single aggregation."""
    catalog = series_catalog.select("series_id", "measure")
    tagged = quarterly.join(catalog, "series_id")
    return tagged.groupBy("quarter_start").agg(
        *[F.max(F.when(F.col("measure") == F.lit(m), F.col("value"))).alias(m) for m in measures]
    )


def stg_fred_macro(tagged_series: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Wide quarterly macro table from catalogued observations.  Its size is
    bounded by the number of calendar quarters, whatever the input size."""
    return pivot_macro(resample_quarterly(clean_observations(tagged_series)), series_catalog)
