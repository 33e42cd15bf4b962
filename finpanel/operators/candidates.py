"""Concepts that the concept mapping lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.defaults import TAXONOMY, UNIT
from finpanel.functions.dates import parse_iso_date
from finpanel.functions.finance import decimal_number

PERIOD_KEYS = ("cik", "start", "end")


def find_tag_candidates(facts: DataFrame, concept_tags: DataFrame) -> DataFrame:
    """For every unmapped concept and every metric that some filer reports for
    the same period: periods with both (`n_both`), those of them where a value
    of one equals a value of the other (`n_equal`), and periods with only the
    concept (`n_new`), whose missing figures the concept could fill.

    Facts are first grouped by period and value, which drops refilings before
    any pairing and puts equal values side by side.  What a period then holds
    for a concept is at most the set of metrics, so no pair of facts is built."""
    text_start, text_end = F.col("start"), F.col("end")
    usable = (
        (F.col("taxonomy") == F.lit(TAXONOMY)) & (F.col("unit") == F.lit(UNIT))
        & parse_iso_date(text_end).isNotNull()
        & (text_start.isNull() | parse_iso_date(text_start).isNotNull())
    )
    # An empty text is no date, so it can stand for a missing start.
    numbers = facts.where(usable).select(
        "cik", F.coalesce(text_start, F.lit("")).alias("start"), "end", "concept", decimal_number(F.col("val")).alias("value")
    ).where(F.col("value").isNotNull())
    tags = concept_tags.select("concept", "metric").distinct()

    mapped = numbers.join(tags, "concept")
    same_value = mapped.groupBy(*PERIOD_KEYS, "value").agg(F.collect_set("metric").alias("equal"))
    metrics = same_value.groupBy(*PERIOD_KEYS).agg(F.array_distinct(F.flatten(F.collect_set("equal"))).alias("metrics"))
    unmapped = numbers.join(tags, "concept", "left_anti").distinct()
    concepts = (
        unmapped.join(same_value, [*PERIOD_KEYS, "value"], "left")
        .groupBy(*PERIOD_KEYS, "concept")
        .agg(F.flatten(F.collect_set("equal")).alias("equal"))
        .join(metrics, [*PERIOD_KEYS], "left")
    )
    # The NULL beside a period's metrics counts the concept's periods.
    with_total = F.concat(F.coalesce("metrics", F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    counts = (
        concepts.select("concept", "equal", F.explode(with_total).alias("metric"))
        .groupBy("concept", "metric")
        .agg(F.count(F.lit(1)).alias("n_both"), F.count_if(F.array_contains("equal", F.col("metric"))).alias("n_equal"))
    )
    periods = F.max(F.when(F.col("metric").isNull(), F.col("n_both"))).over(Window.partitionBy("concept"))
    return (
        counts.withColumn("n_new", periods - F.col("n_both"))
        .where(F.col("metric").isNotNull())
        .select("concept", "metric", "n_both", "n_equal", "n_new")
    )
