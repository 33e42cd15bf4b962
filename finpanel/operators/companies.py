"""Mending the company dimension: one row per company, and filers it lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.defaults import ACCEPTED_STRATEGIES, TAXONOMY, UNIT
from finpanel.functions.dates import parse_iso_date
from finpanel.operators.durability import strategy_label
from finpanel.operators.tagging import DIM_COMPANY_COLUMNS, tag_concepts

NO_ID = "no company id"
SEVERAL_FILERS = "several filer numbers"
SEVERAL_STRATEGIES = "several strategies"


def company_verdicts(companies: DataFrame) -> DataFrame:
    """One row per delivered company id: its attributes, and in `reason` why
    they contradict each other, NULL if they don't.

    An id's attributes are its only filer number, its accepted strategy label,
    and the first in order of its names and of its tickers."""
    label = strategy_label(F.col("strategy"))
    accepted = F.when(label.isin(*ACCEPTED_STRATEGIES), label)
    reason = (
        F.when(F.col("company_id").isNull(), F.lit(NO_ID))
        .when(F.col("cik") != F.col("_last_cik"), F.lit(SEVERAL_FILERS))
        .when(F.col("strategy") != F.col("_last_strategy"), F.lit(SEVERAL_STRATEGIES))
    )
    return (
        companies.groupBy("company_id")
        .agg(
            F.min("company_name").alias("company_name"),
            F.min("cik").alias("cik"),
            F.max("cik").alias("_last_cik"),
            F.min("ticker").alias("ticker"),
            F.min(accepted).alias("strategy"),
            F.max(accepted).alias("_last_strategy"),
        )
        .select(*DIM_COMPANY_COLUMNS, reason.alias("reason"))
    )


def conform_companies(verdicts: DataFrame) -> DataFrame:
    """The dimension: ids without a contradiction, one row each, with an
    accepted strategy label or none."""
    return verdicts.where(F.col("reason").isNull()).select(*DIM_COMPANY_COLUMNS)


def contradicting_companies(companies: DataFrame, verdicts: DataFrame) -> DataFrame:
    """All delivered rows of the ids left out of the dimension, with the reason."""
    out = verdicts.where(F.col("reason").isNotNull()).select(F.col("company_id").alias("_id"), "reason")
    return companies.join(out, F.col("company_id").eqNullSafe(F.col("_id"))).select(*DIM_COMPANY_COLUMNS, "reason")


def unmatched_filers(
    facts: DataFrame, concept_tags: DataFrame, companies: DataFrame, taxonomy: str = TAXONOMY, unit: str = UNIT
) -> DataFrame:
    """Filers that the company dimension lacks, with what each would add to the
    panel's raw facts: rows, distinct metrics and the latest filing date.

    Facts are counted per filer and metric first, which leaves a handful of
    rows of any filer for the look at the dimension."""
    scoped = facts.where((F.col("taxonomy") == F.lit(taxonomy)) & (F.col("unit") == F.lit(unit)))
    reduced = tag_concepts(scoped.select("cik", "concept", "filed"), concept_tags).groupBy("cik", "metric").agg(
        F.count(F.lit(1)).alias("_facts"), F.max(parse_iso_date("filed")).alias("_filed")
    )
    return (
        reduced.join(companies.select("cik"), "cik", "left_anti")
        .groupBy("cik")
        .agg(
            F.sum("_facts").alias("n_facts"),
            F.count("metric").alias("n_metrics"),
            F.max("_filed").alias("last_filed"),
        )
    )
