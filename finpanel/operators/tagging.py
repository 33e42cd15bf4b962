"""Tagging raw facts and observations with the warehouse's lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.defaults import OBSERVATION_START, TAXONOMY, UNIT
from finpanel.functions.dates import parse_iso_date

TAGGED_FACT_COLUMNS = (
    "concept", "unit", "start", "end", "val", "fy", "fp", "form", "filed", "frame",
    "company_id", "company_name", "cik", "metric", "concept_priority",
)

DIM_COMPANY_COLUMNS = ("company_id", "company_name", "cik", "ticker", "strategy")


def dim_company(companies: DataFrame) -> DataFrame:
    """The company dimension: each distinct delivered row once, values copied
    as they are (rows sharing an id but differing elsewhere are all kept)."""
    return companies.select(*DIM_COMPANY_COLUMNS).distinct()


def filter_unit(facts: DataFrame, unit: str = UNIT) -> DataFrame:
    """Facts reported in exactly `unit` (case-sensitive)."""
    return facts.where(F.col("unit") == F.lit(unit))


def tag_concepts(facts: DataFrame, concept_tags: DataFrame) -> DataFrame:
    """Attach `metric` and `concept_priority` to facts of a mapped concept;
    facts of unmapped concepts are dropped."""
    tags = concept_tags.select("concept", "metric", F.col("priority").alias("concept_priority"))
    return facts.join(tags, "concept").select(
        *[c for c in facts.columns], "metric", "concept_priority"
    )


def tag_companies(
    facts: DataFrame,
    concept_tags: DataFrame,
    companies: DataFrame,
    taxonomy: str = TAXONOMY,
    unit: str = UNIT,
) -> DataFrame:
    """The raw long fact table: `taxonomy`/`unit` facts of mapped concepts,
    tagged with id, name and filer number from the company dimension.

    Filters on taxonomy and unit reach the Parquet scan.  Each distinct
    company row joins, so a filer with two differing rows gives two rows;
    filers missing from the dimension drop out.  Spark broadcasts a dimension
    of small size; beyond that, adaptive execution splits the partition of a
    filer that holds a large share of all facts.
    """
    scoped = facts.where((F.col("taxonomy") == F.lit(taxonomy)) & (F.col("unit") == F.lit(unit)))
    tagged = tag_concepts(scoped, concept_tags)
    dim = dim_company(companies).select("cik", "company_id", "company_name").where(F.col("cik").isNotNull())
    return tagged.join(dim, "cik").select(*TAGGED_FACT_COLUMNS)


def tag_series(observations: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Observations of catalogued series, labelled from the catalog; series
    missing from the catalog are dropped."""
    catalog = series_catalog.select("series_id", F.col("label").alias("_catalog_label"))
    return observations.join(catalog, "series_id").select(
        "series_id", F.col("_catalog_label").alias("label"), "date", "value"
    )


def filter_observation_start(observations: DataFrame, start: str = OBSERVATION_START) -> DataFrame:
    """Observations dated on or after `start`; unreadable dates are removed."""
    return observations.where(parse_iso_date("date") >= F.to_date(F.lit(start)))
