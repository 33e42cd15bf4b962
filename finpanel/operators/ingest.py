"""Landing documents as the raw long tables, plus inventory checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.defaults import OBSERVATION_START, TAXONOMY, UNIT
from finpanel.session import shared_work_dir
from finpanel.operators.tagging import TAGGED_FACT_COLUMNS, dim_company, filter_observation_start, tag_series
from finpanel.sources.documents import (
    COMPANY_FACTS_PREFIX,
    COMPANY_FACTS_SCHEMA,
    flatten_company_facts,
    flatten_facts,
    flatten_series_observations,
    latest_documents,
    parse_documents,
)

STACKED_COLUMNS = (
    "cik", "taxonomy", "concept", "unit", "start", "end", "val", "fy", "fp",
    "form", "filed", "frame", "accn",
)


def ingest_company_facts(
    landed: DataFrame,
    concept_tags: DataFrame,
    companies: DataFrame,
    taxonomy: str = TAXONOMY,
    unit: str = UNIT,
) -> DataFrame:
    """The raw long fact table from landed company-facts documents: `unit`
    observations of mapped `taxonomy` concepts, of filers in the dimension,
    tagged with metric, priority and company."""
    return tag_flat_facts(flatten_company_facts(landed, taxonomy), concept_tags, companies, unit)


def tag_flat_facts(flat: DataFrame, concept_tags: DataFrame, companies: DataFrame, unit: str = UNIT) -> DataFrame:
    """`unit` observations of flattened documents, tagged with metric, priority and company."""
    tags = concept_tags.select("concept", "metric", F.col("priority").alias("concept_priority"))
    dim = dim_company(companies).select("cik", "company_id", "company_name").where(F.col("cik").isNotNull())
    return (
        flat.where(F.col("unit") == F.lit(unit))
        .join(tags, "concept")
        .join(dim, "cik")
        .select(*TAGGED_FACT_COLUMNS)
    )


def ingest_macro_series(landed: DataFrame, series_catalog: DataFrame, start: str = OBSERVATION_START) -> DataFrame:
    """The raw long macro table from landed series documents: catalogued
    series only, observations dated on or after `start` (unreadable dates
    dropped), date and value as text."""
    return filter_observation_start(tag_series(flatten_series_observations(landed), series_catalog), start)


def stack_sources(reported_facts: DataFrame, landed: DataFrame) -> DataFrame:
    """Bag union by column name of the landed raw facts and every observation
    (all taxonomies, concepts and units) of the current company-facts
    documents; nothing is removed."""
    parsed = parse_documents(latest_documents(landed, COMPANY_FACTS_PREFIX), COMPANY_FACTS_SCHEMA)
    documents = flatten_facts(parsed).select(*STACKED_COLUMNS)
    return reported_facts.select(*STACKED_COLUMNS).unionByName(documents)


def row_counts(tagged_facts: DataFrame, tagged_series: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per company of the raw fact table, per series of the raw macro
    table, and per named table.  All counts are distributed aggregations."""
    per_company = tagged_facts.groupBy(F.col("company_id").alias("item")).agg(F.count(F.lit(1)).alias("row_count"))
    per_series = tagged_series.groupBy(F.col("series_id").alias("item")).agg(F.count(F.lit(1)).alias("row_count"))
    parts = [
        per_company.select(F.lit("company").alias("kind"), "item", "row_count"),
        per_series.select(F.lit("series").alias("kind"), "item", "row_count"),
    ]
    for name, table in tables.items():
        parts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("table").alias("kind"), F.lit(name).alias("item"), "row_count"
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_coverage(
    companies: DataFrame, series_catalog: DataFrame, tagged_facts: DataFrame, tagged_series: DataFrame
) -> DataFrame:
    """Expected companies and measured series missing from the raw tables,
    and the filings table itself when it is empty.  Full coverage gives no
    rows.  The companies found in the facts are stored once, so that the facts
    are scanned once for both."""
    shared_work_dir(tagged_facts.sparkSession)
    expected_companies = companies.select(F.col("company_id").alias("item")).distinct()
    seen_companies = tagged_facts.select(F.col("company_id").alias("item")).distinct().checkpoint()
    missing_companies = expected_companies.join(seen_companies, "item", "left_anti").select(
        F.lit("company").alias("kind"), "item"
    )
    expected_series = series_catalog.where(F.col("measure").isNotNull()).select(F.col("series_id").alias("item"))
    seen_series = tagged_series.select(F.col("series_id").alias("item")).distinct()
    missing_series = expected_series.join(seen_series, "item", "left_anti").select(
        F.lit("series").alias("kind"), "item"
    )
    empty_table = (
        seen_companies.agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 0)
        .select(F.lit("table").alias("kind"), F.lit("reported_facts").alias("item"))
    )
    return missing_companies.unionByName(missing_series).unionByName(empty_table)
