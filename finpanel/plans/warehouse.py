"""Warehouse jobs: load raw tables, build and publish the marts, check them,
and refresh everything from landed documents.

Published tables are external Parquet tables under a caller-chosen root (a
shared folder on a cluster); each run fully replaces them, so a rerun with
the same inputs leaves identical contents.  Checks run on the written tables,
so they never recompute the model chain.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.functions.sqltext import REASON_OK
from finpanel.operators.ingest import ingest_macro_series, tag_flat_facts
from finpanel.operators.quality import enforce_quality, format_report, quality_report
from finpanel.operators.screening import screen_sql
from finpanel.plans.models import Models
from finpanel.sources.documents import company_fact_rows, parsed_company_facts, unparseable_documents
from finpanel.sources.sinks import ensure_namespace, publish_view, save_table
from finpanel.sources.tables import INPUT_SCHEMAS, Inputs, scan_parquet, table_path

log = logging.getLogger(__name__)

RAW_INPUTS = ("reported_facts", "macro_observations")


@dataclass(frozen=True)
class Warehouse:
    """Where published tables live: a root folder and its namespaces."""

    root: str
    raw_namespace: str = "raw"
    marts_namespace: str = "marts"
    reports_namespace: str = "reports"

    def location(self, namespace: str) -> str:
        return f"{self.root.rstrip('/')}/{namespace}.db"

    def table(self, namespace: str, name: str) -> tuple[str, str]:
        """(catalog name, data path) of a published table."""
        return f"`{namespace}`.`{name}`", f"{self.location(namespace)}/{name}"

    def ensure(self, spark: SparkSession, namespace: str) -> None:
        ensure_namespace(spark, namespace, self.location(namespace))


def load_raw_tables(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Publish the raw Parquet inputs as tables of the raw namespace,
    replacing earlier copies, and return (table_name, row_count) per table.

    Inputs load one after another; a missing input path raises before
    anything after it is loaded."""
    warehouse.ensure(spark, warehouse.raw_namespace)
    counts = None
    for name in RAW_INPUTS:
        source = scan_parquet(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])
        catalog_name, path = warehouse.table(warehouse.raw_namespace, name)
        loaded = save_table(source, catalog_name, path)
        count = loaded.groupBy().count().selectExpr(f"'{name}' AS table_name", "count AS row_count")
        counts = count if counts is None else counts.unionByName(count)
    return counts


def publish_models(models: Models, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Publish the staging and panel views, write the company dimension and
    the profitability fact (replacing them) and return both tables."""
    spark = models.inputs.spark
    publish_view(models.stg_sec_financials, "stg_sec_financials")
    publish_view(models.stg_fred_macro, "stg_fred_macro")
    publish_view(models.int_quarterly_metrics, "int_quarterly_metrics")
    warehouse.ensure(spark, warehouse.marts_namespace)
    dim = save_table(models.dim_company, *warehouse.table(warehouse.marts_namespace, "dim_company"))
    fact = save_table(models.fct_profitability, *warehouse.table(warehouse.marts_namespace, "fct_profitability"))
    publish_view(dim, "dim_company")
    publish_view(fact, "fct_profitability")
    return dim, fact


def run_checks(dim: DataFrame, fact: DataFrame, fail_on_check_failure: bool = True) -> DataFrame:
    """Compute the quality report on the published tables, print it, and
    (by default) fail after reporting when a check failed.  Nothing written
    is rolled back."""
    report = quality_report(dim, fact)
    rows = report.collect()
    text = format_report(rows)
    print(text)
    try:
        enforce_quality(rows)
    except Exception:
        if fail_on_check_failure:
            raise
        log.warning("data-quality checks failed:\n%s", text)
    return report.sparkSession.createDataFrame(rows, report.schema)


def build_warehouse(models: Models, warehouse: Warehouse, fail_on_check_failure: bool = True) -> DataFrame:
    """Build and publish the marts, then run the checks; returns the
    published fact table read back."""
    dim, fact = publish_models(models, warehouse)
    run_checks(dim, fact, fail_on_check_failure)
    return fact


def report_counts(table: DataFrame, key: str, warehouse: Warehouse, name: str, show: int = 20) -> DataFrame:
    """Write row counts per `key` as a table of the raw namespace and print
    the largest `show` of them with the number of keys: the printout stays
    bounded however many keys there are."""
    counts = save_table(
        table.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")),
        *warehouse.table(warehouse.raw_namespace, name),
    )
    summary = counts.agg(F.count(F.lit(1)).alias("keys"), F.sum("row_count").alias("rows")).first()
    print(f"{name}: {summary['rows'] or 0} rows over {summary['keys']} {key} values; the largest {show}, all are in the table:")
    for row in counts.orderBy(F.col("row_count").desc(), F.col(key)).limit(show).collect():
        print(f"  {row[key]}: {row['row_count']}")
    return counts


def land_company_facts(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Land the company-facts documents as the raw fact table (replacing it),
    set unparseable documents aside with their path, print row counts per
    company and return the landed table."""
    spark = inputs.spark
    warehouse.ensure(spark, warehouse.raw_namespace)
    parsed = save_table(
        parsed_company_facts(inputs.landed_files), *warehouse.table(warehouse.raw_namespace, "parsed_documents")
    )
    save_table(unparseable_documents(parsed), *warehouse.table(warehouse.raw_namespace, "unparseable_documents"))
    facts = save_table(
        tag_flat_facts(company_fact_rows(parsed), inputs.concept_tags, inputs.companies),
        *warehouse.table(warehouse.raw_namespace, "landed_facts"),
    )
    report_counts(facts, "company_id", warehouse, "landed_fact_counts")
    return facts


def land_macro_series(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Land the series documents as the raw macro table (replacing it), print
    row counts per series and return the landed table."""
    spark = inputs.spark
    warehouse.ensure(spark, warehouse.raw_namespace)
    macro = save_table(
        ingest_macro_series(inputs.landed_files, inputs.series_catalog),
        *warehouse.table(warehouse.raw_namespace, "landed_macro"),
    )
    report_counts(macro, "series_id", warehouse, "landed_macro_counts")
    return macro


def full_refresh(inputs: Inputs, warehouse: Warehouse, fail_on_check_failure: bool = True) -> DataFrame:
    """End-to-end rebuild from landed documents: land both raw tables from
    `landed_files`, build and publish the marts over them, and return the
    quality report (printed, and failing the job when a check failed)."""
    facts = land_company_facts(inputs, warehouse)
    macro = land_macro_series(inputs, warehouse)
    models = Models(inputs, tagged_facts=facts, tagged_series=macro)
    dim, fact = publish_models(models, warehouse)
    return run_checks(dim, fact, fail_on_check_failure)


def adhoc_sql(spark: SparkSession, sql: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run a caller's single SELECT or WITH query over the published marts.

    The text is screened first (one string, screened by the same expression
    as the log job) and rejected with the screen's reason.  The screen is a
    lint for trusted callers, not a sandbox."""
    for name, df in (views or {}).items():
        publish_view(df, name)
    verdict = screen_sql(spark.createDataFrame([(sql,)], "sql_text string")).first()
    if verdict["reason"] != REASON_OK:
        raise ValueError(f"query rejected: {verdict['reason']}")
    return spark.sql(sql)
