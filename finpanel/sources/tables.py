"""Reading the raw input tables.

Each input is one Parquet dataset (a file or a folder of files) named
`<name>.parquet` inside a data folder.  Reads are lazy: Catalyst pushes the
filters and the column selection of later steps into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "reported_facts",
    "companies",
    "concept_tags",
    "series_catalog",
    "macro_observations",
    "landed_files",
    "peer_pairs",
    "query_log",
)


# Declared schemas of the input tables: reads skip schema inference, and an
# empty or missing-column input fails or keeps its shape instead of drifting.
INPUT_SCHEMAS = {
    "reported_facts": (
        "cik string, taxonomy string, concept string, unit string, start string, `end` string, "
        "val string, fy int, fp string, form string, filed string, frame string, accn string, "
        "landed_at timestamp"
    ),
    "companies": "company_id string, company_name string, cik string, ticker string, strategy string",
    "concept_tags": "concept string, metric string, priority int",
    "series_catalog": "series_id string, measure string, label string, frequency string, units string",
    "macro_observations": "series_id string, label string, date string, value string",
    "landed_files": "path string, body string, landed_at timestamp",
    "peer_pairs": "pair_id bigint, company_a string, company_b string",
    "query_log": "query_id bigint, submitted_at timestamp, user_name string, sql_text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet dataset, with a declared schema when one is given.  A
    missing path raises an AnalysisException (PATH_NOT_FOUND) instead of
    giving an empty result."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


@dataclass(frozen=True)
class Inputs:
    """Lazy handles on the input tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return scan_parquet(self.spark, table_path(self.data_dir, name), INPUT_SCHEMAS.get(name))

    @property
    def reported_facts(self) -> DataFrame:
        return self.table("reported_facts")

    @property
    def companies(self) -> DataFrame:
        return self.table("companies")

    @property
    def concept_tags(self) -> DataFrame:
        return self.table("concept_tags")

    @property
    def series_catalog(self) -> DataFrame:
        return self.table("series_catalog")

    @property
    def macro_observations(self) -> DataFrame:
        return self.table("macro_observations")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def peer_pairs(self) -> DataFrame:
        return self.table("peer_pairs")

    @property
    def query_log(self) -> DataFrame:
        return self.table("query_log")
