"""Publishing results: Parquet folders, catalog tables and views.

Tables are written as external tables at explicit paths under a warehouse
root the caller chooses (a shared folder on a cluster), so a rerun replaces
them even in a fresh session whose catalog has forgotten them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, replacing what was there, and return what reads
    back.  Writing twice leaves one copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a catalog namespace if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{where}")


def save_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace table `name` (data at `path`) with `df` and return what was
    written, read by path so the result does not follow later catalog
    changes."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish `df` as a replaceable (session) view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def save_partitioned_table(df: DataFrame, name: str, path: str, partition_by: str) -> DataFrame:
    """Replace table `name` with `df` written in one folder per value of
    `partition_by`, so filters on that column skip whole folders; returns
    what was written with the columns in `df`'s order."""
    df.write.mode("overwrite").format("parquet").partitionBy(partition_by).option("path", path).saveAsTable(name)
    return df.sparkSession.read.parquet(path).select(*df.columns)
