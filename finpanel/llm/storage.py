"""Tables and files that several executors read, kept under the shared work folder."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from finpanel.session import shared_work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own in the shared work folder."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet in the shared folder and read from there.

    Later steps neither repeat the work behind it nor depend on the executors
    that did it.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread(places: DataFrame, *keys: str) -> DataFrame:
    """Rows that name places in files, dealt out over as many tasks as shuffles have.

    Adaptive execution would join partitions so small into one task, which would then
    read all files.
    """
    return places.repartition(int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a shared folder, and the folder's path in it."""
    if "://" not in uri and not uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)
