"""Continuous screening of logged SQL texts.

Query-log files landing in a folder are read as a stream, each micro-batch is
screened by the same column expressions as the batch job (a narrow
projection, no state), and verdicts are appended to a Parquet table through
Spark's file sink.  The sink's commit log and the checkpoint make the output
exactly-once: after a stop and restart the stream resumes from saved progress
without losing or repeating a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from finpanel.operators.screening import screen_sql_log
from finpanel.streaming.common import read_parquet_stream, run_available, stream_folder


@dataclass(frozen=True)
class ScreenStream:
    """Folders of one screening stream."""

    folder: str

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.folder}/verdicts"

    @classmethod
    def for_source(cls, root: str, source: str) -> "ScreenStream":
        return cls(stream_folder(root, source))


def screen_stream(spark: SparkSession, source: str, stream: ScreenStream, max_files_per_trigger: int | None = None):
    """The streaming writer: screened verdicts appended to the output table."""
    verdicts = screen_sql_log(read_parquet_stream(spark, source, max_files_per_trigger))
    return (
        verdicts.writeStream.format("parquet")
        .option("path", stream.output)
        .option("checkpointLocation", stream.checkpoint)
        .outputMode("append")
    )


def screen_available(spark: SparkSession, source: str, stream: ScreenStream, max_files_per_trigger: int | None = None) -> DataFrame:
    """Screen every query-log file available now, then return all verdicts
    written so far (this run and earlier ones)."""
    run_available(screen_stream(spark, source, stream, max_files_per_trigger))
    return spark.read.parquet(stream.output).select("query_id", "ok", "reason")
