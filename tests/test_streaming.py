"""Streams consume landed files in any batch sizes, survive a stop and a
restart, and end equal to the batch result."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from finpanel.operators.screening import screen_sql_log
from finpanel.sources.tables import Inputs
from finpanel.streaming.sql_screen import ScreenStream, screen_available


def land_in_slices(df, order_column: str, slices: int) -> tuple[str, list]:
    """Split `df` by `order_column` into `slices` groups, in order; return an
    empty landing folder and the slices to land one by one."""
    ranked = df.withColumn("_slice", F.ntile(slices).over(Window.orderBy(order_column)))
    parts = [ranked.where(F.col("_slice") == i).drop("_slice") for i in range(1, slices + 1)]
    return tempfile.mkdtemp(prefix="finpanel-landing-"), parts


def land(part, folder: str) -> None:
    part.coalesce(1).write.mode("append").parquet(folder)


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sql_screen_stream_restarts_without_loss_or_repeats(spark, sf0001):
    log = Inputs(spark, sf0001).query_log
    landing, parts = land_in_slices(log, "submitted_at", 3)
    stream = ScreenStream(tempfile.mkdtemp(prefix="finpanel-screen-"))
    land(parts[0], landing)
    first = screen_available(spark, landing, stream)
    assert first.count() == parts[0].count()
    land(parts[1], landing)
    land(parts[2], landing)
    final = screen_available(spark, landing, stream, max_files_per_trigger=1)
    assert final.count() == log.count() == final.select("query_id").distinct().count()
    assert _same_rows(final, screen_sql_log(log))
