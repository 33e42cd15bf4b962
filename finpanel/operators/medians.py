"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.session import shared_work_dir


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, median) of the non-NULL values of each group; NULL keys are keys,
    and for an even count the mean of the middle two is taken.

    Equal values are counted first, so a frequent value is one row.  The rest
    is put in order over all tasks by key and value, and each group's rows are
    counted per task.  That tells which tasks hold the middle positions, and
    only their slices are numbered: no task sees more of a group than its own
    range.  The ordered rows are written to the checkpoint folder, since a
    range must not move between the counting and the numbering."""
    shared_work_dir(rows.sparkSession)
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = counted.repartitionByRange(*keys, value).withColumn("_task", F.spark_partition_id()).checkpoint()

    group = Window.partitionBy(*keys)
    before = F.sum("_held").over(group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    slices = (
        ordered.groupBy(*keys, "_task").agg(F.sum("_n").alias("_held"))
        .withColumn("_before", F.coalesce(before, F.lit(0)))
        .withColumn("_total", F.sum("_held").over(group))
        .withColumn("_low", F.expr("(_total + 1) div 2"))
        .withColumn("_high", F.expr("_total div 2 + 1"))
        .where((F.col("_high") > F.col("_before")) & (F.col("_low") <= F.col("_before") + F.col("_held")))
    )
    middle = slices.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_task").alias("_slice"), "_before", "_low", "_high")
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys), F.col("_task") == F.col("_slice"))
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_task").orderBy(value))
    placed = ordered.join(middle, same).withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)

    def at(position: str):
        return F.max(F.when(F.col(position).between(F.col("_first"), F.col("_last")), F.col(value)))

    return placed.groupBy(*keys).agg(((at("_low") + at("_high")) / 2).alias("median"))
