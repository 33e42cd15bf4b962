"""What a newer download of the macro series would change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.functions.dates import parse_iso_date
from finpanel.functions.finance import decimal_number
from finpanel.session import shared_work_dir


def dated_values(observations: DataFrame, side: str) -> DataFrame:
    """Observations with a real date and a decimal number, as column `side`."""
    typed = observations.select(
        "series_id", parse_iso_date("date").alias("obs_date"), decimal_number(F.col("value")).alias(side)
    )
    return typed.where(F.col("obs_date").isNotNull() & F.col(side).isNotNull())


def macro_revisions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Every observation that `landed` would add to, remove from or revise in
    `stored` (both: series_id, date, value as text).

    Values are compared as numbers, and of several values of a date the
    greatest stands.  Only series with a usable landed observation are
    compared, so an empty or broken download removes nothing.

    The usable landed values are stored once: the documents are parsed a
    single time, and the few series they name pick the stored side's rows.
    Both sides are then stacked and aggregated by series and date, which needs
    no outer join and spreads a long series over many tasks."""
    shared_work_dir(landed.sparkSession)
    new = dated_values(landed, "landed_value").checkpoint()
    old = dated_values(stored, "stored_value").join(new.select("series_id").distinct(), "series_id", "left_semi")
    by_date = old.unionByName(new, allowMissingColumns=True).groupBy("series_id", "obs_date").agg(
        F.max("stored_value").alias("stored_value"), F.max("landed_value").alias("landed_value")
    )
    change = (
        F.when(F.col("stored_value").isNull(), F.lit("added"))
        .when(F.col("landed_value").isNull(), F.lit("removed"))
        .otherwise(F.lit("revised"))
    )
    return by_date.where(~F.col("stored_value").eqNullSafe(F.col("landed_value"))).select(
        "series_id", "obs_date", "stored_value", "landed_value", change.alias("change")
    )
