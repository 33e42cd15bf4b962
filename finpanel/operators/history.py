"""Figures through time: what the panel showed on any past day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.operators.resolve import LONG_COLUMNS, panel_scope, resolve_order

FIGURE_KEYS = ("company_id", "quarter_start", "metric")


def figure_history(staged: DataFrame) -> DataFrame:
    """Every value that a panel figure has had, with the days it was valid:
    one row per company, quarter, metric and unbroken stretch of days, from
    `valid_from` up to but not including `valid_to` (NULL for the current one).

    On any day the value is the one fact resolution would keep among the facts
    filed until then, so an older filing of a preferred tag outlasts later ones
    of other tags.  Facts without a filing date are left out, since no day is
    known from which they held.

    Each figure's facts are first reduced to the best one of each filing date.
    Spark plans that as a partial top-1 before the shuffle, so a filer that
    reports its history again and again sends one row per figure and date.  The
    running best over the dates then works on those few rows."""
    one_day = Window.partitionBy(*FIGURE_KEYS, "filed").orderBy(*resolve_order(tie_break=False))
    daily = (
        staged.where(panel_scope() & F.col("filed").isNotNull())
        .withColumn("_pick", F.row_number().over(one_day))
        .where(F.col("_pick") == 1)
    )
    by_date = Window.partitionBy(*FIGURE_KEYS).orderBy("filed")
    # One row per date is left, so priority and date decide; the greatest struct wins and a NULL priority loses.
    best = F.max(F.struct((-F.col("concept_priority")).alias("rank"), F.col("filed"), F.col("value")))
    known = daily.select(*FIGURE_KEYS, "filed", best.over(by_date)["value"].alias("value"))
    changed = known.withColumn("_before", F.lag(F.struct("value")).over(by_date)).where(
        F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("value"))
    )
    return changed.select(
        *FIGURE_KEYS, "value", F.col("filed").alias("valid_from"), F.lead("filed").over(by_date).alias("valid_to")
    )


def known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The panel's long facts as known at the end of `day`; pivot them with
    `panel.pivot_metrics` for the panel of that day."""
    on = F.lit(day)
    return history.where(
        (F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") > on))
    ).select(*LONG_COLUMNS)
