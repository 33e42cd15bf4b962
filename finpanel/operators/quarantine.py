"""Validating raw facts before staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.functions.dates import parse_iso_date
from finpanel.functions.finance import decimal_number


def first_failing_reason():
    """The first rule a raw fact breaks, or NULL when it passes them all."""
    val, end, start, filed = (F.col(c) for c in ("val", "end", "start", "filed"))
    return (
        F.when(val.isNull(), F.lit("missing val"))
        .when(decimal_number(val).isNull(), F.lit("bad val"))
        .when(end.isNull(), F.lit("missing end"))
        .when(parse_iso_date(end).isNull(), F.lit("bad end"))
        .when(start.isNotNull() & parse_iso_date(start).isNull(), F.lit("bad start"))
        .when(filed.isNull() | parse_iso_date(filed).isNull(), F.lit("bad filed"))
    )


def quarantine_raw_facts(facts: DataFrame) -> DataFrame:
    """Raw facts that staging would drop or misread, each with its first
    failing reason; passing rows are not returned."""
    return facts.withColumn("reason", first_failing_reason()).where(F.col("reason").isNotNull())


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))
