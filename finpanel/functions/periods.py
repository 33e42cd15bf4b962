"""Reporting-period classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from finpanel.defaults import PERIOD_BANDS


def classify_period(days: Column | str, bands=PERIOD_BANDS) -> Column:
    """Label a period by its length in days.

    NULL length (no start, or a date that did not parse) is an `instant`;
    each band is inclusive at both ends; everything else, zero and negative
    lengths included, is `other`.
    """
    d = F.col(days) if isinstance(days, str) else days
    expr = F.when(d.isNull(), F.lit("instant"))
    for name, lo, hi in bands:
        expr = expr.when(d.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit("other"))
