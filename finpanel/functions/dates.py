"""Calendar expressions over raw `yyyy-mm-dd` text and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Read `yyyy-mm-dd` text as a date; NULL for NULL text, another layout
    or an impossible date such as `2019-06-31` (never an error, whatever the
    ANSI setting).  The layout test keeps the cast strict; the cast itself is
    Spark's fast date parser rather than a pattern formatter."""
    c = _col(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def period_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days from start to end (no +1); NULL when either is NULL."""
    return F.datediff(_col(end), _col(start))


def quarter_start(day: ColumnOrName) -> Column:
    """First day of the calendar quarter containing `day`."""
    return F.trunc(_col(day), "quarter")


def year_of(day: ColumnOrName) -> Column:
    return F.year(_col(day))


def quarter_of(day: ColumnOrName) -> Column:
    return F.quarter(_col(day))


def quarter_label(day: ColumnOrName) -> Column:
    """Readable quarter such as `2021 Q2`; NULL for a NULL date."""
    return F.date_format(_col(day), "yyyy 'Q'Q")
