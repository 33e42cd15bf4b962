"""Financial measures and their display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def decimal_number(text: Column) -> Column:
    """Decimal or scientific number text as a double; NULL for anything else,
    also for what a cast takes as a number: `NaN`, `Infinity`, `5f`, `0x1p3`
    and numbers too large for a double."""
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def strict_double(text: Column, what: str = "value") -> Column:
    """Read number text as a double and fail the job on text that is not a
    number.  The check does not depend on the session's ANSI mode."""
    parsed = decimal_number(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"non-numeric {what}: "), text)),
    ).otherwise(parsed)


def derived_gross_profit(reported: Column, revenue: Column, cost: Column) -> Column:
    """Reported gross profit when present, else revenue minus cost."""
    return F.coalesce(reported, revenue - cost)


def margin(numerator: Column, revenue: Column) -> Column:
    """A fraction of revenue, defined only for revenue strictly above zero."""
    return F.when(revenue > 0, numerator / revenue)


def growth(current: Column, base: Column) -> Column:
    """current / base - 1; NULL for a NULL operand or a zero base."""
    return F.try_divide(current, F.when(base != 0, base)) - F.lit(1.0)


def surrogate_key(company_id: Column, quarter: Column) -> Column:
    """`<company_id>-<yyyy-mm-dd>`; NULL when either part is NULL."""
    return F.concat(company_id, F.lit("-"), F.date_format(quarter, "yyyy-MM-dd"))


def _one_decimal(x: Column, thousands: bool) -> Column:
    # format_number rounds the exact binary value half-to-even, the same
    # digits Python's '%.1f' gives.
    text = F.format_number(x, 1)
    return text if thousands else F.regexp_replace(text, ",", "")


def format_billions(billions: Column) -> Column:
    """`$1,234.6B`; a negative amount keeps its sign after `$`; NULL is `n/a`."""
    return F.coalesce(F.concat(F.lit("$"), _one_decimal(billions, True), F.lit("B")), F.lit("n/a"))


def format_percent(fraction: Column) -> Column:
    """`24.5%` for 0.245; NULL is `n/a`."""
    return F.coalesce(F.concat(_one_decimal(fraction * 100, False), F.lit("%")), F.lit("n/a"))


def format_signed_percent(fraction: Column) -> Column:
    """`+3.2%` / `-1.0%`; '+' for zero or more.  NULL stays NULL."""
    sign = F.when(fraction < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(sign, _one_decimal(F.abs(fraction) * 100, False), F.lit("%"))
