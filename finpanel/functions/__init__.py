"""Column expressions: pure functions from Columns to a Column.

Everything here compiles to built-in Catalyst expressions, so it stays inside
whole-stage code generation; nothing evaluates row by row in Python.
"""

from finpanel.functions.dates import (
    parse_iso_date,
    period_days,
    quarter_label,
    quarter_start,
    year_of,
    quarter_of,
)
from finpanel.functions.finance import (
    derived_gross_profit,
    format_billions,
    format_percent,
    format_signed_percent,
    growth,
    margin,
    strict_double,
    surrogate_key,
)
from finpanel.functions.periods import classify_period
from finpanel.functions.sqltext import (
    screen_reason,
    strip_code_fences,
    strip_outer_whitespace,
    strip_sql_comments,
)

__all__ = [
    "classify_period",
    "derived_gross_profit",
    "format_billions",
    "format_percent",
    "format_signed_percent",
    "growth",
    "margin",
    "parse_iso_date",
    "period_days",
    "quarter_label",
    "quarter_of",
    "quarter_start",
    "screen_reason",
    "strict_double",
    "strip_code_fences",
    "strip_outer_whitespace",
    "strip_sql_comments",
    "surrogate_key",
    "year_of",
]
