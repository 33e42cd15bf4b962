"""Default lookups and parameters.

The warehouse's configuration (which concepts map to which metric, which
series feed which macro column) lives in input tables; this module holds only
the fixed vocabulary the models are written against.
"""

# Income-statement (flow) metrics, taken from standalone-quarter facts.
FLOW_METRICS = ("revenue", "cost_of_revenue", "gross_profit", "operating_income", "net_income")

# Balance-sheet metrics, taken from point-in-time facts.
BALANCE_METRICS = ("assets", "liabilities")

# Wide panel column for each metric, in panel order; reported gross profit is
# kept apart from the derived figure.
METRIC_COLUMNS = (
    ("revenue", "revenue"),
    ("cost_of_revenue", "cost_of_revenue"),
    ("gross_profit", "gross_profit_reported"),
    ("operating_income", "operating_income"),
    ("net_income", "net_income"),
    ("assets", "assets"),
    ("liabilities", "liabilities"),
)

# Macro columns of the quarterly macro table; a catalog series feeds the
# column named by its `measure`.
MACRO_MEASURES = ("cpi", "retail_sales", "consumer_sentiment", "unemployment", "fed_funds")

MARGIN_COLUMNS = ("gross_margin", "operating_margin", "net_margin")

# Period-length bands in days, inclusive, checked in this order; facts
# without a start are instants and anything else is 'other'.
PERIOD_BANDS = (
    ("quarter", 80, 100),
    ("half", 170, 195),
    ("ytd9", 260, 285),
    ("annual", 350, 380),
)

# Only facts of this taxonomy and unit feed the panel.
TAXONOMY = "us-gaap"
UNIT = "USD"

# Accepted company strategy labels.
ACCEPTED_STRATEGIES = ("cost leadership", "differentiation")

# Macro observations are landed from this date on.
OBSERVATION_START = "2013-01-01"

# The panel's year-over-year growth looks this many panel rows back.
YOY_LAG_ROWS = 4

# Statement keywords a screened query text must not contain, as whole runs of
# letters and underscores (alphabetical).
FORBIDDEN_SQL_WORDS = (
    "alter", "attach", "call", "copy", "create", "delete", "detach", "drop",
    "export", "grant", "import", "insert", "install", "load", "merge", "pragma",
    "replace", "revoke", "set", "truncate", "update", "vacuum",
)
