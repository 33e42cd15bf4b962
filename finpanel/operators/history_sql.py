"""DuckDB SQL stating which value each figure had on which days."""

from finpanel.operators.resolve_sql import RESOLVE_ORDER
from finpanel.operators.staging_sql import STAGED_FACTS_CTES

# The facts filed until each filing date are resolved anew, date by date.
FIGURE_HISTORY_SQL = f"""
WITH {STAGED_FACTS_CTES},
scoped AS (
    SELECT * FROM stg_sec_financials
    WHERE filed IS NOT NULL AND (
        (period_type = 'quarter'
         AND metric IN ('revenue', 'cost_of_revenue', 'gross_profit', 'operating_income', 'net_income'))
        OR (period_type = 'instant' AND metric IN ('assets', 'liabilities')))
),
days AS (SELECT DISTINCT company_id, quarter_start, metric, filed AS day FROM scoped),
known AS (
    SELECT d.company_id, d.quarter_start, d.metric, d.day, s.value
    FROM days d
    JOIN scoped s ON s.company_id = d.company_id AND s.metric = d.metric
     AND s.quarter_start IS NOT DISTINCT FROM d.quarter_start AND s.filed <= d.day
    QUALIFY row_number() OVER (
        PARTITION BY d.company_id, d.quarter_start, d.metric, d.day ORDER BY {RESOLVE_ORDER}) = 1
),
changes AS (
    SELECT * FROM known
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY company_id, quarter_start, metric ORDER BY day)
)
SELECT company_id, quarter_start, metric, value, day AS valid_from,
       lead(day) OVER (PARTITION BY company_id, quarter_start, metric ORDER BY day) AS valid_to
FROM changes
"""
