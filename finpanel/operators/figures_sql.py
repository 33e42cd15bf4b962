"""DuckDB SQL stating which period figures don't add up and what drives returns."""

from finpanel.operators.companies_sql import CONFORM_COMPANIES_SQL
from finpanel.operators.staging_sql import STAGED_FACTS_CTES

FIGURES_CTES = STAGED_FACTS_CTES + """,
figures AS (
    SELECT company_id, metric, period_start, period_end, period_type, value
    FROM stg_sec_financials
    QUALIFY row_number() OVER (PARTITION BY company_id, metric, period_start, period_end
                               ORDER BY concept_priority, filed DESC NULLS LAST, value DESC) = 1
)"""

RECONCILE_PERIODS_SQL = f"""
WITH RECURSIVE {FIGURES_CTES},
flows AS (
    SELECT * FROM figures
    WHERE metric IN ('revenue', 'cost_of_revenue', 'gross_profit', 'operating_income', 'net_income')
      AND period_start IS NOT NULL AND period_end IS NOT NULL
),
chains AS (
    SELECT company_id, metric, period_start, period_end, value AS total FROM flows WHERE period_type = 'quarter'
    UNION ALL
    SELECT c.company_id, c.metric, c.period_start, q.period_end, c.total + q.value
    FROM chains c JOIN flows q
      ON q.company_id = c.company_id AND q.metric = c.metric AND q.period_start = c.period_end + 1
    WHERE q.period_type = 'quarter' AND q.period_end - c.period_start <= 380
)
SELECT f.*, arg_min(c.total, (abs(f.value - c.total), c.total)) AS quarters_sum
FROM flows f JOIN chains c USING (company_id, metric, period_start, period_end)
WHERE f.period_type IN ('half', 'ytd9', 'annual')
GROUP BY ALL HAVING min(abs(f.value - c.total)) >= 0.5
"""

ANNUAL_RETURN_DRIVERS_SQL = f"""
WITH {FIGURES_CTES},
years AS (
    SELECT r.company_id, c.strategy, r.period_start, r.period_end, r.value AS revenue, n.value AS net_income,
           a.value AS assets, l.value AS liabilities, a.value - l.value AS equity
    FROM figures r
    LEFT JOIN figures n ON n.metric = 'net_income' AND n.company_id = r.company_id
                       AND n.period_start = r.period_start AND n.period_end = r.period_end
    LEFT JOIN figures a ON a.metric = 'assets' AND a.company_id = r.company_id
                       AND a.period_start IS NULL AND a.period_end = r.period_end
    LEFT JOIN figures l ON l.metric = 'liabilities' AND l.company_id = r.company_id
                       AND l.period_start IS NULL AND l.period_end = r.period_end
    LEFT JOIN ({CONFORM_COMPANIES_SQL}) c ON c.company_id = r.company_id
    WHERE r.metric = 'revenue' AND r.period_type = 'annual'
)
SELECT * EXCLUDE (equity),
       CASE WHEN revenue > 0 THEN net_income / revenue END AS net_margin,
       CASE WHEN assets > 0 THEN revenue / assets END AS asset_turnover,
       CASE WHEN equity > 0 THEN assets / equity END AS leverage,
       CASE WHEN equity > 0 THEN net_income / equity END AS return_on_equity
FROM years
"""
