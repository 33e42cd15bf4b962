"""DuckDB SQL stating why revenue is missing from quarters of the panel."""

from finpanel.operators.panel_sql import PANEL_CTES
from finpanel.operators.resolve_sql import DERIVE_Q4_FLOWS_SQL

EXPLAIN_REVENUE_GAPS_SQL = f"""
WITH {PANEL_CTES},
derived AS ({DERIVE_Q4_FLOWS_SQL}),
quarters AS (
    SELECT company_id, CAST(unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH)) AS DATE) AS quarter_start
    FROM pivot_metrics WHERE quarter_start IS NOT NULL GROUP BY company_id
),
filings AS (
    SELECT c.company_id, date_trunc('quarter', TRY_STRPTIME(f."end", '%Y-%m-%d'))::DATE AS quarter_start,
           bool_or(t.metric IS NOT NULL) AS revenue_concept,
           bool_or(t.metric IS NOT NULL AND f.taxonomy = 'us-gaap' AND f.unit = 'USD') AS in_scope
    FROM reported_facts f JOIN companies c ON c.cik = f.cik
    LEFT JOIN concept_tags t ON t.concept = f.concept AND t.metric = 'revenue'
    GROUP BY ALL
)
SELECT q.company_id, q.quarter_start,
       CASE WHEN EXISTS (SELECT 1 FROM derived d WHERE d.metric = 'revenue' AND d.company_id = q.company_id
                                                   AND d.quarter_start = q.quarter_start) THEN 'derivable'
            WHEN EXISTS (SELECT 1 FROM stg_sec_financials s WHERE s.metric = 'revenue' AND s.company_id = q.company_id
                                                              AND s.quarter_start = q.quarter_start) THEN 'other period length'
            WHEN f.in_scope THEN 'no value'
            WHEN f.revenue_concept THEN 'other currency or taxonomy'
            WHEN f.company_id IS NOT NULL THEN 'no revenue concept'
            ELSE 'nothing reported' END AS reason
FROM quarters q
LEFT JOIN filings f ON f.company_id = q.company_id AND f.quarter_start = q.quarter_start
WHERE NOT EXISTS (SELECT 1 FROM pivot_metrics p WHERE p.company_id = q.company_id AND p.quarter_start = q.quarter_start
                                                  AND p.revenue IS NOT NULL)
"""
