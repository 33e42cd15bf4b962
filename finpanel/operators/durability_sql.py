"""DuckDB SQL stating how each strategy's margins hold in each economic phase."""

from finpanel.operators.panel_sql import PANEL_CTES

STRATEGY_DURABILITY_SQL = f"""
WITH {PANEL_CTES},
phases AS (
    SELECT n.quarter_start,
           CASE WHEN n.cpi IS NULL OR b.cpi IS NULL THEN 'unknown'
                WHEN abs(n.cpi - b.cpi) <= 1e-9 * greatest(abs(n.cpi), abs(b.cpi)) THEN 'flat'
                WHEN n.cpi > b.cpi THEN 'rising' ELSE 'falling' END AS phase
    FROM stg_fred_macro n
    LEFT JOIN stg_fred_macro b ON b.quarter_start = CAST(n.quarter_start - INTERVAL 1 YEAR AS DATE)
),
quarters AS (
    SELECT f.company_id, f.quarter_start, lower(trim(f.strategy)) AS strategy, coalesce(p.phase, 'unknown') AS phase,
           max(f.operating_margin) AS margin
    FROM fct_profitability f LEFT JOIN phases p ON p.quarter_start = f.quarter_start
    WHERE f.year IS NOT NULL AND f.operating_margin IS NOT NULL
    GROUP BY ALL
),
companies AS (
    SELECT strategy, phase, company_id, CASE WHEN count(*) > 1 THEN stddev_samp(margin) END AS swing
    FROM quarters GROUP BY ALL
),
swings AS (SELECT strategy, phase, median(swing) AS median_swing FROM companies GROUP BY ALL)
SELECT q.strategy, q.phase, count(DISTINCT q.company_id) AS n_companies, count(*) AS n_quarters,
       median(q.margin) AS median_margin, any_value(s.median_swing) AS median_swing
FROM quarters q JOIN swings s ON s.strategy IS NOT DISTINCT FROM q.strategy AND s.phase = q.phase
GROUP BY q.strategy, q.phase
"""
