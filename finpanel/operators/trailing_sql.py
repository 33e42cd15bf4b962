"""DuckDB SQL stating the trailing-year figures and margins."""

from finpanel.operators.resolve_sql import DERIVE_Q4_FLOWS_SQL, RESOLVED_FACTS_CTES

TRAILING_YEAR_PROFITABILITY_SQL = f"""
WITH {RESOLVED_FACTS_CTES},
derived AS ({DERIVE_Q4_FLOWS_SQL}),
figures AS (SELECT * FROM filter_flow_facts UNION ALL SELECT * FROM derived),
reported AS (
    SELECT company_id, quarter_start,
           max(value) FILTER (WHERE metric = 'revenue') AS revenue,
           max(value) FILTER (WHERE metric = 'cost_of_revenue') AS cost,
           max(value) FILTER (WHERE metric = 'gross_profit') AS gross,
           max(value) FILTER (WHERE metric = 'operating_income') AS operating,
           max(value) FILTER (WHERE metric = 'net_income') AS net
    FROM figures WHERE quarter_start IS NOT NULL GROUP BY ALL
),
sums AS (
    SELECT a.company_id, a.quarter_start,
           CASE WHEN count(b.revenue) = 4 THEN sum(b.revenue) END AS revenue,
           CASE WHEN count(coalesce(b.gross, b.revenue - b.cost)) = 4
                THEN sum(coalesce(b.gross, b.revenue - b.cost)) END AS gross_profit,
           CASE WHEN count(b.operating) = 4 THEN sum(b.operating) END AS operating_income,
           CASE WHEN count(b.net) = 4 THEN sum(b.net) END AS net_income
    FROM reported a JOIN reported b
      ON b.company_id = a.company_id AND b.quarter_start <= a.quarter_start
     AND b.quarter_start > a.quarter_start - INTERVAL 1 YEAR
    GROUP BY ALL
)
SELECT *, CASE WHEN revenue > 0 THEN gross_profit / revenue END AS gross_margin,
       CASE WHEN revenue > 0 THEN operating_income / revenue END AS operating_margin,
       CASE WHEN revenue > 0 THEN net_income / revenue END AS net_margin
FROM sums
"""
