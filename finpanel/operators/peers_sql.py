"""DuckDB SQL stating each cost leader's peer of the nearest revenue."""

from finpanel.operators.companies_sql import CONFORM_COMPANIES_SQL
from finpanel.operators.panel_sql import PANEL_CTES

MATCH_PEERS_BY_SIZE_SQL = f"""
WITH {PANEL_CTES},
sized AS (
    SELECT p.company_id, p.quarter_start, p.revenue, p.operating_margin AS margin, c.strategy
    FROM panel_ratios p JOIN ({CONFORM_COMPANIES_SQL}) c ON c.company_id = p.company_id
    WHERE p.quarter_start IS NOT NULL AND p.operating_margin IS NOT NULL
)
SELECT a.company_id, a.quarter_start, b.company_id AS peer_id, a.revenue, b.revenue AS peer_revenue, a.margin - b.margin AS margin_gap
FROM sized a JOIN sized b ON b.quarter_start = a.quarter_start
WHERE a.strategy = 'cost leadership' AND b.strategy = 'differentiation'
QUALIFY row_number() OVER (PARTITION BY a.company_id, a.quarter_start ORDER BY abs(a.revenue - b.revenue), b.company_id) = 1
"""
