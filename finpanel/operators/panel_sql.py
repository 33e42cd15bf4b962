"""DuckDB SQL stating what the panel and the profitability fact return."""

from finpanel.operators.resolve_sql import RESOLVED_FACTS_CTES
from finpanel.operators.staging_sql import MACRO_CTES

PANEL_CTES = RESOLVED_FACTS_CTES + """,
pivot_metrics AS (
    SELECT company_id, quarter_start,
           max(value) FILTER (WHERE metric = 'revenue') AS revenue,
           max(value) FILTER (WHERE metric = 'cost_of_revenue') AS cost_of_revenue,
           max(value) FILTER (WHERE metric = 'gross_profit') AS gross_profit_reported,
           max(value) FILTER (WHERE metric = 'operating_income') AS operating_income,
           max(value) FILTER (WHERE metric = 'net_income') AS net_income,
           max(value) FILTER (WHERE metric = 'assets') AS assets,
           max(value) FILTER (WHERE metric = 'liabilities') AS liabilities
    FROM union_flow_balance
    GROUP BY company_id, quarter_start
),
panel_measures AS (
    SELECT *,
           CAST(year(quarter_start) AS INTEGER) AS year,
           CAST(quarter(quarter_start) AS INTEGER) AS quarter,
           coalesce(gross_profit_reported, revenue - cost_of_revenue) AS gross_profit
    FROM pivot_metrics
),
panel_ratios AS (
    SELECT *,
           CASE WHEN revenue > 0 THEN gross_profit / revenue END AS gross_margin,
           CASE WHEN revenue > 0 THEN operating_income / revenue END AS operating_margin,
           CASE WHEN revenue > 0 THEN net_income / revenue END AS net_margin,
           revenue / nullif(lag(revenue, 4) OVER (
               PARTITION BY company_id ORDER BY quarter_start ASC NULLS LAST), 0) - 1 AS revenue_yoy
    FROM panel_measures
),""" + MACRO_CTES + """,
int_quarterly_metrics AS (
    SELECT p.company_id, p.quarter_start, p.year, p.quarter, p.revenue, p.cost_of_revenue, p.gross_profit,
           p.operating_income, p.net_income, p.assets, p.liabilities, p.gross_margin, p.operating_margin,
           p.net_margin, p.revenue_yoy, m.cpi, m.retail_sales, m.consumer_sentiment, m.unemployment, m.fed_funds
    FROM panel_ratios p
    LEFT JOIN stg_fred_macro m ON p.quarter_start = m.quarter_start
),
fct_profitability AS (
    SELECT i.company_id || '-' || strftime(i.quarter_start, '%Y-%m-%d') AS profitability_id,
           i.company_id, d.company_name, d.ticker, d.strategy, i.quarter_start, i.year, i.quarter,
           i.revenue, i.cost_of_revenue, i.gross_profit, i.operating_income, i.net_income, i.assets,
           i.liabilities, i.gross_margin, i.operating_margin, i.net_margin, i.revenue_yoy,
           i.cpi, i.retail_sales, i.consumer_sentiment, i.unemployment, i.fed_funds
    FROM int_quarterly_metrics i
    JOIN dim_company d ON i.company_id = d.company_id
)"""

PIVOT_METRICS_SQL = f"WITH {PANEL_CTES} SELECT * FROM pivot_metrics"

YEAR_QUARTER_SQL = f"WITH {PANEL_CTES} SELECT company_id, quarter_start, year, quarter FROM panel_measures"

DERIVED_GROSS_PROFIT_SQL = f"WITH {PANEL_CTES} SELECT company_id, quarter_start, gross_profit FROM panel_measures"

MARGINS_SQL = f"""WITH {PANEL_CTES}
SELECT company_id, quarter_start, gross_margin, operating_margin, net_margin FROM panel_ratios"""

SURROGATE_KEY_SQL = f"""WITH {PANEL_CTES}
SELECT company_id, quarter_start, company_id || '-' || strftime(quarter_start, '%Y-%m-%d') AS profitability_id
FROM pivot_metrics"""

REVENUE_YOY_SQL = f"WITH {PANEL_CTES} SELECT company_id, quarter_start, revenue_yoy FROM panel_ratios"

CALENDAR_REVENUE_YOY_SQL = f"""WITH {PANEL_CTES}
SELECT p.company_id, p.quarter_start, p.revenue / nullif(b.revenue, 0) - 1 AS revenue_yoy_calendar
FROM pivot_metrics p
LEFT JOIN pivot_metrics b
  ON b.company_id = p.company_id AND b.quarter_start = CAST(p.quarter_start - INTERVAL 1 YEAR AS DATE)"""

JOIN_MACRO_SQL = f"""WITH {PANEL_CTES}
SELECT p.company_id, p.quarter_start, m.cpi, m.retail_sales, m.consumer_sentiment, m.unemployment, m.fed_funds
FROM pivot_metrics p LEFT JOIN stg_fred_macro m ON p.quarter_start = m.quarter_start"""

INT_QUARTERLY_METRICS_SQL = f"WITH {PANEL_CTES} SELECT * FROM int_quarterly_metrics"

JOIN_COMPANY_SQL = f"""WITH {PANEL_CTES}
SELECT i.company_id, i.quarter_start, d.company_name, d.ticker, d.strategy
FROM int_quarterly_metrics i JOIN dim_company d ON i.company_id = d.company_id"""

FCT_PROFITABILITY_SQL = f"WITH {PANEL_CTES} SELECT * FROM fct_profitability"
