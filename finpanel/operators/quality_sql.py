"""DuckDB SQL stating what the data-quality checks count."""

from finpanel.operators.panel_sql import PANEL_CTES
from finpanel.operators.tagging_sql import TAG_SERIES_CTE, TAGGED_FACTS_CTES

CHECK_NOT_NULL_SQL = f"""WITH {PANEL_CTES}
SELECT 'dim_company.company_id' AS target, count(*) FILTER (WHERE company_id IS NULL) AS failing FROM dim_company
UNION ALL SELECT 'fct_profitability.profitability_id', count(*) FILTER (WHERE profitability_id IS NULL) FROM fct_profitability
UNION ALL SELECT 'fct_profitability.company_id', count(*) FILTER (WHERE company_id IS NULL) FROM fct_profitability
UNION ALL SELECT 'fct_profitability.quarter_start', count(*) FILTER (WHERE quarter_start IS NULL) FROM fct_profitability"""

CHECK_UNIQUE_SQL = f"""WITH {PANEL_CTES}
SELECT 'dim_company.company_id' AS target, count(*) - count(DISTINCT company_id) AS failing FROM dim_company
UNION ALL
SELECT 'fct_profitability.profitability_id', count(*) - count(DISTINCT profitability_id) FROM fct_profitability"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'dim_company.strategy' AS target,
       count(*) FILTER (WHERE strategy IS NOT NULL AND strategy NOT IN ('cost leadership', 'differentiation')) AS failing
FROM (SELECT DISTINCT company_id, company_name, cik, ticker, strategy FROM companies)"""

CHECK_RELATIONSHIPS_SQL = f"""WITH {PANEL_CTES}
SELECT 'fct_profitability.company_id' AS target, count(*) AS failing
FROM fct_profitability f WHERE NOT EXISTS (SELECT 1 FROM dim_company d WHERE d.company_id = f.company_id)
UNION ALL
SELECT 'int_quarterly_metrics.company_id', count(*)
FROM int_quarterly_metrics i WHERE NOT EXISTS (SELECT 1 FROM dim_company d WHERE d.company_id = i.company_id)"""

CHECK_ACCEPTED_RANGE_SQL = f"""WITH {PANEL_CTES}
SELECT 'fct_profitability.gross_margin' AS target,
       count(*) FILTER (WHERE gross_margin < -1 OR gross_margin > 1) AS failing FROM fct_profitability
UNION ALL
SELECT 'fct_profitability.operating_margin',
       count(*) FILTER (WHERE operating_margin < -1 OR operating_margin > 1) FROM fct_profitability"""

QUALITY_REPORT_SQL = f"""WITH {PANEL_CTES},
checks AS (
    SELECT 'dim_company.company_id not_null' AS check_name, count(*) FILTER (WHERE company_id IS NULL) AS failing FROM dim_company
    UNION ALL SELECT 'dim_company.company_id unique', count(*) - count(DISTINCT company_id) FROM dim_company
    UNION ALL SELECT 'dim_company.strategy accepted_values',
        count(*) FILTER (WHERE strategy IS NOT NULL AND strategy NOT IN ('cost leadership', 'differentiation')) FROM dim_company
    UNION ALL SELECT 'fct_profitability.profitability_id not_null', count(*) FILTER (WHERE profitability_id IS NULL) FROM fct_profitability
    UNION ALL SELECT 'fct_profitability.profitability_id unique', count(*) - count(DISTINCT profitability_id) FROM fct_profitability
    UNION ALL SELECT 'fct_profitability.company_id not_null', count(*) FILTER (WHERE company_id IS NULL) FROM fct_profitability
    UNION ALL SELECT 'fct_profitability.quarter_start not_null', count(*) FILTER (WHERE quarter_start IS NULL) FROM fct_profitability
    UNION ALL SELECT 'fct_profitability.company_id relationships', count(*)
        FROM fct_profitability f WHERE NOT EXISTS (SELECT 1 FROM dim_company d WHERE d.company_id = f.company_id)
    UNION ALL SELECT 'fct_profitability.gross_margin accepted_range',
        count(*) FILTER (WHERE gross_margin < -1 OR gross_margin > 1) FROM fct_profitability
    UNION ALL SELECT 'fct_profitability.operating_margin accepted_range',
        count(*) FILTER (WHERE operating_margin < -1 OR operating_margin > 1) FROM fct_profitability
)
SELECT check_name, failing, CASE WHEN failing = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM checks"""

CHECK_COVERAGE_SQL = f"""WITH {TAGGED_FACTS_CTES},{TAG_SERIES_CTE}
SELECT DISTINCT 'company' AS kind, company_id AS item FROM companies
WHERE company_id NOT IN (SELECT company_id FROM tag_companies)
UNION ALL
SELECT 'series', series_id FROM series_catalog
WHERE measure IS NOT NULL AND series_id NOT IN (SELECT series_id FROM tag_series)
UNION ALL
SELECT 'table', 'reported_facts' WHERE NOT EXISTS (SELECT 1 FROM tag_companies)"""

ROW_COUNTS_SQL = f"""WITH {TAGGED_FACTS_CTES},{TAG_SERIES_CTE}
SELECT 'company' AS kind, company_id AS item, count(*) AS row_count FROM tag_companies GROUP BY company_id
UNION ALL SELECT 'series', series_id, count(*) FROM tag_series GROUP BY series_id
UNION ALL SELECT 'table', 'reported_facts', count(*) FROM reported_facts
UNION ALL SELECT 'table', 'macro_observations', count(*) FROM macro_observations"""
