"""DuckDB SQL stating what the reports return over the profitability fact."""

from finpanel.operators.panel_sql import PANEL_CTES

FACT_FILTERED_CTES = PANEL_CTES + """,
fact AS (SELECT * FROM fct_profitability WHERE year IS NOT NULL),
latest AS (
    SELECT * FROM fact
    QUALIFY row_number() OVER (
        PARTITION BY company_id
        ORDER BY quarter_start DESC NULLS LAST, company_name ASC NULLS LAST, ticker ASC NULLS LAST,
                 strategy ASC NULLS LAST) = 1
),
flagged AS (
    SELECT l.*, EXISTS (
        SELECT 1 FROM fact f
        WHERE f.company_id = l.company_id AND f.quarter = l.quarter AND f.year = l.year - 1
    ) AS has_prior
    FROM latest l
),
kpi AS (
    SELECT company_id, company_name, strategy, quarter_start, revenue / 1e9 AS revenue_b,
           gross_margin, operating_margin, CASE WHEN has_prior THEN revenue_yoy END AS revenue_yoy
    FROM flagged
),
company_margins AS (
    SELECT company_id, quarter_start, max(operating_margin) AS margin
    FROM fact WHERE operating_margin IS NOT NULL
    GROUP BY ALL
),
margin_gap AS (
    SELECT p.pair_id, a.quarter_start, a.margin - b.margin AS margin_gap
    FROM peer_pairs p
    JOIN company_margins a ON a.company_id = p.company_a
    JOIN company_margins b ON b.company_id = p.company_b AND b.quarter_start = a.quarter_start
)"""

FILTER_YEAR_RANGE_SQL = f"WITH {FACT_FILTERED_CTES} SELECT * FROM fact"

DISTINCT_YEARS_SQL = f"WITH {FACT_FILTERED_CTES} SELECT DISTINCT year FROM fct_profitability WHERE year IS NOT NULL ORDER BY year"

ORDERED_FACT_SQL = f"""WITH {FACT_FILTERED_CTES}
SELECT * FROM fct_profitability ORDER BY company_id ASC NULLS LAST, quarter_start ASC NULLS LAST"""

PREVIEW_ROWS_SQL = f"""WITH {FACT_FILTERED_CTES}
SELECT profitability_id, company_id, quarter_start, revenue, gross_margin, operating_margin, net_margin
FROM fct_profitability ORDER BY company_id ASC NULLS LAST, quarter_start ASC NULLS LAST LIMIT 20"""

LATEST_QUARTER_SQL = f"WITH {FACT_FILTERED_CTES} SELECT * FROM latest"

HAS_PRIOR_YEAR_SQL = f"WITH {FACT_FILTERED_CTES} SELECT company_id, quarter_start, has_prior FROM flagged"

KPI_SNAPSHOT_SQL = f"WITH {FACT_FILTERED_CTES} SELECT * FROM kpi"

MARGIN_SERIES_SQL = f"""WITH {FACT_FILTERED_CTES}
SELECT company_id, company_name, quarter_start, operating_margin AS margin_value FROM fct_profitability"""

REVENUE_BILLIONS_SQL = f"""WITH {FACT_FILTERED_CTES}
SELECT company_id, company_name, quarter_start, revenue / 1e9 AS revenue_b FROM fct_profitability"""

QUARTER_LABEL_SQL = f"""WITH {FACT_FILTERED_CTES}
SELECT profitability_id, quarter_start,
       CAST(year(quarter_start) AS VARCHAR) || ' Q' || CAST(quarter(quarter_start) AS VARCHAR) AS quarter_label
FROM fct_profitability"""

MACRO_BY_QUARTER_SQL = f"""WITH {FACT_FILTERED_CTES}
SELECT quarter_start, max(cpi) AS value FROM fct_profitability GROUP BY quarter_start"""

MACRO_OVERLAY_SQL = f"""WITH {FACT_FILTERED_CTES}
SELECT company_id || ' operating margin' AS series, quarter_start, operating_margin AS value FROM fact
UNION ALL
SELECT (SELECT max(label) FROM series_catalog WHERE measure = 'cpi') AS series, quarter_start, max(cpi) AS value
FROM fact GROUP BY quarter_start"""

MARGIN_GAP_SQL = f"WITH {FACT_FILTERED_CTES} SELECT * FROM margin_gap"

WIDEST_MARGIN_GAP_SQL = f"""WITH {FACT_FILTERED_CTES}
SELECT pair_id, quarter_start, margin_gap,
       CAST(year(quarter_start) AS VARCHAR) || ' Q' || CAST(quarter(quarter_start) AS VARCHAR) AS quarter_label
FROM margin_gap
QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY abs(margin_gap) DESC, quarter_start ASC) = 1"""

MARGIN_STABILITY_SQL = f"""WITH {FACT_FILTERED_CTES}
SELECT company_id, count(*) AS n_quarters, avg(margin) AS mean_margin, stddev_samp(margin) AS stddev_margin
FROM company_margins
GROUP BY company_id"""

FORMAT_KPIS_SQL = "WITH " + FACT_FILTERED_CTES + """
SELECT company_id,
       CASE WHEN revenue_b IS NULL THEN 'n/a' ELSE '$' || format('{:,.1f}', revenue_b) || 'B' END AS revenue_text,
       CASE WHEN gross_margin IS NULL THEN 'n/a' ELSE format('{:.1f}', gross_margin * 100) || '%' END AS gross_margin_text,
       CASE WHEN operating_margin IS NULL THEN 'n/a'
            ELSE format('{:.1f}', operating_margin * 100) || '%' END AS operating_margin_text,
       CASE WHEN revenue_yoy IS NULL THEN NULL
            ELSE (CASE WHEN revenue_yoy < 0 THEN '-' ELSE '+' END) || format('{:.1f}', abs(revenue_yoy) * 100) || '%'
       END AS yoy_text
FROM kpi"""

# The ad-hoc SQL job's default question: margins per company and year.
ADHOC_MARGINS_BY_YEAR_SQL = "WITH " + FACT_FILTERED_CTES + """
SELECT company_id, year, count(*) AS quarters, avg(gross_margin) AS avg_gross_margin,
       avg(operating_margin) AS avg_operating_margin
FROM fct_profitability
WHERE year IS NOT NULL
GROUP BY company_id, year"""

# Rows of each stored report; every fact row of a dated quarter is in the series.
PUBLISH_REPORTS_SQL = f"""WITH {FACT_FILTERED_CTES}
SELECT 'kpi_snapshot' AS report, count(*) AS row_count FROM kpi
UNION ALL SELECT 'margin_gap', count(*) FROM margin_gap
UNION ALL SELECT 'widest_margin_gap', count(DISTINCT pair_id) FROM margin_gap
UNION ALL SELECT 'margin_series', count(*) FROM fact
UNION ALL SELECT 'revenue_billions', count(*) FROM fact
UNION ALL SELECT 'macro_overlay', count(*) + count(DISTINCT quarter_start) FROM fact"""
