"""DuckDB SQL stating what the staging steps return."""

from finpanel.operators.tagging_sql import TAG_SERIES_CTE, TAGGED_FACTS_CTES

PERIOD_TYPE_CASE = """
CASE WHEN {d} IS NULL THEN 'instant'
     WHEN {d} BETWEEN 80 AND 100 THEN 'quarter'
     WHEN {d} BETWEEN 170 AND 195 THEN 'half'
     WHEN {d} BETWEEN 260 AND 285 THEN 'ytd9'
     WHEN {d} BETWEEN 350 AND 380 THEN 'annual'
     ELSE 'other' END"""

STAGED_FACTS_CTES = TAGGED_FACTS_CTES + """,
drop_incomplete_facts AS (
    SELECT * FROM tag_companies WHERE val IS NOT NULL AND "end" IS NOT NULL
),
cast_fact_columns AS (
    SELECT company_id, company_name, cik, metric, concept, concept_priority,
           CAST(val AS DOUBLE) AS value,
           TRY_STRPTIME(start, '%Y-%m-%d')::DATE AS period_start,
           TRY_STRPTIME("end", '%Y-%m-%d')::DATE AS period_end,
           fy, fp, form,
           TRY_STRPTIME(filed, '%Y-%m-%d')::DATE AS filed
    FROM drop_incomplete_facts
),
stg_sec_financials AS (
    SELECT *,
           CAST(period_end - period_start AS INTEGER) AS period_days,
           CAST(date_trunc('quarter', period_end) AS DATE) AS quarter_start,
           """ + PERIOD_TYPE_CASE.format(d="(period_end - period_start)") + """ AS period_type
    FROM cast_fact_columns
)"""

MACRO_CTES = TAG_SERIES_CTE + """,
macro_clean AS (
    SELECT series_id, TRY_STRPTIME(date, '%Y-%m-%d')::DATE AS obs_date, TRY_CAST(value AS DOUBLE) AS value
    FROM tag_series
    WHERE value IS NOT NULL AND value <> '.'
),
macro_quarterly AS (
    SELECT series_id, CAST(date_trunc('quarter', obs_date) AS DATE) AS quarter_start, avg(value) AS value
    FROM macro_clean
    GROUP BY ALL
),
stg_fred_macro AS (
    SELECT q.quarter_start,
           max(q.value) FILTER (WHERE c.measure = 'cpi') AS cpi,
           max(q.value) FILTER (WHERE c.measure = 'retail_sales') AS retail_sales,
           max(q.value) FILTER (WHERE c.measure = 'consumer_sentiment') AS consumer_sentiment,
           max(q.value) FILTER (WHERE c.measure = 'unemployment') AS unemployment,
           max(q.value) FILTER (WHERE c.measure = 'fed_funds') AS fed_funds
    FROM macro_quarterly q
    JOIN series_catalog c ON q.series_id = c.series_id
    GROUP BY q.quarter_start
)"""

DROP_INCOMPLETE_FACTS_SQL = f"WITH {STAGED_FACTS_CTES} SELECT * FROM drop_incomplete_facts"

CAST_FACT_COLUMNS_SQL = f"WITH {STAGED_FACTS_CTES} SELECT * FROM cast_fact_columns"

STG_SEC_FINANCIALS_SQL = f"WITH {STAGED_FACTS_CTES} SELECT * FROM stg_sec_financials"

PERIOD_DAYS_SQL = """
SELECT cik, accn, start, "end",
       CAST(TRY_STRPTIME("end", '%Y-%m-%d')::DATE - TRY_STRPTIME(start, '%Y-%m-%d')::DATE AS INTEGER) AS period_days
FROM reported_facts
"""

CLASSIFY_PERIOD_SQL = """
WITH d AS (
    SELECT cik, accn, concept, start, "end",
           CAST(TRY_STRPTIME("end", '%Y-%m-%d')::DATE - TRY_STRPTIME(start, '%Y-%m-%d')::DATE AS INTEGER) AS period_days
    FROM reported_facts
)
SELECT *, """ + PERIOD_TYPE_CASE.format(d="period_days") + """ AS period_type FROM d
"""

QUARTER_OF_PERIOD_END_SQL = """
SELECT cik, accn, "end", CAST(date_trunc('quarter', TRY_STRPTIME("end", '%Y-%m-%d')::DATE) AS DATE) AS quarter_start
FROM reported_facts
"""

CLEAN_OBSERVATIONS_SQL = """
SELECT series_id, TRY_STRPTIME(date, '%Y-%m-%d')::DATE AS obs_date, TRY_CAST(value AS DOUBLE) AS value
FROM macro_observations
WHERE value IS NOT NULL AND value <> '.'
"""

RESAMPLE_QUARTERLY_SQL = f"""
WITH c AS ({CLEAN_OBSERVATIONS_SQL})
SELECT series_id, CAST(date_trunc('quarter', obs_date) AS DATE) AS quarter_start, avg(value) AS value
FROM c GROUP BY ALL
"""

STG_FRED_MACRO_SQL = f"WITH {MACRO_CTES} SELECT * FROM stg_fred_macro"

PIVOT_MACRO_SQL = STG_FRED_MACRO_SQL
