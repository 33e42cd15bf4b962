"""DuckDB SQL stating what a newer download of the macro series would change."""

from finpanel.operators.ingest_sql import DOCUMENT_CTES

NUMBERS = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"

MACRO_REVISIONS_SQL = f"""
WITH {DOCUMENT_CTES},
stored AS (
    SELECT series_id, TRY_STRPTIME(date, '%Y-%m-%d')::DATE AS obs_date, max(TRY_CAST(value AS DOUBLE)) AS value
    FROM macro_observations WHERE regexp_matches(value, {NUMBERS}) GROUP BY ALL HAVING obs_date IS NOT NULL
),
landed AS (
    SELECT series_id, TRY_STRPTIME(date, '%Y-%m-%d')::DATE AS obs_date, max(TRY_CAST(value AS DOUBLE)) AS value
    FROM series_observations WHERE regexp_matches(value, {NUMBERS}) GROUP BY ALL HAVING obs_date IS NOT NULL
)
SELECT coalesce(s.series_id, l.series_id) AS series_id, coalesce(s.obs_date, l.obs_date) AS obs_date,
       s.value AS stored_value, l.value AS landed_value,
       CASE WHEN s.value IS NULL THEN 'added' WHEN l.value IS NULL THEN 'removed' ELSE 'revised' END AS change
FROM (SELECT * FROM stored WHERE series_id IN (SELECT series_id FROM landed)) s
FULL JOIN landed l ON l.series_id = s.series_id AND l.obs_date = s.obs_date
WHERE s.value IS DISTINCT FROM l.value
"""
