"""DuckDB SQL stating which raw facts are quarantined and why."""

QUARANTINE_RAW_FACTS_SQL = """
WITH r AS (
    SELECT *,
           CASE WHEN val IS NULL THEN 'missing val'
                WHEN TRY_CAST(val AS DOUBLE) IS NULL THEN 'bad val'
                WHEN "end" IS NULL THEN 'missing end'
                WHEN TRY_STRPTIME("end", '%Y-%m-%d') IS NULL THEN 'bad end'
                WHEN start IS NOT NULL AND TRY_STRPTIME(start, '%Y-%m-%d') IS NULL THEN 'bad start'
                WHEN filed IS NULL OR TRY_STRPTIME(filed, '%Y-%m-%d') IS NULL THEN 'bad filed'
           END AS reason
    FROM reported_facts
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
