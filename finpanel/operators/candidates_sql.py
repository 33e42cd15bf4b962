"""DuckDB SQL stating which unmapped concepts carry a metric's figures."""

FIND_TAG_CANDIDATES_SQL = """
WITH numbers AS (
    SELECT DISTINCT f.cik, coalesce(f.start, '') AS start, f."end", f.concept, t.metric, TRY_CAST(f.val AS DOUBLE) AS value
    FROM reported_facts f LEFT JOIN concept_tags t ON t.concept = f.concept
    WHERE f.taxonomy = 'us-gaap' AND f.unit = 'USD' AND TRY_CAST(f.val AS DOUBLE) IS NOT NULL
      AND TRY_STRPTIME(f."end", '%Y-%m-%d') IS NOT NULL
      AND (f.start IS NULL OR TRY_STRPTIME(f.start, '%Y-%m-%d') IS NOT NULL)
),
both_reported AS (
    SELECT c.concept, m.metric, c.cik, c.start, c."end", bool_or(c.value = m.value) AS equal
    FROM numbers c JOIN numbers m USING (cik, start, "end")
    WHERE c.metric IS NULL AND m.metric IS NOT NULL
    GROUP BY ALL
),
periods AS (
    SELECT concept, count(DISTINCT (cik, start, "end")) AS n FROM numbers WHERE metric IS NULL GROUP BY concept
)
SELECT b.concept, b.metric, count(*) AS n_both, count(*) FILTER (WHERE b.equal) AS n_equal, any_value(p.n) - count(*) AS n_new
FROM both_reported b JOIN periods p ON p.concept = b.concept
GROUP BY b.concept, b.metric
"""
