"""DuckDB SQL stating the mended company dimension and the filers it lacks."""

CONFORM_COMPANIES_SQL = """
WITH labelled AS (
    SELECT *, CASE WHEN lower(trim(strategy)) IN ('cost leadership', 'differentiation') THEN lower(trim(strategy)) END AS label
    FROM companies
)
SELECT company_id, min(company_name) AS company_name, min(cik) AS cik, min(ticker) AS ticker, min(label) AS strategy
FROM labelled WHERE company_id IS NOT NULL
GROUP BY company_id
HAVING count(DISTINCT cik) <= 1 AND count(DISTINCT label) <= 1
"""

UNMATCHED_FILERS_SQL = """
SELECT f.cik, count(*) AS n_facts, count(DISTINCT t.metric) AS n_metrics,
       max(TRY_STRPTIME(f.filed, '%Y-%m-%d')::DATE) AS last_filed
FROM reported_facts f JOIN concept_tags t ON t.concept = f.concept
WHERE f.taxonomy = 'us-gaap' AND f.unit = 'USD'
  AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.cik = f.cik)
GROUP BY f.cik
"""
