"""DuckDB SQL stating what the tagging steps return, over the input tables
registered as views by name.  Tests compare the Spark steps with it."""

DIM_COMPANY_CTE = """
dim_company AS (
    SELECT DISTINCT company_id, company_name, cik, ticker, strategy FROM companies
)"""

TAG_CONCEPTS_CTE = """
tag_concepts AS (
    SELECT f.cik, f.taxonomy, f.concept, f.unit, f.start, f."end", f.val, f.fy, f.fp, f.form,
           f.filed, f.frame, f.accn, f.landed_at, t.metric, t.priority AS concept_priority
    FROM reported_facts f
    JOIN concept_tags t ON f.concept = t.concept
)"""

TAG_COMPANIES_CTE = """
tag_companies AS (
    SELECT f.concept, f.unit, f.start, f."end", f.val, f.fy, f.fp, f.form, f.filed, f.frame,
           d.company_id, d.company_name, d.cik, f.metric, f.concept_priority
    FROM tag_concepts f
    JOIN dim_company d ON f.cik = d.cik
    WHERE f.taxonomy = 'us-gaap' AND f.unit = 'USD'
)"""

TAG_SERIES_CTE = """
tag_series AS (
    SELECT o.series_id, c.label, o.date, o.value
    FROM macro_observations o
    JOIN series_catalog c ON o.series_id = c.series_id
)"""

TAGGED_FACTS_CTES = f"{DIM_COMPANY_CTE},{TAG_CONCEPTS_CTE},{TAG_COMPANIES_CTE}"

DIM_COMPANY_SQL = f"WITH {DIM_COMPANY_CTE} SELECT * FROM dim_company"

TAG_CONCEPTS_SQL = f"WITH {TAG_CONCEPTS_CTE} SELECT * FROM tag_concepts"

TAG_COMPANIES_SQL = f"WITH {TAGGED_FACTS_CTES} SELECT * FROM tag_companies"

TAG_SERIES_SQL = f"WITH {TAG_SERIES_CTE} SELECT * FROM tag_series"

FILTER_UNIT_SQL = "SELECT * FROM reported_facts WHERE unit = 'USD'"

FILTER_OBSERVATION_START_SQL = """
SELECT * FROM macro_observations
WHERE TRY_STRPTIME(date, '%Y-%m-%d')::DATE >= DATE '2013-01-01'
"""
