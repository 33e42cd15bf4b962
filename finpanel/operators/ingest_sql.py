"""DuckDB SQL stating what the document flattening and ingest steps return,
and what the full refresh reports."""

from finpanel.operators.quality_sql import QUALITY_REPORT_SQL
from finpanel.operators.tagging_sql import DIM_COMPANY_CTE, TAG_COMPANIES_CTE, TAG_CONCEPTS_CTE, TAG_SERIES_CTE

LATEST_DOCUMENTS_CTE = """
latest_documents AS (
    SELECT path, body FROM landed_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC NULLS LAST, body DESC NULLS LAST) = 1
)"""

ALL_FACTS_CTE = """
document_facts AS (
    SELECT regexp_extract(d.path, 'CIK([0-9]{10})\\.json$', 1) AS cik,
           t.key AS taxonomy, c.key AS concept, u.key AS unit,
           json_extract_string(o.value, '$.start') AS start,
           json_extract_string(o.value, '$.end') AS "end",
           json_extract_string(o.value, '$.val') AS val,
           CAST(json_extract(o.value, '$.fy') AS INTEGER) AS fy,
           json_extract_string(o.value, '$.fp') AS fp,
           json_extract_string(o.value, '$.form') AS form,
           json_extract_string(o.value, '$.filed') AS filed,
           json_extract_string(o.value, '$.frame') AS frame,
           json_extract_string(o.value, '$.accn') AS accn
    FROM latest_documents d,
         json_each(d.body, '$.facts') t,
         json_each(t.value) c,
         json_each(c.value, '$.units') u,
         json_each(u.value) o
    WHERE starts_with(d.path, 'companyfacts/') AND json_valid(d.body)
)"""

SERIES_OBSERVATIONS_CTE = """
series_observations AS (
    SELECT regexp_extract(d.path, '([^/]+)\\.json$', 1) AS series_id,
           json_extract_string(o.value, '$.date') AS date,
           json_extract_string(o.value, '$.value') AS value
    FROM latest_documents d, json_each(d.body, '$.observations') o
    WHERE starts_with(d.path, 'series/') AND json_valid(d.body)
)"""

DOCUMENT_CTES = f"{LATEST_DOCUMENTS_CTE},{ALL_FACTS_CTE},{SERIES_OBSERVATIONS_CTE}"

# The raw tables as landed from documents, under the names the marts read.
LANDED_TAG_COMPANIES_CTE = """
tag_companies AS (
    SELECT f.concept, f.unit, f.start, f."end", f.val, f.fy, f.fp, f.form, f.filed, f.frame,
           d.company_id, d.company_name, d.cik, t.metric, t.priority AS concept_priority
    FROM document_facts f
    JOIN concept_tags t ON f.concept = t.concept
    JOIN dim_company d ON f.cik = d.cik
    WHERE f.taxonomy = 'us-gaap' AND f.unit = 'USD'
)"""

LANDED_TAG_SERIES_CTE = """
tag_series AS (
    SELECT o.series_id, c.label, o.date, o.value
    FROM series_observations o
    JOIN series_catalog c ON o.series_id = c.series_id
    WHERE TRY_STRPTIME(o.date, '%Y-%m-%d')::DATE >= DATE '2013-01-01'
)"""

FLATTEN_COMPANY_FACTS_SQL = f"""WITH {DOCUMENT_CTES}
SELECT cik, concept, unit, start, "end", val, fy, fp, form, filed, frame
FROM document_facts WHERE taxonomy = 'us-gaap'"""

FLATTEN_SERIES_OBSERVATIONS_SQL = f"WITH {DOCUMENT_CTES} SELECT * FROM series_observations"

INGEST_COMPANY_FACTS_SQL = f"WITH {DOCUMENT_CTES},{DIM_COMPANY_CTE},{LANDED_TAG_COMPANIES_CTE} SELECT * FROM tag_companies"

INGEST_MACRO_SERIES_SQL = f"WITH {DOCUMENT_CTES},{LANDED_TAG_SERIES_CTE} SELECT * FROM tag_series"

STACK_SOURCES_SQL = f"""WITH {DOCUMENT_CTES}
SELECT cik, taxonomy, concept, unit, start, "end", val, fy, fp, form, filed, frame, accn FROM reported_facts
UNION ALL
SELECT cik, taxonomy, concept, unit, start, "end", val, fy, fp, form, filed, frame, accn FROM document_facts"""

LOAD_RAW_TABLES_SQL = """
SELECT 'reported_facts' AS table_name, count(*) AS row_count FROM reported_facts
UNION ALL
SELECT 'macro_observations', count(*) FROM macro_observations"""

# The quality report over marts built from the landed documents: the report's
# chain with its two raw tables replaced by their landed versions.
FULL_REFRESH_SQL = (
    QUALITY_REPORT_SQL.replace("WITH ", f"WITH {DOCUMENT_CTES},", 1)
    .replace(TAG_CONCEPTS_CTE + ",", "", 1)
    .replace(TAG_COMPANIES_CTE, LANDED_TAG_COMPANIES_CTE, 1)
    .replace(TAG_SERIES_CTE, LANDED_TAG_SERIES_CTE, 1)
)
