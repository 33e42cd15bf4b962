"""DuckDB SQL stating what fact resolution returns."""

from finpanel.operators.staging_sql import STAGED_FACTS_CTES

RESOLVE_ORDER = """concept_priority ASC NULLS LAST, filed DESC NULLS LAST, period_end DESC NULLS LAST,
             value DESC NULLS LAST, period_start DESC NULLS LAST, concept ASC NULLS LAST, form ASC NULLS LAST,
             fp ASC NULLS LAST, fy ASC NULLS LAST, company_name ASC NULLS LAST, cik ASC NULLS LAST"""

RESOLVED_FACTS_CTES = STAGED_FACTS_CTES + """,
resolve_facts AS (
    SELECT * FROM stg_sec_financials
    QUALIFY row_number() OVER (
        PARTITION BY company_id, quarter_start, metric, period_type
        ORDER BY """ + RESOLVE_ORDER + """) = 1
),
filter_flow_facts AS (
    SELECT company_id, quarter_start, metric, value FROM resolve_facts
    WHERE period_type = 'quarter'
      AND metric IN ('revenue', 'cost_of_revenue', 'gross_profit', 'operating_income', 'net_income')
),
filter_balance_facts AS (
    SELECT company_id, quarter_start, metric, value FROM resolve_facts
    WHERE period_type = 'instant' AND metric IN ('assets', 'liabilities')
),
union_flow_balance AS (
    SELECT * FROM filter_flow_facts UNION ALL SELECT * FROM filter_balance_facts
)"""

RESOLVE_FACTS_SQL = f"WITH {RESOLVED_FACTS_CTES} SELECT * FROM resolve_facts"

FILTER_FLOW_FACTS_SQL = f"WITH {RESOLVED_FACTS_CTES} SELECT * FROM filter_flow_facts"

FILTER_BALANCE_FACTS_SQL = f"WITH {RESOLVED_FACTS_CTES} SELECT * FROM filter_balance_facts"

UNION_FLOW_BALANCE_SQL = f"WITH {RESOLVED_FACTS_CTES} SELECT * FROM union_flow_balance"

COMPETING_FACT_GROUPS_SQL = f"""
WITH {STAGED_FACTS_CTES},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY company_id, quarter_start, metric, period_type ORDER BY {RESOLVE_ORDER}) AS rn
    FROM stg_sec_financials
)
SELECT company_id, quarter_start, metric, period_type,
       count(*) AS n_candidates,
       count(DISTINCT concept) AS n_concepts,
       count(DISTINCT value) AS n_values,
       max(value) FILTER (WHERE rn = 1) AS winning_value
FROM ranked
GROUP BY company_id, quarter_start, metric, period_type
HAVING count(*) > 1
"""

RESTATEMENT_REPORT_SQL = f"""
WITH {STAGED_FACTS_CTES}
SELECT company_id, concept, period_start, period_end,
       count(*) AS n_facts,
       count(DISTINCT value) AS n_values,
       arg_min(value, (filed, value)) FILTER (WHERE filed IS NOT NULL) AS first_value,
       arg_max(value, (filed, value)) FILTER (WHERE filed IS NOT NULL) AS last_value,
       min(filed) AS first_filed,
       max(filed) AS last_filed
FROM stg_sec_financials
GROUP BY company_id, concept, period_start, period_end
HAVING count(DISTINCT value) > 1
"""

DERIVE_Q4_FLOWS_SQL = f"""
WITH {RESOLVED_FACTS_CTES},
flows AS (
    SELECT * FROM resolve_facts
    WHERE metric IN ('revenue', 'cost_of_revenue', 'gross_profit', 'operating_income', 'net_income')
),
nine AS (
    SELECT company_id, metric, period_start, arg_max(value, period_end) AS ytd9_value
    FROM flows WHERE period_type = 'ytd9'
    GROUP BY ALL
)
SELECT a.company_id, a.quarter_start, a.metric, a.value - n.ytd9_value AS value
FROM flows a
JOIN nine n ON a.company_id = n.company_id AND a.metric = n.metric AND a.period_start = n.period_start
WHERE a.period_type = 'annual'
  AND NOT EXISTS (
      SELECT 1 FROM flows q
      WHERE q.period_type = 'quarter' AND q.company_id = a.company_id
        AND q.quarter_start = a.quarter_start AND q.metric = a.metric)
"""

RESTATED_QUARTER_IMPACT_SQL = f"""
WITH {STAGED_FACTS_CTES},
preferred AS (
    SELECT * FROM stg_sec_financials
    WHERE metric = 'revenue' AND period_type = 'quarter'
    QUALIFY concept_priority = min(concept_priority) OVER (PARTITION BY company_id, quarter_start, metric, period_type)
),
g AS (
    SELECT company_id, quarter_start, metric, count(*) AS n_facts, count(DISTINCT value) AS n_values,
           min(filed) AS first_filed, max(filed) AS latest_filed,
           arg_min(value, (filed, value)) FILTER (WHERE filed IS NOT NULL) AS first_value,
           arg_max(value, (filed, value)) FILTER (WHERE filed IS NOT NULL) AS latest_value
    FROM preferred
    GROUP BY company_id, quarter_start, metric, period_type
    HAVING count(DISTINCT value) > 1
)
SELECT company_id, quarter_start, metric, n_facts, n_values, first_filed, first_value,
       latest_filed, latest_value, latest_value - first_value AS change
FROM g
"""
