"""DuckDB SQL stating what the SQL-log screen returns (RE2 regular
expressions; the same rules as the Spark expressions)."""

SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

STRIP_SQL_COMMENTS_SQL = r"""
SELECT query_id, regexp_replace(sql_text, '(?s)--[^\n]*|/\*.*?\*/', ' ', 'g') AS stripped_text
FROM query_log
"""

STRIP_CODE_FENCES_SQL = r"""
WITH s AS (
    SELECT query_id, regexp_replace(sql_text, '\A[ \t\n\r]+|[ \t\n\r]+\z', '', 'g') AS s FROM query_log
),
u AS (
    SELECT query_id, s, regexp_replace(s, '\A`+|`+\z', '', 'g') AS inner_text FROM s
),
t AS (
    SELECT query_id,
           CASE WHEN NOT starts_with(s, '```') THEN s
                WHEN starts_with(lower(inner_text), 'sql') AND contains(inner_text, chr(10))
                    THEN substr(inner_text, strpos(inner_text, chr(10)) + 1)
                ELSE inner_text END AS t
    FROM u
)
SELECT query_id, regexp_replace(t, '\A[ \t\n\r]+|[ \t\n\r]+\z', '', 'g') AS clean_text FROM t
"""

SCREEN_SQL_LOG_SQL = r"""
WITH b AS (
    SELECT query_id, sql_text,
           regexp_replace(
               regexp_replace(regexp_replace(sql_text, '(?s)--[^\n]*|/\*.*?\*/', ' ', 'g'),
                              '\A{S}+|{S}+\z', '', 'g'),
               ';\z', '') AS body
    FROM query_log
),
w AS (
    SELECT *, list_sort(list_distinct(list_filter(
               list_transform(regexp_extract_all(body, '[a-zA-Z_]+'), lambda x: lower(x)),
               lambda x: x IN ('alter', 'attach', 'call', 'copy', 'create', 'delete', 'detach', 'drop',
                          'export', 'grant', 'import', 'insert', 'install', 'load', 'merge', 'pragma',
                          'replace', 'revoke', 'set', 'truncate', 'update', 'vacuum')))) AS hits
    FROM b
),
r AS (
    SELECT query_id,
           CASE WHEN sql_text IS NULL OR regexp_full_match(sql_text, '{S}*') THEN 'Empty query.'
                WHEN contains(body, ';') THEN 'Multiple statements are not allowed.'
                WHEN NOT (starts_with(lower(body), 'select') OR starts_with(lower(body), 'with'))
                    THEN 'Query must start with SELECT or WITH.'
                WHEN len(hits) > 0 THEN 'Forbidden keyword(s): ' || array_to_string(hits, ', ') || '.'
                ELSE 'ok' END AS reason
    FROM w
)
SELECT query_id, reason = 'ok' AS ok, reason FROM r
""".replace("{S}", SPACE)
