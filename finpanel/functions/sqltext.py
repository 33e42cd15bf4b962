"""Expressions over SQL query texts, for linting logged queries.

The texts are data: nothing here parses or runs them.  The screen is a lint
that flags texts a read-only reporting tool should not submit; it is not a
security boundary (Spark SQL can reach files and JVM methods from a plain
SELECT).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from finpanel.defaults import FORBIDDEN_SQL_WORDS

# Characters that count as white space around a text.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Plain ASCII white space: spaces, tabs, newlines and carriage returns.
ASCII_SPACE_CHARS = " \t\n\r"

# One left-to-right pass: a line comment up to (not including) the newline,
# or the shortest block comment, across lines.  An unclosed `/*` never matches.
COMMENT_PATTERN = r"(?s)--[^\n]*|/\*.*?\*/"

# What a query text consists of: a closed string literal (two quotes inside stand
# for one), a number, a word, or any other character but white space.  The
# possessive repeats keep long literals from using up the matcher's stack.
TOKEN_PATTERN = (
    r"'(?:[^']++|'')*+'"
    r"|[0-9]+(?:\.[0-9]+)?"
    r"|[A-Za-z_\x{80}-\x{10FFFF}][A-Za-z0-9_\x{80}-\x{10FFFF}]*+"
    r"|(?s:[^ \t\n\r])"
)

REASON_EMPTY = "Empty query."
REASON_MULTIPLE = "Multiple statements are not allowed."
REASON_NOT_SELECT = "Query must start with SELECT or WITH."
REASON_OK = "ok"


def strip_outer_whitespace(text: Column, chars: str = UNICODE_SPACE_CHARS) -> Column:
    """Remove every leading and trailing character of `chars`."""
    return F.btrim(text, F.lit(chars))


def strip_sql_comments(text: Column) -> Column:
    """Replace every line and block comment with one space."""
    return F.regexp_replace(text, COMMENT_PATTERN, " ")


def _after_first_newline(s: Column) -> Column:
    return F.regexp_replace(s, r"\A[^\n]*\n", "")


def strip_code_fences(text: Column) -> Column:
    """Remove a Markdown code fence (and a leading `sql` tag line) around a
    query text; texts without a leading fence only lose outer white space."""
    s = strip_outer_whitespace(text, ASCII_SPACE_CHARS)
    inner = F.regexp_replace(s, r"\A`+|`+\z", "")
    untagged = F.when(
        F.lower(inner).startswith("sql") & inner.contains("\n"), _after_first_newline(inner)
    ).otherwise(inner)
    return strip_outer_whitespace(F.when(s.startswith("```"), untagged).otherwise(s), ASCII_SPACE_CHARS)


def statement_body(text: Column) -> Column:
    """Comments replaced, outer white space trimmed, one final `;` dropped."""
    cleaned = strip_outer_whitespace(strip_sql_comments(text))
    return F.regexp_replace(cleaned, r";\z", "")


def question_shape(text: Column) -> Column:
    """A query text without what differs between two askings of one question:
    comments, layout, ASCII letter case, final semicolons and values.  Every
    literal or number is written `0`, and so is a list of them, however long.
    Empty for a text without content."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    tokens = F.regexp_extract_all(F.translate(strip_sql_comments(text), upper, lower), F.lit(TOKEN_PATTERN), 0)
    # A quote that never closes is a token of its own, not a literal.
    written = F.transform(tokens, lambda t: F.when(t.rlike(r"\A(?:[0-9]|'(?s:.))"), F.lit("0")).otherwise(t))
    one_value = F.regexp_replace(F.array_join(written, " "), r"(?<![^ ])0(?:(?: ,)++ 0)++", "0")
    return F.regexp_replace(one_value, r"(?:(?:\A| );)++\z", "")


def forbidden_words(body: Column, words=FORBIDDEN_SQL_WORDS) -> Column:
    """Sorted distinct forbidden words among the body's runs of ASCII letters
    and underscores, compared in lower case."""
    runs = F.transform(F.regexp_extract_all(body, F.lit(r"[a-zA-Z_]+"), 0), F.lower)
    hits = F.array_intersect(runs, F.array(*[F.lit(w) for w in words]))
    return F.array_sort(hits)


def reason_from_body(text: Column, body: Column, words=FORBIDDEN_SQL_WORDS) -> Column:
    """The screening rules given a text and its `statement_body`."""
    lowered = F.lower(body)
    hits = forbidden_words(body, words)
    return (
        F.when(text.isNull() | (strip_outer_whitespace(text) == F.lit("")), F.lit(REASON_EMPTY))
        .when(body.contains(";"), F.lit(REASON_MULTIPLE))
        .when(~(lowered.startswith("select") | lowered.startswith("with")), F.lit(REASON_NOT_SELECT))
        .when(
            F.size(hits) > 0,
            F.concat(F.lit("Forbidden keyword(s): "), F.array_join(hits, ", "), F.lit(".")),
        )
        .otherwise(F.lit(REASON_OK))
    )


def screen_reason(text: Column, words=FORBIDDEN_SQL_WORDS) -> Column:
    """Reason of the first screening rule a query text breaks, else `ok`.

    1. NULL or only white space; 2. a `;` other than one final one, after
    comments are replaced; 3. not starting with `select` or `with` (a prefix
    test, case-insensitive); 4. a forbidden statement word.  On a DataFrame
    prefer `finpanel.operators.screening.screen_sql`, which computes the
    cleaned body once per row.
    """
    return reason_from_body(text, statement_body(text), words)
