"""Data-quality checks on the published dimension and fact.

Every check yields a violation count and zero passes.  All checks of one
table are computed in a single aggregation over it, then unpivoted to one row
per check, so the report scans each table once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.defaults import ACCEPTED_STRATEGIES


class QualityCheckFailed(RuntimeError):
    """Raised after reporting when at least one check has violations."""

    def __init__(self, failed: list[tuple[str, int]]):
        self.failed = failed
        detail = ", ".join(f"{name} ({count})" for name, count in failed)
        super().__init__(f"{len(failed)} data-quality check(s) failed: {detail}")


def not_null_violations(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def unique_violations(c: str) -> Column:
    """Rows minus distinct non-NULL values: every NULL key and every repeat
    counts (keys 1, 1, 1, NULL give 3)."""
    return F.count(F.lit(1)) - F.count_distinct(F.col(c))


def accepted_values_violations(c: str, values: Sequence[str]) -> Column:
    """Non-NULL values outside `values`, compared exactly (case and white
    space count)."""
    return F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values))


def range_violations(c: str, lo: float, hi: float) -> Column:
    """Non-NULL values below `lo` or above `hi` (both bounds pass)."""
    return F.count_if((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)))


def relationship_violations(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One-row count of child rows whose key matches no parent row; a NULL
    key never matches, so it counts."""
    parents = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return child.join(parents, key, "left_anti").agg(F.count(F.lit(1)).alias("failing"))


def table_checks(table: DataFrame, checks: Sequence[tuple[str, Column]], name_column: str = "target") -> DataFrame:
    """Run named violation counts over `table` in one aggregation and return
    one row per check: (`name_column`, failing)."""
    counts = table.agg(*[expr.cast("bigint").alias(f"_c{i}") for i, (_, expr) in enumerate(checks)])
    rows = F.array(
        *[F.struct(F.lit(name).alias(name_column), F.col(f"_c{i}").alias("failing")) for i, (name, _) in enumerate(checks)]
    )
    return counts.select(F.inline(rows))


def check_not_null(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """NULL counts in the key columns of the dimension and the fact."""
    d = table_checks(dim, [("dim_company.company_id", not_null_violations("company_id"))])
    f = table_checks(
        fact,
        [
            ("fct_profitability.profitability_id", not_null_violations("profitability_id")),
            ("fct_profitability.company_id", not_null_violations("company_id")),
            ("fct_profitability.quarter_start", not_null_violations("quarter_start")),
        ],
    )
    return d.unionByName(f)


def check_unique(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Key repeats (NULL keys included) in the dimension and the fact."""
    d = table_checks(dim, [("dim_company.company_id", unique_violations("company_id"))])
    f = table_checks(fact, [("fct_profitability.profitability_id", unique_violations("profitability_id"))])
    return d.unionByName(f)


def check_accepted_values(dim: DataFrame, values: Sequence[str] = ACCEPTED_STRATEGIES) -> DataFrame:
    """Strategy labels outside the accepted list; NULL passes."""
    return table_checks(dim, [("dim_company.strategy", accepted_values_violations("strategy", values))])


def check_relationships(fact: DataFrame, panel: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows and panel rows whose company has no dimension row."""
    f = relationship_violations(fact, dim, "company_id").select(
        F.lit("fct_profitability.company_id").alias("target"), F.col("failing")
    )
    p = relationship_violations(panel, dim, "company_id").select(
        F.lit("int_quarterly_metrics.company_id").alias("target"), F.col("failing")
    )
    return f.unionByName(p)


def check_accepted_range(fact: DataFrame, lo: float = -1.0, hi: float = 1.0) -> DataFrame:
    """Gross and operating margins outside the inclusive range [lo, hi]."""
    return table_checks(
        fact,
        [
            ("fct_profitability.gross_margin", range_violations("gross_margin", lo, hi)),
            ("fct_profitability.operating_margin", range_violations("operating_margin", lo, hi)),
        ],
    )


def quality_report(dim: DataFrame, fact: DataFrame, strategies: Sequence[str] = ACCEPTED_STRATEGIES) -> DataFrame:
    """The ten checks on the published dimension (D) and fact (F): one row
    per check with its violation count and PASS or FAIL.  D and F are each
    aggregated once; the relationship check is one anti-join."""
    d = table_checks(
        dim,
        [
            ("dim_company.company_id not_null", not_null_violations("company_id")),
            ("dim_company.company_id unique", unique_violations("company_id")),
            ("dim_company.strategy accepted_values", accepted_values_violations("strategy", strategies)),
        ],
        "check_name",
    )
    f = table_checks(
        fact,
        [
            ("fct_profitability.profitability_id not_null", not_null_violations("profitability_id")),
            ("fct_profitability.profitability_id unique", unique_violations("profitability_id")),
            ("fct_profitability.company_id not_null", not_null_violations("company_id")),
            ("fct_profitability.quarter_start not_null", not_null_violations("quarter_start")),
            ("fct_profitability.gross_margin accepted_range", range_violations("gross_margin", -1.0, 1.0)),
            ("fct_profitability.operating_margin accepted_range", range_violations("operating_margin", -1.0, 1.0)),
        ],
        "check_name",
    )
    rel = relationship_violations(fact, dim, "company_id").select(
        F.lit("fct_profitability.company_id relationships").alias("check_name"), F.col("failing")
    )
    return (
        d.unionByName(f)
        .unionByName(rel)
        .withColumn("status", F.when(F.col("failing") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))
    )


def enforce_quality(report_rows: Sequence) -> None:
    """The quality gate: raise `QualityCheckFailed` when any reported check
    failed.  Takes the collected report (ten small rows)."""
    failed = [(r["check_name"], int(r["failing"])) for r in report_rows if r["status"] != "PASS"]
    if failed:
        raise QualityCheckFailed(failed)


def format_report(report_rows: Sequence) -> str:
    """The report as aligned text lines."""
    width = max((len(r["check_name"]) for r in report_rows), default=0)
    return "\n".join(f"{r['status']:4}  {r['check_name']:<{width}}  {r['failing']}" for r in report_rows)
