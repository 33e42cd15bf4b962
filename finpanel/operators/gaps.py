"""Why revenue is missing from quarters of the panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.defaults import TAXONOMY, UNIT
from finpanel.functions.dates import parse_iso_date, quarter_start
from finpanel.operators.panel import PANEL_KEYS
from finpanel.operators.resolve import derive_q4_flows, filter_balance_facts, filter_flow_facts, resolve_facts
from finpanel.session import shared_work_dir

# What is known of a quarter, the most telling first; the first isn't a gap.
EVIDENCE = (
    "reported", "derivable", "other period length", "no value", "other currency or taxonomy", "no revenue concept",
    "nothing reported",
)


def known_as(reason: str) -> Column:
    return F.lit(EVIDENCE.index(reason))


def filing_evidence(facts: DataFrame, concept_tags: DataFrame, companies: DataFrame) -> DataFrame:
    """The most telling kind of fact that each company filed for a quarter.

    Facts are reduced to a row per filer and quarter before they meet the
    companies, so a filer with very many facts is spread over the map tasks."""
    revenue_tags = concept_tags.where(F.col("metric") == F.lit("revenue")).select("concept", F.lit(True).alias("is_revenue")).distinct()
    in_scope = (F.col("taxonomy") == F.lit(TAXONOMY)) & (F.col("unit") == F.lit(UNIT))
    kind = (
        F.when(F.col("is_revenue") & in_scope, known_as("no value"))
        .when(F.col("is_revenue"), known_as("other currency or taxonomy"))
        .otherwise(known_as("no revenue concept"))
    )
    filed = (
        facts.select("cik", "concept", "taxonomy", "unit", quarter_start(parse_iso_date(F.col("end"))).alias("quarter_start"))
        .where(F.col("quarter_start").isNotNull())
        .join(revenue_tags, "concept", "left")
        .groupBy("cik", "quarter_start")
        .agg(F.min(kind).alias("known"))
    )
    return filed.join(companies.select("company_id", "cik").distinct(), "cik").select(*PANEL_KEYS, "known")


def explain_revenue_gaps(staged: DataFrame, facts: DataFrame, concept_tags: DataFrame, companies: DataFrame) -> DataFrame:
    """Every quarter without revenue between a company's first and last quarter
    in the panel, with the first reason that applies.

    The staged facts are resolved once and stored: what the panel holds, what
    can be derived and which other periods exist all follow from that."""
    shared_work_dir(staged.sparkSession)
    resolved = resolve_facts(staged, tie_break=False).select(
        *PANEL_KEYS, "metric", "value", "period_type", "period_start", "period_end"
    ).where(F.col("quarter_start").isNotNull()).checkpoint()
    of_revenue = resolved.where(F.col("metric") == F.lit("revenue"))
    flows = filter_flow_facts(resolved)

    spans = flows.unionByName(filter_balance_facts(resolved)).groupBy("company_id").agg(
        F.min("quarter_start").alias("first"), F.max("quarter_start").alias("last")
    )
    quarters = spans.select(
        "company_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 3 MONTHS"))).alias("quarter_start")
    )
    evidence = (
        filter_flow_facts(of_revenue).select(*PANEL_KEYS, known_as("reported").alias("known"))
        .unionByName(derive_q4_flows(of_revenue).select(*PANEL_KEYS, known_as("derivable").alias("known")))
        .unionByName(of_revenue.select(*PANEL_KEYS, known_as("other period length").alias("known")))
        .unionByName(filing_evidence(facts, concept_tags, companies))
        .groupBy(*PANEL_KEYS)
        .agg(F.min("known").alias("known"))
    )
    known = F.coalesce("known", known_as("nothing reported"))
    return (
        quarters.join(evidence, list(PANEL_KEYS), "left")
        .where(known > known_as("reported"))
        .select(*PANEL_KEYS, F.element_at(F.array(*map(F.lit, EVIDENCE)), known + 1).alias("reason"))
    )
