"""Choosing one fact among competing tags, restatements and periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.defaults import BALANCE_METRICS, FLOW_METRICS, PERIOD_BANDS

RESOLVE_KEYS = ("company_id", "quarter_start", "metric", "period_type")

LONG_COLUMNS = ("company_id", "quarter_start", "metric", "value")

# Deterministic order among facts equal on every preference key.
TIE_BREAK_COLUMNS = ("concept", "form", "fp", "fy", "company_name", "cik")


def resolve_order(tie_break: bool = True) -> list[Column]:
    """Preference among facts of one group: the preferred tag (lowest
    priority number) first, then the latest filing, the latest period end,
    the greatest value and the latest period start; NULL loses at every step.
    With `tie_break`, facts still tied are ordered by their descriptive
    columns, so a rebuild always keeps the same one."""
    keys = [
        F.col("concept_priority").asc_nulls_last(),
        F.col("filed").desc_nulls_last(),
        F.col("period_end").desc_nulls_last(),
        F.col("value").desc_nulls_last(),
        F.col("period_start").desc_nulls_last(),
    ]
    return keys + ([F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS] if tie_break else [])


def resolve_rank_key() -> Column:
    """The same preference as one orderable struct: the greatest key wins
    (Spark orders a NULL struct field below any value).  Usable in `max`."""
    return F.struct(
        (-F.col("concept_priority")).alias("neg_priority"),
        F.col("filed"),
        F.col("period_end"),
        F.col("value"),
        F.col("period_start"),
    )


def resolve_facts(staged: DataFrame, tie_break: bool = True) -> DataFrame:
    """One staged fact per company, quarter, metric and period type.

    Planned as a window top-1: Spark inserts a partial group limit before the
    shuffle, so each map task sends at most one fact per group however many
    times a filer re-reported it, and the shuffle is keyed on all four
    columns, spreading a dominant filer across many reducers.

    Callers that keep only the winning value can pass `tie_break=False`:
    facts tied on every preference key share their value, so the value is
    the same either way and the descriptive columns stay out of the shuffle.
    """
    w = Window.partitionBy(*RESOLVE_KEYS).orderBy(*resolve_order(tie_break))
    return (
        staged.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def panel_scope() -> Column:
    """Facts that can reach the panel: standalone-quarter flows and
    point-in-time balances.  Both tests use only resolution keys, so applying
    them before resolution gives the same winners on fewer rows.  The test is
    written on the period length itself (the `quarter` band, or no length),
    which keeps the pushed-down predicate small."""
    lo, hi = dict((name, (a, b)) for name, a, b in PERIOD_BANDS)["quarter"]
    days = F.col("period_days")
    return (days.between(lo, hi) & F.col("metric").isin(*FLOW_METRICS)) | (
        days.isNull() & F.col("metric").isin(*BALANCE_METRICS)
    )


def filter_flow_facts(resolved: DataFrame) -> DataFrame:
    """Resolved standalone-quarter facts of the income-statement metrics."""
    return resolved.where(
        (F.col("period_type") == F.lit("quarter")) & F.col("metric").isin(*FLOW_METRICS)
    ).select(*LONG_COLUMNS)


def filter_balance_facts(resolved: DataFrame) -> DataFrame:
    """Resolved point-in-time facts of the balance-sheet metrics."""
    return resolved.where(
        (F.col("period_type") == F.lit("instant")) & F.col("metric").isin(*BALANCE_METRICS)
    ).select(*LONG_COLUMNS)


def union_flow_balance(flow: DataFrame, balance: DataFrame) -> DataFrame:
    """Bag union of flow and balance facts by column name."""
    return flow.unionByName(balance)


def competing_fact_groups(staged: DataFrame) -> DataFrame:
    """Resolution groups that had a real choice (more than one candidate):
    candidates, distinct concepts, distinct values and the winning value.

    Facts are first reduced to one row per concept and value, so counting the
    distinct ones works on few rows.  The winner is the maximum of the
    resolution key, the same preference `resolve_facts` applies."""
    reduced = staged.groupBy(*RESOLVE_KEYS, "concept", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.max(resolve_rank_key()).alias("_best")
    )
    return (
        reduced.groupBy(*RESOLVE_KEYS)
        .agg(
            F.sum("_n").alias("n_candidates"),
            F.count_distinct("concept").alias("n_concepts"),
            F.count_distinct("value").alias("n_values"),
            F.max("_best").alias("_best"),
        )
        .where(F.col("n_candidates") > 1)
        .select(*RESOLVE_KEYS, "n_candidates", "n_concepts", "n_values", F.col("_best.value").alias("winning_value"))
    )


def restatement_report(staged: DataFrame) -> DataFrame:
    """Facts whose value changed across filings: per company, concept and
    period (NULL bounds are values), groups with several distinct values, with
    the first-filed and last-filed value (undated filings ignored)."""
    dated = F.col("filed").isNotNull()
    first = F.min(F.when(dated, F.struct(F.col("filed"), F.col("value"))))
    last = F.max(F.when(dated, F.struct(F.col("filed"), F.col("value"))))
    return (
        staged.groupBy("company_id", "concept", "period_start", "period_end")
        .agg(
            F.count(F.lit(1)).alias("n_facts"),
            F.count_distinct("value").alias("n_values"),
            first.alias("_first"),
            last.alias("_last"),
        )
        .where(F.col("n_values") > 1)
        .select(
            "company_id", "concept", "period_start", "period_end", "n_facts", "n_values",
            F.col("_first.value").alias("first_value"),
            F.col("_last.value").alias("last_value"),
            F.col("_first.filed").alias("first_filed"),
            F.col("_last.filed").alias("last_filed"),
        )
    )


def quarter_candidates(resolved: DataFrame) -> DataFrame:
    """Resolved flow facts that tell of a quarter: its standalone figures and,
    as `_derived`, annual figures with the nine-month figure of the same
    company, metric and period start where the quarter has no standalone one.
    Of several nine-month facts the latest-ending one is used.

    The resolved facts are read once: one exchange on the company, which has few
    of them left, serves the window that finds the nine-month figure of a period
    start and the one that finds a quarter's standalone figure."""
    flows = resolved.where(
        F.col("metric").isin(*FLOW_METRICS) & F.col("period_type").isin("annual", "ytd9", "quarter")
    ).repartition("company_id")
    same_start = Window.partitionBy("company_id", "metric", "period_start")
    same_quarter = Window.partitionBy("company_id", "metric", "quarter_start")
    nine_months = F.when(F.col("period_type") == F.lit("ytd9"), F.struct("period_end", "value"))
    standalone = F.col("period_type") == F.lit("quarter")
    derived = (
        (F.col("period_type") == F.lit("annual"))
        & F.col("period_start").isNotNull()
        & F.col("_nine_months").isNotNull()
        & (~F.col("_standalone") | F.col("quarter_start").isNull())
    )
    return (
        flows.withColumn("_nine_months", F.max(nine_months).over(same_start))
        .withColumn("_standalone", F.max(standalone).over(same_quarter))
        .withColumn("_derived", derived)
        .where(standalone | F.col("_derived"))
        .withColumn(
            "value", F.when(F.col("_derived"), F.col("value") - F.col("_nine_months.value")).otherwise(F.col("value"))
        )
    )


def derive_q4_flows(resolved: DataFrame) -> DataFrame:
    """Fourth-quarter flows as the annual figure minus the nine-month figure,
    where the quarter has no standalone figure; negative results are kept."""
    return quarter_candidates(resolved).where("_derived").select(*LONG_COLUMNS)


def quarterly_flows(staged: DataFrame) -> DataFrame:
    """The income-statement figure of every company, quarter and metric:
    the standalone quarter's, or else the derived fourth quarter's."""
    scoped = staged.where(F.col("metric").isin(*FLOW_METRICS) & F.col("period_type").isin("annual", "ytd9", "quarter"))
    return quarter_candidates(resolve_facts(scoped, tie_break=False)).select(*LONG_COLUMNS)


def restated_quarter_impact(staged: DataFrame, metric: str = "revenue", period_type: str = "quarter") -> DataFrame:
    """How far restatements moved a panel figure: per company and quarter,
    among the facts of the tag resolution prefers (the group's lowest
    priority), the first-filed and the latest-filed value and the change
    between them.  Only groups whose preferred-tag facts carry more than one
    distinct value are returned; undated filings are ignored for first and
    latest.  Facts are aggregated per priority first, and only the lowest
    priority's row of each group is kept, so no group gathers its filings."""
    keys = list(RESOLVE_KEYS)
    scoped = staged.where((F.col("metric") == F.lit(metric)) & (F.col("period_type") == F.lit(period_type)))
    dated = F.col("filed").isNotNull()
    by_priority = scoped.groupBy(*keys, "concept_priority").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct("value").alias("n_values"),
        F.min(F.when(dated, F.struct("filed", "value"))).alias("_first"),
        F.max(F.when(dated, F.struct("filed", "value"))).alias("_latest"),
    )
    summary = F.struct("n_facts", "n_values", "_first", "_latest")
    return (
        by_priority.groupBy(*keys)
        .agg(F.min_by(summary, "concept_priority").alias("_preferred"))
        .select(*keys, "_preferred.*")
        .where(F.col("n_values") > 1)
        .select(
            "company_id", "quarter_start", "metric", "n_facts", "n_values",
            F.col("_first.filed").alias("first_filed"), F.col("_first.value").alias("first_value"),
            F.col("_latest.filed").alias("latest_filed"), F.col("_latest.value").alias("latest_value"),
            (F.col("_latest.value") - F.col("_first.value")).alias("change"),
        )
    )
