"""Reports over the published profitability fact.

Each report is a lazy function of the fact with explicit parameters; callers
collect only what they show.  Per-company work runs on at most one row per
company and quarter, so no company's share of the raw filings matters here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.defaults import MARGIN_COLUMNS, MACRO_MEASURES
from finpanel.functions.dates import quarter_label
from finpanel.functions.finance import format_billions, format_percent, format_signed_percent


def _check_choice(value: str, allowed: Sequence[str], what: str) -> str:
    if value not in allowed:
        raise ValueError(f"{what} must be one of {', '.join(allowed)}; got {value!r}")
    return value


def filter_year_range(fact: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Fact rows with `lo <= year <= hi`; a missing bound defaults to the
    fact's own extreme year, so it never excludes a dated row.  Rows without a
    year are never kept and stored values are not recomputed."""
    keep = F.col("year").isNotNull()
    if lo is not None:
        keep = keep & (F.col("year") >= F.lit(lo))
    if hi is not None:
        keep = keep & (F.col("year") <= F.lit(hi))
    return fact.where(keep)


def filter_companies(fact: DataFrame, companies: Sequence[str] | None = None) -> DataFrame:
    """Rows of the listed companies, or every row when no list is given."""
    if companies is None:
        return fact
    return fact.where(F.col("company_id").isin(*companies))


def distinct_years(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL years of the fact, ascending."""
    return fact.select("year").where(F.col("year").isNotNull()).distinct().orderBy("year")


def ordered_fact(fact: DataFrame) -> DataFrame:
    """The fact by company, then quarter, NULL last."""
    return fact.orderBy(F.col("company_id").asc_nulls_last(), F.col("quarter_start").asc_nulls_last())


def preview_rows(fact: DataFrame, n: int = 20) -> DataFrame:
    """The first `n` rows of the ordered fact (a top-n sort, no full sort)."""
    return ordered_fact(fact).limit(n).select(
        "profitability_id", "company_id", "quarter_start", "revenue",
        "gross_margin", "operating_margin", "net_margin",
    )


def latest_quarter(fact: DataFrame) -> DataFrame:
    """Each company's row with the greatest quarter (a NULL quarter only when
    the company has no dated row).  Planned as a per-company window top-1;
    rows of one quarter that differ in company attributes are ordered by them,
    so the pick is stable."""
    w = Window.partitionBy("company_id").orderBy(
        F.col("quarter_start").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("company_name", "ticker", "strategy")],
    )
    return fact.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def has_prior_year(latest: DataFrame, fact: DataFrame) -> DataFrame:
    """Flag each latest row whose company has a row of the same quarter one
    year earlier in `fact`.  The prior-year keys are deduplicated first, so
    the flag join cannot multiply rows."""
    prior = (
        fact.select("company_id", (F.col("year") + 1).alias("year"), "quarter")
        .where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
        .distinct()
        .withColumn("_prior", F.lit(True))
    )
    return latest.join(prior, ["company_id", "year", "quarter"], "left").withColumn(
        "has_prior", F.coalesce(F.col("_prior"), F.lit(False))
    ).drop("_prior")


def kpi_snapshot(fact: DataFrame, companies: Sequence[str] | None = None) -> DataFrame:
    """Per company, from its latest row: name, strategy, revenue in billions,
    two margins and the stored YoY, shown only when the prior year is present
    in `fact` (so a single-year range hides it)."""
    scoped = filter_companies(fact, companies)
    flagged = has_prior_year(latest_quarter(scoped), scoped)
    return flagged.select(
        "company_id", "company_name", "strategy", "quarter_start",
        (F.col("revenue") / F.lit(1e9)).alias("revenue_b"),
        "gross_margin", "operating_margin",
        F.when(F.col("has_prior"), F.col("revenue_yoy")).alias("revenue_yoy"),
    )


def format_kpis(snapshot: DataFrame) -> DataFrame:
    """Display text of a KPI snapshot: `$1,234.6B`, `24.5%`, `+3.2%`."""
    return snapshot.select(
        "company_id",
        format_billions(F.col("revenue_b")).alias("revenue_text"),
        format_percent(F.col("gross_margin")).alias("gross_margin_text"),
        format_percent(F.col("operating_margin")).alias("operating_margin_text"),
        format_signed_percent(F.col("revenue_yoy")).alias("yoy_text"),
    )


def margin_series(fact: DataFrame, margin: str = "operating_margin", companies: Sequence[str] | None = None) -> DataFrame:
    """One chosen margin per fact row of the listed companies, NULL kept."""
    _check_choice(margin, MARGIN_COLUMNS, "margin")
    return filter_companies(fact, companies).select(
        "company_id", "company_name", "quarter_start", F.col(margin).alias("margin_value")
    )


def revenue_billions(fact: DataFrame) -> DataFrame:
    """Revenue in billions per fact row."""
    return fact.select(
        "company_id", "company_name", "quarter_start", (F.col("revenue") / F.lit(1e9)).alias("revenue_b")
    )


def quarter_labels(fact: DataFrame) -> DataFrame:
    """`2021 Q2`-style label per fact row."""
    return fact.select("profitability_id", "quarter_start", quarter_label("quarter_start").alias("quarter_label"))


def macro_by_quarter(fact: DataFrame, macro: str = "cpi") -> DataFrame:
    """One value of a macro column per distinct quarter of the fact (NULL
    quarter included); the value depends only on the quarter."""
    _check_choice(macro, MACRO_MEASURES, "macro")
    return fact.groupBy("quarter_start").agg(F.max(macro).alias("value"))


def company_margins(fact: DataFrame, margin: str) -> DataFrame:
    """One non-NULL margin per company and quarter (a company's rows in one
    quarter agree, so any of them will do)."""
    _check_choice(margin, MARGIN_COLUMNS, "margin")
    return (
        fact.where(F.col(margin).isNotNull())
        .groupBy("company_id", "quarter_start")
        .agg(F.max(margin).alias("margin"))
    )


def macro_overlay(
    fact: DataFrame,
    series_catalog: DataFrame,
    margin: str = "operating_margin",
    macro: str = "cpi",
    companies: Sequence[str] | None = None,
) -> DataFrame:
    """Long-form chart data: each listed company's margin series plus one
    macro series labelled from the catalog, on the same quarters."""
    _check_choice(margin, MARGIN_COLUMNS, "margin")
    name = margin.replace("_", " ")
    margins = filter_companies(fact, companies).select(
        F.concat(F.col("company_id"), F.lit(" " + name)).alias("series"),
        "quarter_start",
        F.col(margin).alias("value"),
    )
    labels = series_catalog.where(F.col("measure") == F.lit(macro)).groupBy("measure").agg(
        F.max("label").alias("series")
    )
    macro_line = (
        macro_by_quarter(fact, macro)
        .withColumn("measure", F.lit(macro))
        .join(labels, "measure", "left")
        .select("series", "quarter_start", "value")
    )
    return margins.unionByName(macro_line)


def pair_margins(fact: DataFrame, pairs: DataFrame, margin: str = "operating_margin") -> DataFrame:
    """For every peer pair and common quarter, first company's margin minus
    the second's.  The pair table joins the per-company margins twice; no
    company is compared with every other."""
    m = company_margins(fact, margin)
    a = m.select(F.col("company_id").alias("company_a"), "quarter_start", F.col("margin").alias("margin_a"))
    b = m.select(F.col("company_id").alias("company_b"), "quarter_start", F.col("margin").alias("margin_b"))
    p = pairs.select("pair_id", "company_a", "company_b").where(
        F.col("company_a").isNotNull() & F.col("company_b").isNotNull()
    )
    return (
        p.join(a, "company_a")
        .join(b, ["company_b", "quarter_start"])
        .select("pair_id", "quarter_start", (F.col("margin_a") - F.col("margin_b")).alias("margin_gap"))
    )


def widest_margin_gap(gaps: DataFrame) -> DataFrame:
    """Per pair, the quarter with the largest absolute gap (sign kept); the
    earliest quarter wins a tie."""
    w = Window.partitionBy("pair_id").orderBy(F.abs("margin_gap").desc(), F.col("quarter_start").asc())
    return (
        gaps.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select("pair_id", "quarter_start", "margin_gap", quarter_label("quarter_start").alias("quarter_label"))
    )


def pivot_companies(fact: DataFrame, companies: Sequence[str], margin: str = "operating_margin") -> DataFrame:
    """One chosen margin per quarter, one column per listed company (a short
    list; for many companies use `pair_margins`).  Quarters where none of
    them has a margin do not appear."""
    ids = list(dict.fromkeys(companies))
    return (
        company_margins(filter_companies(fact, ids), margin)
        .groupBy("quarter_start")
        .pivot("company_id", ids)
        .agg(F.max("margin"))
        .orderBy("quarter_start")
    )


def margin_stability(fact: DataFrame, margin: str = "operating_margin") -> DataFrame:
    """Per company: quarters with a margin, their mean and sample standard
    deviation (NULL for a single quarter).  Each quarter counts once."""
    return (
        company_margins(fact, margin)
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("n_quarters"),
            F.avg("margin").alias("mean_margin"),
            F.stddev_samp("margin").alias("stddev_margin"),
        )
    )


def peer_margin_quantiles(fact: DataFrame, margin: str = "operating_margin", accuracy: int = 10_000) -> DataFrame:
    """Per quarter: companies reporting a margin and the approximate
    quartiles of their margins.  The quantile sketch merges partial results,
    so a quarter with millions of companies never gathers them in one task;
    `accuracy` 10,000 keeps rank error within 1/10,000 of the count."""
    return (
        company_margins(fact, margin)
        .groupBy("quarter_start")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.percentile_approx("margin", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(
            "quarter_start", "n_companies",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        )
    )


def peer_gap_distribution(gaps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per quarter, how margin gaps spread over all peer pairs: pairs with a
    gap, mean gap, mean absolute gap and approximate quartiles.  Shows whether
    one pair's gap is unusual for its quarter.  Aggregated with mergeable
    partial results, so a quarter shared by millions of pairs stays spread."""
    return gaps.groupBy("quarter_start").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("margin_gap").alias("mean_gap"),
        F.avg(F.abs("margin_gap")).alias("mean_abs_gap"),
        F.percentile_approx("margin_gap", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select(
        "quarter_start", "n_pairs", "mean_gap", "mean_abs_gap",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def macro_lag_correlation(
    fact: DataFrame, macro: DataFrame, margin: str = "operating_margin", max_lag: int = 4, measures=MACRO_MEASURES
) -> DataFrame:
    """Per company, macro series and lag of 0..`max_lag` quarters: Pearson
    correlation of the company's quarterly margin with the macro value that
    many quarters earlier, and the number of quarters paired.

    The macro table has one row per calendar quarter, so it is broadcast;
    each lag shifts its quarter key, and the pairing is an equi-join on
    (quarter) per lag, never a product of all quarters."""
    m = company_margins(fact, margin)
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    shifted = macro.where(F.col("quarter_start").isNotNull()).select(
        lags, "quarter_start", *measures
    ).withColumn("quarter_start", F.add_months("quarter_start", F.col("lag") * 3))
    long_macro = shifted.select(
        "quarter_start", "lag",
        F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("macro_value")) for c in measures])),
    ).where(F.col("macro_value").isNotNull())
    paired = m.join(F.broadcast(long_macro), "quarter_start")
    # `corr` divides by zero where a margin or a series is constant; the result there is NULL.
    spread = F.stddev_pop("margin") * F.stddev_pop("macro_value")
    correlation = F.try_divide(F.covar_pop("margin", "macro_value"), spread)
    return paired.groupBy("company_id", "measure", "lag").agg(
        F.count(F.lit(1)).alias("n_quarters"),
        correlation.alias("correlation"),
    )
