"""Companies compared with the peer closest in size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.defaults import MARGIN_COLUMNS


def match_peers_by_size(measures: DataFrame, dimension: DataFrame, margin: str = "operating_margin") -> DataFrame:
    """For every cost leader and quarter, the differentiator with the nearest
    revenue (of equally near ones the smallest id) and the margin between them.

    The nearest revenue is next to the company's own once a quarter's companies
    are sorted by revenue, so two passes over the sorted rows, upwards and
    downwards, find it without building pairs.  A quarter has one row per
    company, however many facts were filed."""
    if margin not in MARGIN_COLUMNS:
        raise ValueError(f"unknown margin {margin!r}")
    companies = dimension.where(F.col("strategy").isin("cost leadership", "differentiation"))
    rows = (
        measures.where(F.col("quarter_start").isNotNull() & F.col(margin).isNotNull())
        .select("company_id", "quarter_start", "revenue", F.col(margin).alias("margin"))
        .join(companies.select("company_id", (F.col("strategy") == F.lit("differentiation")).alias("is_peer")), "company_id")
    )
    peer = F.when(F.col("is_peer"), F.struct("revenue", "company_id", "margin"))

    def last_peer(revenue_order: Column) -> Column:
        # Peers precede a company of equal revenue, the smallest id last.
        order = [revenue_order, F.col("is_peer").desc(), F.col("company_id").desc()]
        so_far = Window.partitionBy("quarter_start").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last(peer, ignorenulls=True).over(so_far)

    def at_distance(found: str) -> Column:
        distance = F.abs(F.col("revenue") - F.col(found)["revenue"])
        return F.when(F.col(found).isNotNull(), F.struct(distance.alias("distance"), F.col(found)["company_id"].alias("peer_id"), F.col(found).alias("peer")))

    return (
        rows.withColumn("_smaller", last_peer(F.col("revenue").asc()))
        .withColumn("_larger", last_peer(F.col("revenue").desc()))
        .where(~F.col("is_peer"))
        .withColumn("_nearest", F.least(at_distance("_smaller"), at_distance("_larger")))
        .where(F.col("_nearest").isNotNull())
        .select(
            "company_id", "quarter_start", "_nearest.peer_id", "revenue",
            F.col("_nearest.peer.revenue").alias("peer_revenue"),
            (F.col("margin") - F.col("_nearest.peer.margin")).alias("margin_gap"),
        )
    )
