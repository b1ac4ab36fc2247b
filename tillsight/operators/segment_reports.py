"""Reports on purchases by segment and customer migration between segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.cleaning import filter_not_null
from tillsight.operators.sales import TOP_N, monthly_spend
from tillsight.operators.scoring import UNLABELLED, SegmentModel
from tillsight.plans.joins import lookup_join
from tillsight.plans.ranking import top_per_group
from tillsight.plans.scratch import materialize
from tillsight.plans.series import fill_missing_months

NEW_CUSTOMER = "New"


def members(scored_df: DataFrame) -> DataFrame:
    """Return a materialized `customer_id` to `segment` lookup, excluding null segments."""
    return filter_not_null(
        materialize(scored_df.select("customer_id", "segment")), "segment"
    )


def sample_clusters(
    scored_df: DataFrame, per_cluster: int = 500, seed: int = 42
) -> DataFrame:
    """Sample each cluster for plotting by hashing customer IDs, independent of row order."""
    sort_order = [F.xxhash64(F.lit(seed), "customer_id"), "customer_id"]
    return top_per_group(scored_df, ["cluster_id"], sort_order, per_cluster).drop(
        "rank"
    )


def monthly_revenue(lines: DataFrame, segment_members: DataFrame) -> DataFrame:
    """Aggregate revenue and buyers by month and current segment, filling in missing months."""
    totals = materialize(
        monthly_spend(lines)
        .join(segment_members, "customer_id")
        .groupBy("month_end", "segment")
        .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("n_buyers"))
    )
    start, end = (totals.agg(agg_fn("month_end")).scalar() for agg_fn in (F.min, F.max))
    padded_totals = (
        totals.union(totals.select(start, "segment", F.lit(0), F.lit(0)))
        .groupBy("month_end", "segment")
        .agg(
            F.sum("revenue").cast("double").alias("revenue"),
            F.sum("n_buyers").alias("n_buyers"),
        )
    )
    filled = fill_missing_months(
        padded_totals, ["segment"], ["revenue", "n_buyers"], until=end
    )
    monthly_total = F.sum("revenue").over(Window.partitionBy("month_end"))
    return filled.withColumn("revenue_share", F.try_divide("revenue", monthly_total))


def top_products(
    lines: DataFrame, segment_members: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return each segment's best sellers, with `lift` = segment unit share / overall unit share."""
    sales = filter_not_null(lines, "description").select(
        "customer_id", "description", "quantity"
    )
    units = materialize(
        lookup_join(sales, segment_members, "customer_id")
        .groupBy("segment", "description")
        .agg(F.sum("quantity").alias("quantity"))
    )
    top_sellers = top_per_group(
        units, ["segment"], [F.desc("quantity"), "description"], n
    )
    segment_totals = units.groupBy("segment").agg(
        F.sum("quantity").alias("segment_units")
    )
    product_totals = units.groupBy("description").agg(
        F.sum("quantity").alias("product_units")
    )
    overall_share = F.col("product_units") / units.agg(F.sum("quantity")).scalar()
    lift = F.col("quantity") / F.col("segment_units") / overall_share
    return (
        product_totals.join(F.broadcast(top_sellers), "description")
        .join(F.broadcast(segment_totals), "segment")
        .select("segment", "rank", "description", "quantity", lift.alias("lift"))
    )


def migration(scored_snapshots: DataFrame) -> DataFrame:
    """Count customer transitions between segments across consecutive month-end snapshots."""
    to_segment = F.coalesce("segment", F.lit(UNLABELLED)).alias("to_segment")
    window = Window.partitionBy("customer_id").orderBy("month_end")
    transitions = (
        scored_snapshots.select("month_end", "customer_id", to_segment)
        .withColumn(
            "from_segment", F.lag("to_segment", default=NEW_CUSTOMER).over(window)
        )
        .groupBy("month_end", "from_segment", "to_segment")
        .agg(F.count("*").alias("n_customers"))
    )
    source_total = F.sum("n_customers").over(
        Window.partitionBy("month_end", "from_segment")
    )
    return transitions.withColumn("share", F.col("n_customers") / source_total)


def agreement(
    customers: DataFrame, deployed: SegmentModel, candidate: SegmentModel
) -> DataFrame:
    """Cross-tabulate the segment assignments of the deployed and candidate models."""
    scored_df = customers
    for col_name, model in {
        "deployed_segment": deployed,
        "candidate_segment": candidate,
    }.items():
        segment = F.coalesce("segment", F.lit(UNLABELLED)).alias(col_name)
        scored_df = model.segments(scored_df).select(*scored_df.columns, segment)
    transitions = scored_df.groupBy("deployed_segment", "candidate_segment").agg(
        F.count("*").alias("n_customers"),
        F.sum("monetary").cast("double").alias("monetary"),
    )
    segment_total = F.sum("n_customers").over(Window.partitionBy("deployed_segment"))
    return transitions.withColumn("share", F.col("n_customers") / segment_total)


def validity_periods(scored_snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 cluster membership history. `valid_to` is exclusive, null if current."""
    window = Window.partitionBy("customer_id").orderBy("month_end")
    is_unchanged = F.col("cluster_id").eqNullSafe(F.lag("cluster_id").over(window))
    valid_to = F.lead("month_end").over(window)
    return (
        scored_snapshots.withColumn("stayed", is_unchanged)
        .filter("NOT stayed")
        .select(
            "customer_id",
            F.col("month_end").alias("valid_from"),
            valid_to.alias("valid_to"),
            "cluster_id",
            "segment",
            valid_to.isNull().alias("is_current"),
        )
    )
