"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches.

Each task builds its own sketches. They are merged in two stages, first within each bucket (`slot`)
and then across buckets, so that no single task has to read the sketches of the whole cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import month_end
from tillsight.operators.cleaning import filter_not_null
from tillsight.operators.rfm import FEATURES, collapse_invoices, customer_features
from tillsight.operators.sales import invoice_values
from tillsight.plans.scratch import materialize

PERCENTILES = (1, 25, 50, 75, 90, 99)
MERGE_BUCKETS = 128
# 2**14 HyperLogLog registers give a standard error below 1%.
COUNT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of at most about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384


def active_customers(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers and invoices per country by month, by year and for all time.

    Sketches are built once at monthly grain, then unioned to roll up longer periods.
    """
    metric_columns = {"n_customers": "customer_id", "n_invoices": "invoice_no"}

    def build_sketch(column: str) -> Column:
        # Hash first: the sketch ignores empty strings, which are valid invoice numbers.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), COUNT_SKETCH_BITS
        )

    monthly = (
        _with_merge_bucket(filter_not_null(lines, "country", "invoice_ts"))
        .groupBy("country", month_end("invoice_ts").alias("month_end"), "slot")
        .agg(
            F.count("*").alias("n_lines"),
            *(build_sketch(c).alias(n) for n, c in metric_columns.items()),
        )
    )
    date_str = F.col("month_end").cast("string")
    periods = F.array(
        F.substring_index(date_str, "-", 2),
        F.substring_index(date_str, "-", 1),
        F.lit("all"),
    )
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("country", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_columns
            ),
        )
    )


def value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of line totals, invoice values and the three RFM features."""
    invoices = materialize(collapse_invoices(lines))
    sources = [
        lines.select("line_total"),
        invoice_values(invoices).select("invoice_value"),
        customer_features(invoices).select(*FEATURES),
    ]
    merged = (
        reduce(DataFrame.union, map(_quantile_sketches, sources))
        .groupBy("measure")
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<long>"),
        F.kll_sketch_get_quantile_double("sketch", probabilities),
    )
    n_values = F.kll_sketch_get_n_double("sketch")
    return merged.filter(n_values > 0).select(
        "measure",
        F.explode(estimates).alias("percentile", "estimate"),
        n_values.alias("n_values"),
    )


def _quantile_sketches(measures: DataFrame) -> DataFrame:
    sketches = (
        F.kll_sketch_agg_double(F.col(name).cast("double"), QUANTILE_SKETCH_SIZE).alias(
            name
        )
        for name in measures.columns
    )
    bucket_sketches = _with_merge_bucket(measures).groupBy("slot").agg(*sketches)
    return bucket_sketches.unpivot([], measures.columns, "measure", "sketch")


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", F.spark_partition_id() % MERGE_BUCKETS)
