"""Cluster profiling and labelling. After the first aggregation there is one row per cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import exact_mean
from tillsight.operators.rfm import FEATURES
from tillsight.operators.scoring import lookup_text

# Segment names in descending order of mean spend.
SEGMENT_NAMES = HIGH_VALUE, REGULAR, OCCASIONAL, AT_RISK = (
    "High-Value",
    "Regular",
    "Occasional",
    "At-Risk",
)

# Quantiles of the cluster means used as thresholds in the labelling rules.
RULE_QUANTILES = {
    "monetary_q75": ("avg_monetary", 0.75),
    "frequency_q50": ("avg_frequency", 0.5),
    "frequency_q25": ("avg_frequency", 0.25),
    "recency_q50": ("avg_recency", 0.5),
}


def cluster_means(
    clustered: DataFrame, keys: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute each cluster's size, unscaled feature means and any `extra` aggregates."""
    return clustered.groupBy(*keys, "cluster_id").agg(
        F.count("*").alias("n_customers"),
        *(exact_mean(feature).alias(f"avg_{feature}") for feature in FEATURES),
        *extra,
    )


def with_spend_ranks(
    means: DataFrame, keys: Sequence[str] = (), labels: Sequence[str] = SEGMENT_NAMES
) -> DataFrame:
    """Rank clusters by mean spend and label them by rank.

    Tied clusters get their average rank in `monetary_rank`. `spend_order` breaks ties by cluster
    ID and determines `rank_label`, which is null for positions beyond the end of `labels`.
    """
    window = Window.partitionBy(*keys)
    by_spend = window.orderBy(F.desc("avg_monetary"))
    spend_order = F.row_number().over(
        window.orderBy(F.desc("avg_monetary"), "cluster_id")
    )
    ranked = means.withColumns(
        {
            "monetary_rank": (F.rank().over(by_spend) + F.count("*").over(by_spend))
            / 2,
            "spend_order": spend_order.cast("long"),
        }
    )
    return ranked.withColumn(
        "rank_label", lookup_text("spend_order", dict(enumerate(labels, 1)))
    )


def with_rule_labels(means: DataFrame) -> DataFrame:
    """Label clusters using quantiles of their RFM means, as a cross-check on the rank labels."""
    window = Window.partitionBy()
    with_thresholds = means.withColumns(
        {
            name: F.percentile(*quantile).over(window)
            for name, quantile in RULE_QUANTILES.items()
        }
    )
    label = (
        F.when(
            F.expr("avg_monetary > monetary_q75 AND avg_frequency > frequency_q50"),
            HIGH_VALUE,
        )
        .when(
            F.expr("avg_recency > recency_q50 AND avg_frequency < frequency_q50"),
            AT_RISK,
        )
        .when(F.expr("avg_frequency >= frequency_q25"), REGULAR)
        .otherwise(OCCASIONAL)
    )
    return with_thresholds.withColumn("rule_label", label)
