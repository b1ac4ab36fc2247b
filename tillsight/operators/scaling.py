"""Standardize the RFM features so that no single feature dominates distance calculations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.geometry import as_sql
from tillsight.operators.rfm import FEATURES
from tillsight.plans.joins import lookup_join
from tillsight.plans.scratch import materialize

Z_COLUMNS = tuple(f"z_{feature}" for feature in FEATURES)
SPEND_AXIS = FEATURES.index("monetary")
LOG_SOURCES = ("recency", "log_frequency", "log_monetary")


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each feature, fitted during training and reused in serving."""

    means: Mapping[str, float]
    scales: Mapping[str, float]

    @classmethod
    def from_rows(cls, rows: Sequence) -> Scaler:
        """Build a scaler from `(feature, mean, scale)` rows, or an identity scaler if empty."""
        means = dict.fromkeys(FEATURES, 0.0) | {row.feature: row.mean for row in rows}
        scales = dict.fromkeys(FEATURES, 1.0) | {row.feature: row.scale for row in rows}
        return cls(means, scales)

    @classmethod
    def fit(cls, customers: DataFrame, sources: Sequence[str] = FEATURES) -> Scaler:
        """Fit a scaler on the `sources` columns. Expects customers with non-null recency."""
        return cls.from_rows(scaler_table(customers, sources).collect())

    def rows(self) -> list[tuple[str, float, float]]:
        """Return the `(feature, mean, scale)` rows used to persist the scaler."""
        return [
            (feature, self.means[feature], self.scales[feature]) for feature in FEATURES
        ]

    def standardize(
        self, df: DataFrame, sources: Sequence[str] = FEATURES
    ) -> DataFrame:
        """Add the three z-score columns as a row-wise projection."""
        means, scales = (
            [as_sql(params[name]) for name in FEATURES]
            for params in (self.means, self.scales)
        )
        return df.selectExpr("*", *map(_z_score, sources, means, scales, Z_COLUMNS))


def _z_score(value: str, mean: str, scale: str, name: str) -> str:
    return f"(double({value}) - {mean}) / {scale} AS {name}"


def moments(column: str) -> Column:
    """Aggregate to a struct of `mean`, population `std` and `scale` (`std`, or 1 if `std` is 0).

    Constant columns are detected by min and max, so floating-point error is not read as variance.
    """
    value = f"double({column})"
    has_variance = f"min({value}) < max({value})"
    return F.expr(
        f"struct(if({has_variance}, avg({value}), min({value})) AS mean,"
        f" if({has_variance}, stddev_pop({value}), 0) AS std,"
        f" if({has_variance}, stddev_pop({value}), 1) AS scale)"
    )


def feature_statistics(
    customers: DataFrame, keys: Sequence[str] = (), sources: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per group and feature with `n_customers` and the feature's `moments`."""
    feature_sources = zip(FEATURES, sources, strict=True)
    wide = customers.groupBy(*keys).agg(
        F.count("*").alias("n_customers"),
        *(moments(source).alias(feature) for feature, source in feature_sources),
    )
    long = wide.filter("n_customers > 0").unpivot(
        [*keys, "n_customers"], None, "feature", "moments"
    )
    return long.selectExpr(*keys, "feature", "n_customers", "moments.*")


def scaler_table(customers: DataFrame, sources: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each feature's mean and scale (no rows for empty input). Expects non-null recency."""
    statistics = feature_statistics(customers, sources=sources)
    return statistics.select("feature", "mean", "scale", "n_customers")


def standardize(customers: DataFrame) -> DataFrame:
    """Fit a scaler on `customers` and add their z-scores. Expects non-null recency."""
    return Scaler.fit(customers).standardize(customers)


def standardize_log_features(customers: DataFrame) -> DataFrame:
    """Apply `log(1 + x)` to the long-tailed frequency and monetary features, then standardize."""
    log_features = customers.withColumns(
        {f"log_{c}": F.log1p(c) for c in ("frequency", "monetary")}
    )
    return Scaler.fit(log_features, LOG_SOURCES).standardize(log_features, LOG_SOURCES)


def standardize_per_group(customers: DataFrame, key: str) -> DataFrame:
    """Add z-scores using the mean and scale of each customer's `key` group."""
    means, scales = (
        [f"{stat}_{name}" for name in FEATURES] for stat in ("mean", "scale")
    )
    statistics = customers.groupBy(key).agg(
        *(moments(name)["mean"].alias(f"mean_{name}") for name in FEATURES),
        *(moments(name)["scale"].alias(f"scale_{name}") for name in FEATURES),
    )
    joined = lookup_join(customers, materialize(statistics), key)
    return joined.selectExpr(
        *customers.columns, *map(_z_score, FEATURES, means, scales, Z_COLUMNS)
    )


def feature_drift(snapshots: DataFrame, scaler: Scaler) -> DataFrame:
    """Measure monthly feature drift from `scaler` as a standardized mean shift and scale ratio."""

    def lookup_baseline(values: Mapping[str, float]) -> Column:
        by_feature = F.map_from_arrays(
            F.lit(list(values)), F.lit(list(values.values()))
        )
        return by_feature[F.col("feature")]

    statistics = feature_statistics(snapshots, ["month_end"]).drop("scale")
    return statistics.withColumns(
        {
            "mean_shift": (F.col("mean") - lookup_baseline(scaler.means))
            / lookup_baseline(scaler.scales),
            "scale_ratio": F.col("std") / lookup_baseline(scaler.scales),
        }
    )
