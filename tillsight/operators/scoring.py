"""Score customers with a trained segmentation model.

The model holds only a few dozen values, so it is inlined in the query plan as literals. Scoring is
a plain projection with no join or shuffle, and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.geometry import nearest_centre
from tillsight.operators.scaling import Z_COLUMNS, Scaler

RESPONSE_COLUMNS = ("reject_reason", *Z_COLUMNS, "cluster_id", "segment", "advice")
UNLABELLED = "Unlabelled"

# Request validation rules, keyed by reject reason. Spark sorts NaN above infinity.
REQUEST_RULES = {
    "bad_recency": "recency >= 0",
    "bad_frequency": "frequency >= 1",
    "bad_monetary": "monetary >= 0 AND monetary < double('infinity')",
}


@dataclass(frozen=True)
class SegmentModel:
    """A scaler, cluster `centres` in z-scores, their segment `labels`, and `advice` per segment."""

    scaler: Scaler
    centres: Mapping[int, Sequence[float]]
    labels: Mapping[int, str] = field(default_factory=dict)
    advice: Mapping[str, str] = field(default_factory=dict)

    def advice_by_cluster(self) -> dict[int, str]:
        """Map each cluster to its segment's advice, defaulting to an empty string."""
        return {
            cluster: self.advice.get(self.labels.get(cluster), "")
            for cluster in self.centres
        }

    def score(self, features: DataFrame) -> DataFrame:
        """Add the z-scores and the output columns of `classify`."""
        return self.classify(self.scaler.standardize(features))

    def segments(self, features: DataFrame) -> DataFrame:
        """Add only `cluster_id` and `segment`; both are null if `recency` is null."""
        return self.score(features).selectExpr(
            *features.columns, "cluster_id", "segment"
        )

    def classify(self, standardized: DataFrame) -> DataFrame:
        """Add `cluster_id`, `distance`, `segment` and `advice`; all null if a z-score is null."""
        is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in Z_COLUMNS))
        nearest = F.when(is_complete, nearest_centre(Z_COLUMNS, self.centres))
        clustered = standardized.withColumn("_nearest", nearest).selectExpr(
            *standardized.columns,
            "_nearest.cluster_id",
            "sqrt(_nearest.squared_distance) AS distance",
        )
        mappings = {"segment": self.labels, "advice": self.advice_by_cluster()}
        return clustered.withColumns(
            {name: lookup_text("cluster_id", mappings[name]) for name in mappings}
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Score requests. Invalid rows are kept with a `reject_reason` and null predictions."""
        validated = self.scaler.standardize(
            requests.withColumn("reject_reason", reject_reason())
        )
        masked_z_scores = {
            name: F.expr(f"if(reject_reason IS NULL, {name}, NULL)")
            for name in Z_COLUMNS
        }
        return self.classify(validated.withColumns(masked_z_scores))


def lookup_text(column: str, mapping: Mapping[int, str]) -> Column:
    """Map an integer column to strings, returning null for unknown keys."""
    map_expr = F.create_map(*(F.lit(x) for entry in mapping.items() for x in entry))
    return F.try_element_at(map_expr.cast("map<bigint,string>"), column)


def reject_reason() -> Column:
    """Return the name of the first failed rule in `REQUEST_RULES`, or null if all pass."""
    cases = (
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in REQUEST_RULES.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")
