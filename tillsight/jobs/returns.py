"""Match cancellations to purchases and publish the returns analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.operators.cleaning import clean_lines
from tillsight.operators.returns import kept_features, match_cancellations, return_rates
from tillsight.sources.published import PublishedTables


def analyze_returns(raw: DataFrame, output: str) -> PublishedTables:
    """Publish `matched_cancellations`, per-product `return_rates` and `kept_features`."""
    tables = PublishedTables(raw.sparkSession, output)
    tables.write("matched_cancellations", match_cancellations(raw))
    inputs = clean_lines(raw), tables.read("matched_cancellations")
    derived = {
        "return_rates": return_rates(*inputs),
        "kept_features": kept_features(*inputs),
    }
    tables.write_all(derived)
    return tables.commit()
