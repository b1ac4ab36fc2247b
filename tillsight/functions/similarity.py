"""Cosine similarity, from the columns `shared`, `item_size` and `neighbor_size` of a product pair.

For buyer sets, these columns hold the size of the intersection and the size of each set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cosine() -> Column:
    """Compute `similarity` as the intersection size over the geometric mean of the set sizes."""
    return F.expr("shared / sqrt(double(item_size) * neighbor_size)").alias(
        "similarity"
    )


def similarity_sort_order() -> list[Column]:
    """Return sort keys that rank a product's neighbours by descending `cosine`, then by name.

    A single division of integers gives identical doubles for equal ratios. A square root would
    introduce rounding errors that break exact ties.
    """
    return [F.expr("double(shared) * shared / neighbor_size").desc(), F.col("neighbor")]
