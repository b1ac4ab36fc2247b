"""Latent-factor recommendations via truncated SVD of the purchase matrix (Cremonesi et al., 2010).

The product factors are the leading eigenvectors of the catalog's item-item matrix, which Spark
aggregates over all customers in one pass. A customer's factors are the sum of their products'
factors. Training and scoring therefore take one pass each, whereas alternating least squares would
shuffle every customer in every iteration.

Too many factors overfit, reproducing only a customer's existing purchases. The factor count is
therefore tuned on a time-based validation split of the purchase history.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import days_before
from tillsight.kernels.gram import best_unowned, count_hits
from tillsight.operators.catalog import CATALOG_SIZE, Catalog
from tillsight.operators.recommending import HOLDOUT_DAYS
from tillsight.operators.rfm import history_days, holdout_cutoff
from tillsight.operators.similarity import LIST_LENGTH, matrix_entries
from tillsight.plans.scratch import materialize

FACTOR_CHOICES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64)
MIN_PRODUCTS_PER_FACTOR = 3
# Products are down-weighted by their buyer count raised to this power, so that best sellers do not
# dominate the factors.
POPULARITY_DAMPING = 0.25
POWER_ITERATIONS = 6


def latent_recommendations(
    lines: DataFrame,
    holdout_days: int = HOLDOUT_DAYS,
    catalog_size: int = CATALOG_SIZE,
    factors: int | None = None,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend each customer's top `n` unpurchased products, training on pre-holdout data.

    `bought_later` indicates whether the customer bought the product during the holdout period.
    """
    cutoff = holdout_cutoff(lines, holdout_days)
    history = lines.filter(F.col("invoice_ts") <= cutoff)
    catalog = Catalog.most_popular(history, catalog_size)
    if factors is None:
        tuning_cutoff = days_before(
            cutoff, min(holdout_days, history_days(lines, cutoff) // 3)
        )
        factors = _select_factor_count(
            _split_baskets(catalog.select(history), tuning_cutoff), catalog.size, n
        )

    baskets = _split_baskets(catalog.select(lines), cutoff)
    encoder, decoder = _fit_factors(baskets, catalog.size, factors)
    top_items = baskets.mapInArrow(
        partial(best_unowned, encoder=encoder, decoder=decoder, n=n),
        "customer_id string, later_items array<int>, rank long, item int, score double",
    )
    bought_later = F.array_contains("later_items", F.col("item")).alias("bought_later")
    description = F.col("item").alias("description")
    recommendations = top_items.select(
        "customer_id", "rank", description, "score", bought_later
    )
    return catalog.describe(recommendations, "description")


def _split_baskets(purchases: DataFrame, cutoff: Column) -> DataFrame:
    """Split each customer's purchases at the cutoff into `items` and `later_items`.

    Customers with no purchases on or before the cutoff are dropped.
    """
    is_past = F.col("invoice_ts") <= cutoff
    baskets = purchases.groupBy("customer_id").agg(
        F.collect_set(F.when(is_past, F.col("item"))).alias("items"),
        F.collect_set(F.when(~is_past, F.col("item"))).alias("later_items"),
    )
    return materialize(baskets.filter(F.size("items") > 0))


def _select_factor_count(baskets: DataFrame, size: int, n: int) -> int:
    """Return the factor count with the highest hit rate, breaking ties toward `sqrt(size)`."""
    candidates = [
        f for f in FACTOR_CHOICES if f == 1 or f * MIN_PRODUCTS_PER_FACTOR <= size
    ]
    encoder, decoder = _fit_factors(baskets, size, max(candidates))
    count_fn = partial(
        count_hits, encoder=encoder, decoder=decoder, choices=candidates, n=n
    )
    partial_hits = baskets.mapInArrow(count_fn, "factors long, hits long")
    hits = dict(partial_hits.groupBy("factors").sum("hits").collect())
    return max(
        candidates,
        key=lambda factors: (hits.get(factors, 0), -abs(factors - size**0.5)),
    )


def _fit_factors(
    baskets: DataFrame, size: int, factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the basket encoder and decoder matrices. Only catalog-sized data is collected."""
    # Normalize each customer's weight so that accounts with many products do not skew the factors.
    weights = F.array_repeat(1 / F.sqrt(F.size("items")), F.size("items"))
    weighted = baskets.withColumn("weights", weights)
    entries = matrix_entries(
        weighted, size, lambda b: (b.shared > 0) & (b.item <= b.neighbor)
    )
    downcast_entries = entries.selectExpr(
        "smallint(item)", "smallint(neighbor)", "float(shared)"
    )
    rows, columns, values = map(np.asarray, downcast_entries.toArrow().columns)
    popularity = (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .count()
        .collect()
    )
    damping = np.ones(size)
    for item, count_fn in popularity:
        damping[item] = count_fn**-POPULARITY_DAMPING

    matrix = np.zeros((size, size), np.float32)
    matrix[rows, columns] = matrix[columns, rows] = (
        values * damping[rows] * damping[columns]
    )
    basis = _leading_eigenvectors(matrix, factors)
    return (basis * damping[:, None]).astype(np.float32), (basis.T / damping).astype(
        np.float32
    )


def _leading_eigenvectors(matrix: np.ndarray, k: int) -> np.ndarray:
    """Approximate the top `k` eigenvectors.

    Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011) with a fixed seed.
    """
    basis = np.random.default_rng(0).standard_normal((len(matrix), 2 * k), matrix.dtype)
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(matrix @ basis).Q
    return basis @ np.linalg.eigh(basis.T @ matrix @ basis).eigenvectors[:, ::-1][:, :k]
