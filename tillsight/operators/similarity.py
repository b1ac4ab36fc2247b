"""Item-based collaborative filtering over the catalog (Sarwar et al., WWW 2001).

Two products are similar if the same customers buy them, at any time. To avoid shuffling product
pairs per customer, each task accumulates its baskets into a partial Gram matrix, and the matrices
are summed by row band. Even a customer who buys the whole catalog costs only one matrix update.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillsight.functions.similarity import cosine, similarity_sort_order
from tillsight.kernels import gram
from tillsight.operators.catalog import CATALOG_SIZE, Catalog, purchase_matrix
from tillsight.plans.ranking import top_ranked
from tillsight.plans.scratch import materialize
from tillsight.plans.tasks import (
    group_within_partitions,
    keyed_schema,
    tree_aggregate,
    repartition_and_group,
)

LIST_LENGTH = 5
GRID_SIZE = 20
ENTRY_COLUMNS = (
    "item long, neighbor long, shared double, item_size double, neighbor_size double"
)


@dataclass(frozen=True)
class Recommender:
    """Serving tables: the `lists` of similar products and the `catalog` they cover."""

    lists: DataFrame
    catalog: DataFrame


def matrix_entries(
    baskets: DataFrame, size: int, keep: Callable[[gram.Band], np.ndarray]
) -> DataFrame:
    """Return the dot product (`shared`) and squared norms of each `item` and `neighbor` pair.

    Each basket has distinct `items` and optional `weights`. Without weights, `shared` counts
    common buyers and the sizes count each product's buyers. If a basket has a `settled` count,
    pairs within its last `settled` items are excluded.

    `keep` filters the matrix cells before they are converted to rows.
    """
    bands = _group_by_band(compute_partial_bands(baskets, size))
    return bands.applyInArrow(
        lambda partials: gram.filter_entries(partials, keep), ENTRY_COLUMNS
    )


def nearest_neighbors(
    baskets: DataFrame,
    size: int,
    n: int = LIST_LENGTH,
    metrics: Sequence[str] = ("cosine",),
    keys: Sequence[str] = (),
    with_zeros: bool = True,
) -> DataFrame:
    """Return the `matrix_entries` of each item's top `n` neighbors, per `metric` and basket group.

    The item itself has `rank` 0, and ties are broken by name. With `with_zeros`, short lists are
    padded with products that share no buyers with the item.
    """
    return _top_neighbors(
        compute_partial_bands(baskets, size, keys), n, metrics, keys, with_zeros
    )


def compute_partial_bands(
    baskets: DataFrame, size: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each partition's partial Gram matrix, split into row bands."""
    input_cols = [
        c for c in (*keys, "items", "weights", "settled") if c in baskets.columns
    ]
    grouped_df = group_within_partitions(baskets.select(input_cols), keys)
    accumulate = partial(
        gram.accumulate, keys=keys, size=size, weighted="weights" in input_cols
    )
    return grouped_df.mapInArrow(
        accumulate, keyed_schema(baskets, keys, gram.BAND_COLUMNS)
    )


def sum_partial_bands(partials: DataFrame) -> DataFrame:
    """Sum `compute_partial_bands` output into the full matrix for storage, keeping the schema."""
    return _group_by_band(partials).applyInArrow(
        lambda band: gram.merge_band(band, []), partials.schema
    )


def _top_neighbors(
    partials: DataFrame,
    n: int,
    metrics: Sequence[str] = ("cosine",),
    keys: Sequence[str] = (),
    with_zeros: bool = True,
) -> DataFrame:
    schema = keyed_schema(partials, keys, f"metric string, rank long, {ENTRY_COLUMNS}")
    return _group_by_band(partials, keys).applyInArrow(
        lambda band: gram.top_n_entries(band, keys, metrics, n, with_zeros), schema
    )


def _group_by_band(partials: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    band_keys = [*keys, "first_row"]
    return repartition_and_group(
        tree_aggregate(partials, band_keys, lambda table: gram.merge_band(table, keys)),
        band_keys,
    )


def _to_neighbor_lists(entries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return entries.filter("rank > 0").select(
        *keys, "item", "rank", "neighbor", cosine()
    )


def cosine_lists_by_item_id(
    baskets: DataFrame, catalog: Catalog, n: int = LIST_LENGTH, with_zeros: bool = True
) -> DataFrame:
    """Return cosine neighbor lists keyed by item ID, with at most `n * catalog.size` rows."""
    return _to_neighbor_lists(
        nearest_neighbors(baskets, catalog.size, n, with_zeros=with_zeros)
    )


def build_recommender(
    lines: DataFrame, catalog_size: int = CATALOG_SIZE, n: int = LIST_LENGTH
) -> Recommender:
    """Build the catalog and its cosine neighbor lists in two scans of `lines`."""
    catalog = Catalog.most_popular(lines, catalog_size)
    return build_recommender_from_bands(
        compute_partial_bands(catalog.baskets(lines), catalog.size), catalog, n
    )


def build_recommender_from_bands(
    partials: DataFrame, catalog: Catalog, n: int = LIST_LENGTH
) -> Recommender:
    """Build a catalog's cosine recommender from the output of `compute_partial_bands`."""
    entries = materialize(_top_neighbors(partials, n)).coalesce(1)
    buyer_counts = entries.filter("rank = 0").selectExpr(
        "item", "bigint(shared) AS n_buyers"
    )
    neighbors = catalog.describe(_to_neighbor_lists(entries), "item", "neighbor")
    return Recommender(neighbors, catalog.with_buyers(buyer_counts))


def item_similarity(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return co-buyer count and cosine for each ordered pair sharing a buyer, with self-pairs."""
    entries = matrix_entries(
        catalog.baskets(lines), catalog.size, lambda band: band.shared > 0
    )
    co_buyers = F.col("shared").cast("long").alias("co_buyers")
    pairs = entries.select("item", "neighbor", co_buyers, cosine())
    return catalog.describe(pairs, "item", "neighbor")


def similarity_grid(lines: DataFrame, size: int = GRID_SIZE) -> DataFrame:
    """Return the dense similarity matrix of the most popular products for a heatmap."""
    catalog = Catalog.most_popular(lines, size)
    grid = matrix_entries(
        catalog.baskets(lines), catalog.size, lambda band: band.shared >= 0
    )
    for side in ("item", "neighbor"):
        axis_labels = catalog.numbered().select(
            "item", "description", "popularity_rank"
        )
        axis_labels = F.broadcast(axis_labels.toDF(side, "description", f"{side}_rank"))
        grid = (
            grid.join(axis_labels, side)
            .drop(side)
            .withColumnRenamed("description", side)
        )
    return grid.select("item", "neighbor", "item_rank", "neighbor_rank", cosine())


def similar_items(
    lines: DataFrame, catalog: Catalog, product: str | None = None, n: int = LIST_LENGTH
) -> DataFrame:
    """Return one product's top `n` neighbors, computing only its row of the matrix.

    `product` defaults to the first name in the catalog. Products outside the catalog yield no rows.
    """
    is_target = (
        F.col("item") == 0 if product is None else F.col("description") == product
    )
    target_row = catalog.numbered().filter(is_target).first()
    item_id = F.lit(target_row and target_row.item).cast("int")
    buyer_counts = (
        catalog.baskets(lines)
        .select(F.array_contains("items", item_id).alias("has_item"), "items")
        .select("has_item", F.explode("items").alias("neighbor"))
        .groupBy("neighbor")
        .agg(
            F.count_if("has_item").alias("shared"), F.count("*").alias("neighbor_size")
        )
    )
    buyer_counts = materialize(buyer_counts)
    candidates = buyer_counts.filter(F.col("neighbor") != item_id).withColumns(
        {"item": item_id, "item_size": buyer_counts.agg(F.max("shared")).scalar()}
    )
    neighbors = top_ranked(candidates, similarity_sort_order(), n)
    return catalog.describe(_to_neighbor_lists(neighbors), "item", "neighbor")


def jaccard_lists(
    lines: DataFrame, catalog: Catalog, n: int = LIST_LENGTH
) -> DataFrame:
    """Rank neighbors by Jaccard similarity of their buyer sets, including each `cosine_rank`."""
    metrics = {"jaccard": "rank", "cosine": "cosine_rank"}
    entries = nearest_neighbors(catalog.baskets(lines), catalog.size, n, list(metrics))
    jaccard = F.expr("shared / (item_size + neighbor_size - shared)").alias(
        "similarity"
    )
    pairs = entries.groupBy("item", "neighbor", jaccard).agg(
        *(
            F.max(F.when(F.col("metric") == m, F.col("rank"))).alias(c)
            for m, c in metrics.items()
        )
    )
    neighbors = pairs.filter("rank > 0").select(
        "item", "rank", "neighbor", "similarity", "cosine_rank"
    )
    return catalog.describe(neighbors, "item", "neighbor")


def quantity_weighted_lists(
    lines: DataFrame, catalog: Catalog, n: int = LIST_LENGTH
) -> DataFrame:
    """Rank neighbors by cosine of mean quantities per customer instead of binary purchase flags."""
    purchases = F.collect_list(F.struct("item", "avg_quantity"))
    baskets = (
        purchase_matrix(lines, catalog)
        .groupBy("customer_id")
        .agg(
            purchases["item"].alias("items"), purchases["avg_quantity"].alias("weights")
        )
    )
    entries = nearest_neighbors(
        baskets, catalog.size, n, ["weighted_cosine"], with_zeros=False
    )
    return catalog.describe(_to_neighbor_lists(entries), "item", "neighbor")


def segment_lists(
    lines: DataFrame, catalog: Catalog, members: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return cosine neighbor lists per segment. `members` maps `customer_id` to `segment`."""
    baskets = catalog.baskets(lines).join(members, "customer_id")
    entries = nearest_neighbors(
        baskets, catalog.size, n, keys=["segment"], with_zeros=False
    )
    return catalog.describe(
        _to_neighbor_lists(entries, ["segment"]), "item", "neighbor"
    )
