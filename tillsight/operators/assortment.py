"""Item similarity and market basket analysis over all products, with no catalog size limit."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.errors import TillsightError
from tillsight.functions.similarity import cosine, similarity_sort_order
from tillsight.kernels.gram import Band
from tillsight.kernels.tail import best_either_way
from tillsight.operators.catalog import MAX_CATALOG_SIZE, popularity_order
from tillsight.operators.cleaning import filter_not_null
from tillsight.operators.overlaps import (
    DEFAULT_SETTINGS,
    OverlapSettings,
    Ownership,
    as_neighbors,
    join_on_shared_hubs,
)
from tillsight.operators.similarity import (
    LIST_LENGTH,
    Recommender,
    build_recommender,
    matrix_entries,
    nearest_neighbors,
)
from tillsight.plans.joins import lookup_join, salted_join, tiled_join
from tillsight.plans.ranking import top_per_group, with_row_index
from tillsight.plans.scratch import materialize
from tillsight.plans.tasks import repartition_by_keys
from tillsight.schemas import CATALOG

PAIR = ["item", "neighbor", "item_size", "neighbor_size"]
MIRRORED = ["neighbor", "item", "neighbor_size", "item_size"]
# Floating-point tolerance, so that pairs exactly at a threshold are not dropped.
ROUNDING_SLACK = 1e-12

Sizes = Column | np.ndarray | float


def all_product_lists(
    lines: DataFrame, n: int = LIST_LENGTH, settings: OverlapSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each product's exact top-`n` cosine neighbors, padded with zero-similarity ones."""
    buyers = Ownership.of(
        filter_not_null(lines, "description"), F.col("customer_id"), settings
    )
    head_neighbors = nearest_neighbors(
        buyers.baskets(), buyers.head.size, n, with_zeros=False
    )
    overlaps = _symmetrize_pairs(buyers.tail_overlaps(partial(best_either_way, n=n)))
    tail_neighbors = top_per_group(overlaps, ["item"], similarity_sort_order(), n)
    sources = [buyers.head.describe(head_neighbors, "item", "neighbor"), tail_neighbors]
    if buyers.has_hubs:
        sources.append(_top_neighbors_via_hubs(buyers, n))

    candidates = _fallback_candidates(buyers.products, n)
    for source in sources:
        candidates = candidates.union(
            source.select(*PAIR, F.col("shared").cast("long"))
        )
    non_self_pairs = repartition_by_keys(candidates.filter("item != neighbor"), "item")
    deduplicated = non_self_pairs.groupBy(PAIR).agg(F.max("shared").alias("shared"))
    return top_per_group(deduplicated, ["item"], similarity_sort_order(), n).select(
        "item", "rank", "neighbor", F.col("shared").alias("co_buyers"), cosine()
    )


def sized_recommender(
    lines: DataFrame, catalog_size: int | None, n: int
) -> Recommender:
    """Build a top-`n` recommender for any `catalog_size`, or for all products if it is None."""
    if n < 1 or (catalog_size is not None and catalog_size < 1):
        raise TillsightError("the list length and the catalog size must be at least 1")
    if catalog_size is not None and catalog_size <= MAX_CATALOG_SIZE:
        return build_recommender(lines, catalog_size, n)
    aggregates = F.count("*").alias("n_lines"), F.count_distinct("customer_id").alias(
        "n_buyers"
    )
    counts = materialize(
        filter_not_null(lines, "description").groupBy("description").agg(*aggregates)
    )
    products = with_row_index(counts, popularity_order(), "popularity_rank")
    if catalog_size is not None:
        products = materialize(products.filter(F.col("popularity_rank") < catalog_size))
        lines = lookup_join(
            lines, products.select("description"), "description", "left_semi"
        )
    ranks = {rank: F.col(rank) + 1 for rank in ("popularity_rank", "name_rank")}
    catalog = with_row_index(products, ["description"], "name_rank").withColumns(ranks)
    return Recommender(
        all_product_lists(lines, n).drop("co_buyers"), catalog.select(*CATALOG)
    )


def bought_together(
    lines: DataFrame, min_baskets: int = 3, settings: OverlapSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` baskets, with confidence and lift.

    A basket is identified by customer id and invoice number.
    """
    # Customer ids contain only digits, so a space is an unambiguous separator in the composite key.
    basket_key = F.concat_ws(" ", "customer_id", "invoice_no")
    baskets = Ownership.of(
        filter_not_null(lines, "invoice_no", "description"), basket_key, settings
    )
    pairs = _find_overlapping_pairs(
        baskets, min_baskets, lambda item_size, neighbor_size: min_baskets
    )
    shared = F.col("shared")
    confidence = shared / F.col("item_size")
    total_baskets = baskets.holdings.agg(F.count_distinct("owner")).scalar()
    return pairs.select(
        F.col("item").alias("item_a"),
        F.col("neighbor").alias("item_b"),
        shared.cast("long").alias("n_baskets"),
        confidence.alias("confidence_ab"),
        (shared / F.col("neighbor_size")).alias("confidence_ba"),
        (confidence / (F.col("neighbor_size") / total_baskets)).alias("lift"),
    )


def similar_pairs(
    lines: DataFrame,
    threshold: float = 0.3,
    min_buyers: int = 5,
    settings: OverlapSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find all pairs with cosine >= `threshold` among products with `min_buyers` or more buyers."""
    buyers = Ownership.of(
        filter_not_null(lines, "description"), F.col("customer_id"), settings
    )

    def min_overlap(item_size: Sizes, neighbor_size: Sizes) -> Sizes:
        return (threshold - ROUNDING_SLACK) * item_size**0.5 * neighbor_size**0.5

    return _find_overlapping_pairs(buyers, min_buyers, min_overlap).select(
        F.col("item").alias("item_a"),
        F.col("neighbor").alias("item_b"),
        F.col("item_size").cast("long").alias("buyers_a"),
        F.col("neighbor_size").cast("long").alias("buyers_b"),
        cosine(),
    )


def _find_overlapping_pairs(
    owners: Ownership, min_owners: int, min_overlap: Callable[[Sizes, Sizes], Sizes]
) -> DataFrame:
    """Find pairs whose shared owner count meets `min_overlap`, ordered so that `item < neighbor`.

    `min_overlap` takes the two products' sizes and must be symmetric and non-decreasing in both.
    """

    def meets_thresholds(pair: Band | DataFrame) -> np.ndarray | Column:
        has_min_owners = (pair.item_size >= min_owners) & (
            pair.neighbor_size >= min_owners
        )
        return has_min_owners & (
            pair.shared >= min_overlap(pair.item_size, pair.neighbor_size)
        )

    head_pairs = matrix_entries(
        owners.baskets(),
        owners.head.size,
        lambda band: (band.item < band.neighbor) & meets_thresholds(band),
    )
    tail_pairs = owners.tail_overlaps(meets_thresholds, min_owners)
    if owners.has_hubs:
        hub_pairs = _find_pairs_via_hubs(
            owners.tail_products(min_owners), min_owners, min_overlap
        )
        tail_pairs = tail_pairs.union(hub_pairs.select(tail_pairs.columns))
    ordered = _symmetrize_pairs(tail_pairs.filter(meets_thresholds(tail_pairs))).filter(
        "item < neighbor"
    )
    deduplicated = ordered.groupBy(PAIR).agg(F.max("shared").alias("shared"))
    return owners.head.describe(head_pairs, "item", "neighbor").unionByName(
        deduplicated
    )


def _find_pairs_via_hubs(
    products: DataFrame, min_owners: int, min_overlap: Callable[[Sizes, Sizes], Sizes]
) -> DataFrame:
    """Find pairs that meet `min_overlap` on shared hubs alone.

    The join runs on distinct (size, hubs) signatures; only matches are expanded to product pairs.
    """
    item_size = F.col("item_size")
    neighbor_size = F.col("neighbor_size")
    signatures = materialize(products.select("item_size", "item_hubs").distinct())
    larger = signatures.withColumn(
        "needs", F.ceil(F.lit(min_overlap(item_size, min_owners)))
    )
    smaller = signatures.withColumn(
        "needs", F.ceil(F.lit(min_overlap(item_size, item_size)))
    )
    matches = join_on_shared_hubs(larger, as_neighbors(smaller))
    matches = matches.filter(
        (item_size >= neighbor_size)
        & (F.col("shared") >= min_overlap(item_size, neighbor_size))
    )

    def build_signature(side: str) -> Column:
        return F.expr(f"struct({side}_size AS size, {side}_hubs AS hubs)")

    for side, side_products in (
        ("item", products),
        ("neighbor", as_neighbors(products)),
    ):
        matches = materialize(
            matches.withColumn("kind", build_signature(side)).drop(f"{side}_hubs")
        )
        matches = tiled_join(
            matches,
            side_products.select(side, build_signature(side).alias("kind")),
            "kind",
        )
    return matches


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("shared", F.stack(F.lit(2), *PAIR, *MIRRORED).alias(*PAIR))


def _fallback_candidates(products: DataFrame, n: int) -> DataFrame:
    """Pair each product with the first `n + 1` by name, enough for any zero-similarity padding."""
    first_by_name = as_neighbors(products.orderBy("item").limit(n + 1))
    padding = first_by_name.agg(
        F.collect_list(F.struct("neighbor", "neighbor_size"))
    ).scalar()
    candidates = products.withColumn("fillers", padding).select(
        "*", F.inline("fillers")
    )
    return candidates.select(*PAIR, F.lit(0).cast("long").alias("shared"))


def _top_neighbors_via_hubs(buyers: Ownership, n: int) -> DataFrame:
    """Each product's best neighbours if only hubs counted as shared buyers.

    Among products with the same hubs, those with the fewest buyers are the most similar to anyone,
    so `n + 1` of them stand for all. Likewise, of the neighbours that share just one hub with a
    product, only that hub's `n + 1` rarest can matter. The join is left with those that share two.
    """
    products = buyers.tail_products().filter(F.size("item_hubs") > 0)
    candidates = materialize(
        top_per_group(products, ["item_hubs"], ["item_size", "item"], n + 1)
    )
    hub_sets = candidates.filter("rank = 1").select("item_hubs")
    hub = F.explode("item_hubs").alias("hub")
    min_overlap = F.lit(2).alias("needs")

    top_per_hub = top_per_group(
        candidates.select("*", hub), ["hub"], ["item_size", "item"], n + 1
    )
    single_hub_pairs = salted_join(
        hub_sets.select("*", hub), as_neighbors(top_per_hub), "hub"
    )
    single_hub_pairs = single_hub_pairs.filter(
        "size(array_intersect(item_hubs, neighbor_hubs)) = 1"
    )
    multi_hub_pairs = join_on_shared_hubs(
        hub_sets.select("*", min_overlap),
        as_neighbors(candidates).select("*", min_overlap),
    )
    overlaps = multi_hub_pairs.filter("shared > 1").unionByName(
        single_hub_pairs.withColumn("shared", F.lit(1)).drop("hub")
    )
    overlaps = overlaps.drop("neighbor_hubs")
    top_neighbors = top_per_group(
        overlaps, ["item_hubs"], similarity_sort_order(), n + 1
    )
    return lookup_join(products, materialize(top_neighbors), "item_hubs")
