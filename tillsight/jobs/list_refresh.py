"""Incrementally refresh the recommendation lists from newly loaded lines.

Three state tables are published with the lists and their catalog:

* `line_counts`: per-product line count deltas from each refresh. These determine the catalog.
* `first_purchases`: distinct customer-product pairs. A refresh reads its customers' buckets, and
  scans the rest only to find previous buyers of a product that is added to the catalog.
* `shared_buyers`: the catalog's item co-occurrence matrix, whose size is independent of history.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.errors import TableError
from tillsight.jobs import increments
from tillsight.kernels import gram
from tillsight.operators.catalog import CATALOG_SIZE, Catalog
from tillsight.operators.cleaning import filter_not_null
from tillsight.operators.recommending import diff_recommendations
from tillsight.operators.sales import line_counts
from tillsight.operators.similarity import (
    LIST_LENGTH,
    compute_partial_bands,
    build_recommender_from_bands,
    sum_partial_bands,
)
from tillsight.plans.concurrency import run_concurrently
from tillsight.plans.joins import broadcast_if_small
from tillsight.plans.scratch import materialize
from tillsight.schemas import RECOMMENDATIONS, create_small_dataframe
from tillsight.sources.models import build_recommender_tables
from tillsight.sources.published import PublishedTables, collect_partition_values

MATRIX_TABLE = "shared_buyers"


def refresh_recommendations(
    lines: DataFrame,
    output: str,
    list_length: int = LIST_LENGTH,
    catalog_size: int = CATALOG_SIZE,
) -> DataFrame:
    """Merge unapplied lines into the recommendation lists and return the changed entries.

    The first refresh at a location requires the full history. The lists always match a full
    rebuild from all lines applied so far. Nothing is published if there are no new lines.
    """
    tables = PublishedTables(lines.sparkSession, output)
    if MATRIX_TABLE in tables and tables.written_in(MATRIX_TABLE) != tables.written_in(
        "catalog"
    ):
        raise TableError(
            "catalog", "was replaced since the last refresh; use a new location"
        )
    previous_lists = tables.read_or_empty(
        "recommendations", create_small_dataframe(tables.spark, [], RECOMMENDATIONS)
    )
    new_lines = increments.unapplied_lines(
        filter_not_null(lines, "description"), tables
    )
    if MATRIX_TABLE in tables and new_lines.isEmpty():
        return diff_recommendations(previous_lists, previous_lists)

    def update_catalog() -> Catalog:
        tables.append(
            "line_counts", line_counts(new_lines, "description"), fold=_sum_line_counts
        )
        return Catalog.from_counts(
            _sum_line_counts(tables.read("line_counts")), catalog_size
        )

    purchases = new_lines.select("customer_id", "description").distinct()
    catalog, first_purchases, _ = run_concurrently(
        tables.spark,
        [
            update_catalog,
            partial(
                increments.add_to_set,
                tables,
                "first_purchases",
                purchases,
                ["customer_id"],
            ),
            partial(
                increments.record_applied,
                increments.select_line_keys(new_lines),
                tables,
            ),
        ],
    )
    tables.write(
        MATRIX_TABLE, sum_partial_bands(_matrix_parts(tables, catalog, first_purchases))
    )
    recommender = build_recommender_from_bands(
        tables.read(MATRIX_TABLE), catalog, list_length
    )
    tables.write_all(build_recommender_tables(recommender))
    return diff_recommendations(previous_lists, tables.commit().read("recommendations"))


def _sum_line_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("description").agg(F.sum("n_lines").alias("n_lines"))


def _matrix_parts(
    tables: PublishedTables, catalog: Catalog, first_purchases: DataFrame
) -> DataFrame:
    """Union the stored co-occurrence counts of retained products with counts for new pairs."""
    if MATRIX_TABLE not in tables:
        return compute_partial_bands(catalog.baskets(first_purchases), catalog.size)
    old_catalog = tables.read("catalog").selectExpr(
        "description", "name_rank - 1 AS old"
    )
    index_map = (
        catalog.numbered()
        .join(old_catalog, "description", "left")
        .select("item", "old")
        .fillna(-1)
    )
    old_indices = np.array(
        [old_index for _, old_index in sorted(index_map.collect())], int
    )
    renumber = partial(gram.renumber, old_numbers=old_indices)
    baskets = _changed_baskets(
        tables, catalog, first_purchases, np.flatnonzero(old_indices < 0).tolist()
    )
    retained_bands = tables.read(MATRIX_TABLE).mapInArrow(renumber, gram.BAND_COLUMNS)
    return retained_bands.union(compute_partial_bands(baskets, catalog.size))


def _changed_baskets(
    tables: PublishedTables,
    catalog: Catalog,
    first_purchases: DataFrame,
    added_items: list[int],
) -> DataFrame:
    """Return the baskets that contain a first purchase or a product new to the catalog.

    New items come first; `settled` is the number of trailing items that were already counted.
    """
    uncounted = catalog.select(first_purchases).select("customer_id", "item")
    if added_items:
        backfill = catalog.select(tables.read("first_purchases")).filter(
            F.col("item").isin(added_items)
        )
        uncounted = uncounted.union(backfill.select(*uncounted.columns))
    basket_deltas = uncounted.groupBy("customer_id").agg(
        F.collect_set("item").alias("new")
    )
    basket_deltas = materialize(
        basket_deltas.select("*", increments.hash_bucket("customer_id"))
    )

    purchases = catalog.select(
        tables.read(
            "first_purchases", collect_partition_values(basket_deltas, "bucket")
        )
    )
    customer_ids = broadcast_if_small(basket_deltas.select("customer_id"))
    by_customer = purchases.join(customer_ids, "customer_id", "left_semi").groupBy(
        "customer_id"
    )
    baskets = by_customer.agg(F.collect_list("item").alias("owned")).join(
        basket_deltas, "customer_id"
    )
    return baskets.selectExpr(
        "array_union(new, owned) items", "size(owned) - size(new) settled"
    )
