"""Product co-occurrence counts (shared owners per product pair) for catalogs of any size.

An owner is a customer or a basket. Its cost is quadratic in its product count, so a single
marketplace account that buys everything would dominate the workload. To handle this skew while
keeping the counts exact, each type of pair uses a different strategy:

* The most popular products form the *head*, and the rest the *tail*. Head-head and head-tail pairs
  are aggregated in matrices within each task.
* Tail-tail pairs are found by a self-join on the owner, for owners with few tail products.
* Owners with more are *hubs* and are excluded from that join. Products with the same hub set are
  equivalent here, so only distinct hub sets are compared, and only if they pass a prefix filter
  (Chaudhuri, Ganti and Kaushik, ICDE 2006): two sets that share `n` hubs must share one that is not
  among the `n - 1` largest hubs of either.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.kernels.gram import Band
from tillsight.kernels.tail import overlaps_with_head
from tillsight.operators.catalog import MAX_CATALOG_SIZE, Catalog
from tillsight.plans.joins import lookup_join, salted_join, tiled_join
from tillsight.plans.ranking import with_row_index
from tillsight.plans.scratch import materialize
from tillsight.plans.tasks import repartition_by_keys

PRODUCTS_PER_BLOCK = 256
ITEM = ["item", "item_size"]
OVERLAP_COLUMNS = ["item", "neighbor", "shared", "item_size", "neighbor_size"]


@dataclass(frozen=True)
class OverlapSettings:
    """Tuning parameters that control how the work is split. They do not affect results.

    An owner becomes a hub if its tail products form more than `hub_pairs` pairs.
    """

    head_size: int = MAX_CATALOG_SIZE
    hub_pairs: int = 20_000


DEFAULT_SETTINGS = OverlapSettings()


@dataclass(frozen=True)
class Ownership:
    """Owner-product relationships, split into head and tail products.

    For each `owner`, `holdings` has one row with its head `items` and one row per tail `item`.
    `hub` indexes the hubs by ascending tail product count and is null for other owners. `products`
    has each `item` with its owner count (`item_size`), and its `head_number` or `item_hubs`.
    """

    head: Catalog
    holdings: DataFrame
    products: DataFrame
    has_hubs: bool

    @classmethod
    def of(
        cls, lines: DataFrame, owner: Column, settings: OverlapSettings
    ) -> Ownership:
        """Build from lines that have a description, using `owner` as the grouping key."""
        head = Catalog.most_popular(lines, settings.head_size)
        tail_name = F.when(F.isnull("item"), F.col("description")).alias("name")
        holdings = materialize(
            head.select(lines, "left")
            .groupBy(owner.alias("owner"), tail_name)
            .agg(F.collect_set("item").alias("items"))
            .withColumnRenamed("name", "item")
        )
        tail_counts = holdings.filter(F.isnotnull("item")).groupBy("owner").count()
        hub_owners = materialize(
            tail_counts.filter(F.expr("count * (count - 1.0) / 2") > settings.hub_pairs)
        )
        if has_hubs := not hub_owners.isEmpty():
            hubs = materialize(
                with_row_index(hub_owners, ["count", "owner"], "hub").drop("count")
            )
            holdings = lookup_join(holdings, hubs, "owner", "left")
        else:
            holdings = holdings.withColumn("hub", F.lit(None).cast("long"))
        return cls(
            head, holdings, materialize(_product_totals(holdings, head)), has_hubs
        )

    def baskets(self) -> DataFrame:
        """Return the head `items` of each `owner`."""
        return self.holdings.filter(F.isnull("item")).select("owner", "items")

    def tail_products(self, min_owners: int = 1) -> DataFrame:
        """Return the tail products with at least `min_owners` owners."""
        is_eligible = F.isnull("head_number") & (F.col("item_size") >= min_owners)
        return self.products.filter(is_eligible).drop("head_number")

    def tail_overlaps(
        self, keep: Callable[[Band], np.ndarray], min_owners: int = 1
    ) -> DataFrame:
        """Return `OVERLAP_COLUMNS` for pairs whose tail `item` has at least `min_owners` owners.

        Includes the head-tail pairs selected by `keep` and the tail-tail pairs that share a
        non-hub owner. Each pair appears once.
        """
        products = self.tail_products(min_owners)
        holdings = self.holdings.filter(F.isnotnull("item")).drop("items")
        holdings = materialize(lookup_join(holdings, products.select(ITEM), "item"))
        head_pairs = self._pairs_with_head(holdings, products.count(), keep)
        return head_pairs.union(self._pairs_within_tail(holdings, products))

    def _pairs_with_head(
        self, holdings: DataFrame, n_products: int, keep: Callable
    ) -> DataFrame:
        """Count head-tail overlaps, shuffling each basket once per tail block instead of pairs."""
        head = self.products.filter(F.isnotnull("head_number")).select(
            "head_number", "item_size"
        )
        sizes = np.array([size for _, size in sorted(head.collect())], float)
        block = F.pmod(
            F.xxhash64("item"), F.lit(math.ceil(n_products / PRODUCTS_PER_BLOCK) or 1)
        )
        grouped = holdings.groupBy("owner", block.alias("block"))
        grouped = materialize(
            grouped.agg(F.collect_list(F.struct(*ITEM)).alias("products"))
        )
        blocks = repartition_by_keys(
            salted_join(grouped, self.baskets(), "owner").drop("owner"), "block"
        )
        entries = blocks.sortWithinPartitions("block").mapInArrow(
            partial(overlaps_with_head, head_sizes=sizes, keep=keep),
            "item string, neighbor long, shared double, item_size double, neighbor_size double",
        )
        return self.head.describe(entries, "neighbor")

    def _pairs_within_tail(self, holdings: DataFrame, products: DataFrame) -> DataFrame:
        non_hubs = holdings.filter(F.isnull("hub")).drop("hub")
        pairs = tiled_join(non_hubs, as_neighbors(non_hubs), "owner").filter(
            "item < neighbor"
        )
        pairs = pairs.groupBy(pairs.drop("owner").columns).agg(
            F.count("*").alias("shared")
        )
        if self.has_hubs:
            hubs = products.select("item", "item_hubs")
            pairs = lookup_join(materialize(pairs), hubs, "item")
            pairs = lookup_join(pairs, as_neighbors(hubs), "neighbor")
            pairs = pairs.withColumn("shared", F.col("shared") + F.size(_common_hubs()))
        return pairs.select(OVERLAP_COLUMNS)


def as_neighbors(products: DataFrame) -> DataFrame:
    """Rename the `item` columns to their `neighbor` equivalents for the right side of a join."""
    renames = {
        f"item{suffix}": f"neighbor{suffix}" for suffix in ("", "_size", "_hubs")
    }
    return products.withColumnsRenamed(renames)


def join_on_shared_hubs(items: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Join rows whose `item_hubs` and `neighbor_hubs` overlap, counting common hubs in `shared`.

    `needs` is each row's minimum overlap. Every pair that meets both thresholds appears once. Pairs
    are deduplicated and counted within the join task, so those a caller rejects are never shuffled.
    """

    def explode_prefix(df: DataFrame, hubs: str) -> DataFrame:
        prefix = F.expr(
            f"explode(slice({hubs}, 1, int(greatest(size({hubs}) - needs + 1, 0))))"
        )
        return materialize(df.withColumn("hub", prefix).drop("needs"))

    pairs = tiled_join(
        explode_prefix(items, "item_hubs"),
        explode_prefix(neighbors, "neighbor_hubs"),
        "hub",
    )
    pairs = pairs.filter(F.col("hub") == F.get(_common_hubs(), 0))
    return pairs.withColumn("shared", F.size(_common_hubs())).drop("hub")


def _common_hubs() -> Column:
    return F.array_intersect("item_hubs", "neighbor_hubs")


def _product_totals(holdings: DataFrame, head: Catalog) -> DataFrame:
    hubs = F.sort_array(F.collect_list(F.when(F.isnotnull("item"), F.col("hub"))))
    totals = (
        holdings.withColumn("head_number", F.explode_outer("items"))
        .groupBy("item", "head_number")
        .agg(F.count("*").alias("item_size"), hubs.alias("item_hubs"))
    )
    named_totals = head.describe(
        totals.withColumn("name", F.col("head_number")), "name"
    )
    return named_totals.withColumn("item", F.coalesce("item", "name")).drop("name")
