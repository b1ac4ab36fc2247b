"""Cluster similar texts that share an LSH band, without enumerating every pair in a bucket.

Each text is first compared with one leader, the text with the lowest rarity across its buckets.
This resolves large groups of near-duplicates in linear time. Each bucket then selects its inner
set, the largest subset that needs no internal comparisons: either one connected component or the
texts flagged `is_loner`, such as templated pages that each add unique words. The remaining (outer)
texts are compared with the whole bucket, tile by tile. Bucket sizes are not capped, and a pair is
skipped only if it is already connected or provably below the similarity threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.kernels.weighted_sets import find_tile_edges
from tillsight.plans.components import connected_components
from tillsight.plans.joins import lookup_join, salted_join
from tillsight.plans.scratch import materialize, shuffle_cleanup, materialize_as_parquet
from tillsight.plans.tasks import repartition_by_keys

# A tile holds two blocks. A text costs its set size plus a fixed overhead, bounding the row count.
BLOCK_BYTES = 8 * 2**20
TEXT_BYTES = 8 * 2**10


def link_within_bands(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the connected component `label` of each `key` that has a near-duplicate."""
    cost = (F.length("shingles") + F.length("weights") + TEXT_BYTES).alias("cost")
    bands = F.arrays_zip(F.col("bands").alias("band"), "is_loner").alias("bands")
    members = sets.select("key", "rarity", cost, bands)
    members = members.select("key", "rarity", "cost", F.inline("bands"))
    leader = F.min(F.struct("rarity", "key")).alias("leader")
    buckets = (
        members.groupBy("band")
        .agg(leader, F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(
        lookup_join(members, materialize(buckets.drop("size")), "band")
    )

    links = _verified(_leader_tiles(members), sets, threshold)
    labelled = lookup_join(
        members.drop("rarity", "leader"), _component_labels(links), "key", "left"
    )
    labelled = materialize(labelled.withColumn("label", F.coalesce("label", "key")))
    return _component_labels(
        links.union(_verified(_bucket_tiles(labelled), sets, threshold))
    )


def _leader_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each leader with each block of its followers."""
    assignments = members.groupBy("key", "cost").agg(
        F.min("leader")["key"].alias("leader")
    )
    followers = materialize(assignments.filter("key != leader"))
    n_blocks = F.ceil(F.sum("cost") / BLOCK_BYTES).alias("n_blocks")
    leaders = materialize(followers.groupBy("leader").agg(n_blocks))
    leader_rows = leaders.selectExpr(
        "leader AS key",
        "leader",
        "explode(sequence(0L, n_blocks - 1)) AS block",
        "true AS asks",
    )
    follower_rows = lookup_join(followers, leaders, "leader").selectExpr(
        "key", "leader", "pmod(xxhash64(key), n_blocks)", "false"
    )
    return leader_rows.union(follower_rows).selectExpr(
        "struct(leader, block) AS tile",
        "key",
        "key AS label",
        "asks",
        "NOT asks AS answers",
    )


def _bucket_tiles(labelled: DataFrame) -> DataFrame:
    """Pair each outer block of a bucket with itself, later outer blocks and all inner blocks.

    Different bands often produce buckets with identical members, so these are deduplicated.
    """
    components = labelled.groupBy("band", "label").agg(
        F.sum("cost").alias("cost"),
        F.expr("sum(if(is_loner, cost, 0)) AS loner_cost"),
        F.bit_xor(F.xxhash64("key")).alias("members"),
    )
    buckets = components.groupBy("band").agg(
        F.expr(
            "if(max(cost) > sum(loner_cost), max(struct(cost, label)).label, NULL) AS largest"
        ),
        F.expr("greatest(max(cost), sum(loner_cost)) AS inner_cost"),
        F.sum("cost").alias("cost"),
        F.bit_xor("members").alias("members"),
    )
    unresolved = buckets.filter("cost > inner_cost").groupBy(
        "members", "largest", "inner_cost", "cost"
    )
    block_counts = unresolved.agg(F.min("band").alias("band")).selectExpr(
        "band",
        "largest",
        f"ceil((cost - inner_cost) / {BLOCK_BYTES}) AS n_outer",
        f"ceil(inner_cost / {BLOCK_BYTES}) AS n_inner",
    )
    is_inner = F.coalesce(F.col("label") == F.col("largest"), "is_loner")
    assignments = lookup_join(labelled, materialize(block_counts), "band").withColumn(
        "is_inner", is_inner
    )
    assignments = assignments.selectExpr(
        "band",
        "key",
        "label",
        "if(is_inner, n_outer, 0) + pmod(xxhash64(key), if(is_inner, n_inner, n_outer)) AS block",
        "explode(sequence(0L, n_outer - 1 + if(is_inner, 0, n_inner))) AS other",
    )
    return assignments.selectExpr(
        "struct(band, least(block, other), greatest(block, other)) AS tile",
        "key",
        "label",
        "block <= other AS asks",
        "block >= other AS answers",
    )


def _verified(tiles: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    tiles_with_sets = salted_join(
        materialize(tiles), sets.drop("rarity", "is_loner", "bands"), "key"
    )
    links = repartition_by_keys(tiles_with_sets, "tile").groupBy("tile")
    links = links.applyInArrow(
        lambda tile: find_tile_edges(tile, threshold), "a long, b long"
    )
    with shuffle_cleanup(sets.sparkSession):
        return materialize_as_parquet(links, "links")


def _component_labels(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("key", "label")
