"""Skew-resistant plans return the same rows as plain ones and distribute work across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.comparison import assert_same_rows, collect_sorted_rows
from tillsight.operators.catalog import Catalog
from tillsight.operators.similarity import item_similarity
from tillsight.plans import components, joins, ranking, tasks


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows share one key and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 50 END AS key"
    return spark.range(4000).selectExpr("id", key_expr)


def max_partition_share(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup = spark.range(60).selectExpr("id % 30 AS key", "id AS value")
    assert_same_rows(
        joins.salted_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_lookup_join_distributes_hot_key_without_broadcast(
    spark, skewed, no_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    joined = joins.lookup_join(skewed, spark.range(50).toDF("key"), "key")
    assert max_partition_share(joined) < 0.4


def test_tiled_join_matches_plain_join_and_distributes_hot_key(skewed):
    left = skewed.where("id < 400")
    right = left.withColumnRenamed("id", "other").where("other > 100")
    tiled = joins.tiled_join(left, right, "key", rows=20)
    assert_same_rows(tiled, left.join(right, "key"))
    assert max_partition_share(tiled) < 0.3


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old")], ["key", "value"])
    changes = spark.createDataFrame([(2, "new"), (3, "new")], ["key", "value"])
    assert collect_sorted_rows(joins.upsert(target, changes, ["key"])) == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_row_index_is_contiguous_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.enabled", "false")
    indexed = collect_sorted_rows(
        ranking.with_row_index(skewed, [F.desc("id")]), "position", "id"
    )
    assert indexed == list(enumerate(reversed(range(4000))))


def test_order_statistics_for_group_spanning_partitions(skewed, configure):
    configure("spark.sql.adaptive.enabled", "false")
    values = skewed.dropna().selectExpr("key", "id * id % 997 AS value")
    groups = values.toPandas().groupby("key").value.agg(sorted)
    positions = {"least": F.lit(0), "middle": F.expr("n div 2"), "beyond": F.col("n")}
    expected = [(key, len(v), v[0], v[len(v) // 2], None) for key, v in groups.items()]
    assert (
        collect_sorted_rows(ranking.order_statistics(values, ["key"], positions))
        == expected
    )


@pytest.mark.parametrize("finish_bytes", [components.FINISH_BYTES, 2000])
def test_connected_components_on_chain_star_and_random_edges(
    spark, monkeypatch, finish_bytes
):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1500, leaf) for leaf in range(1000, 1300)]
    random_edges = [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    edges = [(str(a), str(b)) for a, b in chain + star + random_edges]
    monkeypatch.setattr(components, "FINISH_BYTES", finish_bytes)
    actual = components.connected_components(spark.createDataFrame(edges, ["a", "b"]))
    assert collect_sorted_rows(actual) == sorted(
        brute_force.connected_component_labels(edges).items()
    )


def test_matrix_tree_aggregation_matches_single_stage_merge(
    gift_shop, monkeypatch, configure
):
    catalog = Catalog.most_popular(gift_shop)
    expected = item_similarity(gift_shop, catalog).toArrow()
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(tasks, "FAN_IN", 2)
    assert_same_rows(item_similarity(gift_shop, catalog), expected)
