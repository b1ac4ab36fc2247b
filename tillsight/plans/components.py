"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.kernels.graph import label_components
from tillsight.plans.joins import lookup_join, measure_size_bytes
from tillsight.plans.scratch import materialize

FINISH_BYTES = 16 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another with the smallest node in its `component`.

    `edges` must have non-null columns `a` and `b`. Each iteration merges every node into a
    pseudo-random neighbor. This shrinks both chains and stars by a constant fraction, so the number
    of iterations is logarithmic. Once the graph fits in `FINISH_BYTES`, a single task resolves it.
    """
    edges = _normalize_edges(edges)
    contractions = []
    while measure_size_bytes(edges) > FINISH_BYTES:
        contractions.append(_choose_leaders(edges, seed=len(contractions)))
        for endpoint in ("a", "b"):
            joined = lookup_join(
                edges, contractions[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")
        edges = _normalize_edges(edges)

    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, component {node_type}"
    labels = materialize(edges.repartition(1).mapInArrow(label_components, schema))
    for leaders in reversed(contractions):
        labeled = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        component = F.coalesce("component", "leader").alias("component")
        labels = materialize(labeled.select("node", component))
    return _relabel_by_min_node(labels) if contractions else labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbors."""
    hashes = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*hashes).alias("best")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("best")["leader"].alias("leader"))
    )


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    joined = lookup_join(labels, min_nodes, "component")
    return materialize(joined.select("node", F.col("smallest").alias("component")))
