"""Exact grid-based DBSCAN (Gan and Tao, SIGMOD 2015), without comparing all nearby pairs.

Each customer is a point. Cells are half the radius wide, so all points in a cell are neighbors.
Every point in a dense cell is therefore a core point, and neighbor counts are only needed for the
few points in sparse cells. Clusters are connected components of cells rather than of points.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.geometry import as_sql, squared_distance
from tillsight.operators.scaling import Z_COLUMNS
from tillsight.plans.components import connected_components
from tillsight.plans.joins import lookup_join
from tillsight.plans.scratch import materialize

RADIUS = 0.5
MIN_NEIGHBOURS = 5
CELLS_PER_RADIUS = 2
# Subdivisions of a box per axis at each refinement. After the last one, boxes are single points.
PARTS_PER_AXIS = 4
MAX_REFINEMENTS = 16


def density_clusters(
    standardized: DataFrame, radius: float = RADIUS, min_samples: int = MIN_NEIGHBOURS
) -> DataFrame:
    """Assign each customer a DBSCAN `role` (core, border or noise) and `cluster_name`.

    A core point has at least `min_samples` points within `radius`, including itself. A border point
    joins the cluster of its nearest core neighbor. Clusters are named by smallest core customer id.
    """
    cell = _box_key(radius, depth=0).alias("cell")
    points = materialize(standardized.select("customer_id", *Z_COLUMNS, cell))
    non_core = materialize(_find_non_core_points(points, radius, min_samples))
    core = materialize(points.join(non_core, "customer_id", "left_anti"))

    nearest_cell = F.min_by(
        "other_cell", F.struct("squared_distance", "other_customer_id")
    )
    border = (
        _find_neighbor_pairs(non_core, core, radius)
        .groupBy("customer_id")
        .agg(nearest_cell.alias("cell"))
    )
    border_and_noise = non_core.select("customer_id").join(
        border, "customer_id", "left"
    )
    roles = core.selectExpr("customer_id", "cell", "'core' AS role").union(
        border_and_noise.selectExpr(
            "customer_id", "cell", "if(cell IS NULL, 'noise', 'border')"
        )
    )
    return lookup_join(roles, _cluster_core_cells(core, radius), "cell", "left").drop(
        "cell"
    )


def _find_non_core_points(
    points: DataFrame, radius: float, min_samples: int
) -> DataFrame:
    """Return the non-core points. Only points in sparse cells need a neighbor count."""
    below_min_samples = F.col("count") < min_samples
    sparse_cells = materialize(points.groupBy("cell").count().filter(below_min_samples))
    sparse_points = lookup_join(points, sparse_cells, "cell", "left_semi")
    counts = (
        _find_neighbor_pairs(sparse_points, points, radius)
        .groupBy(*points.columns)
        .count()
    )
    return counts.filter(below_min_samples).drop("count")


def _grid_indices(radius: float, depth: int) -> list[str]:
    width = radius / CELLS_PER_RADIUS / PARTS_PER_AXIS**depth
    return [f"floor({axis} / {as_sql(width)})" for axis in Z_COLUMNS]


def _grid_key(indices: Iterable[str]) -> Column:
    return F.expr(f"concat_ws(' ', {', '.join(indices)})")


def _box_key(radius: float, depth: int) -> Column:
    """Return the key of a point's box after `depth` refinements. Depth 0 is its grid cell."""
    return _grid_key(
        Z_COLUMNS if depth > MAX_REFINEMENTS else _grid_indices(radius, depth)
    )


def _explode_neighbor_cells(points: DataFrame, radius: float) -> DataFrame:
    """Explode each point into one row per `other_cell` that could contain a neighbor."""
    deltas = product(
        range(-CELLS_PER_RADIUS, CELLS_PER_RADIUS + 1), repeat=len(Z_COLUMNS)
    )
    offsets = F.expr(f"array({', '.join(f'array{delta}' for delta in deltas)})")
    neighbor_indices = (
        f"{index} + _offset[{axis}]"
        for axis, index in enumerate(_grid_indices(radius, 0))
    )
    exploded = points.withColumn("_offset", F.explode(offsets))
    return exploded.withColumn("other_cell", _grid_key(neighbor_indices)).drop(
        "_offset"
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{column}" for column in df.columns))


def _pair_squared_distance() -> Column:
    return F.expr(squared_distance(Z_COLUMNS, [f"other_{axis}" for axis in Z_COLUMNS]))


def _find_neighbor_pairs(
    sparse_points: DataFrame, candidates: DataFrame, radius: float
) -> DataFrame:
    """Join sparse-cell points to `candidates` within `radius`. Fan-out per candidate is bounded."""
    pairs = lookup_join(
        _with_other_prefix(candidates),
        _explode_neighbor_cells(sparse_points, radius),
        "other_cell",
    )
    distances = pairs.withColumn("squared_distance", _pair_squared_distance())
    return distances.filter(F.col("squared_distance") <= radius**2)


def _cluster_core_cells(core: DataFrame, radius: float) -> DataFrame:
    """Assign a `cluster_name` to each `cell` that contains core points.

    Two cells are linked if a core point in one neighbors a core point in the other. One sample
    point per cell resolves most links. Only cell pairs still in different clusters are refined.
    """
    cells = materialize(
        core.groupBy("cell").agg(
            F.min("customer_id").alias("name"), *_bounding_box_aggregates()
        )
    )
    pairs = (
        _explode_neighbor_cells(cells, radius)
        .join(_with_other_prefix(cells), "other_cell")
        .filter("name < other_name")
    )
    pairs = materialize(
        _filter_box_pairs_in_radius(
            pairs, radius, "cell", "other_cell", "name", "other_name"
        )
    )
    labels = _merge_linked_clusters(
        cells.select("cell", "name"), pairs.filter("touching")
    )

    ambiguous = pairs.filter("NOT touching").select("cell", "other_cell")
    ambiguous = ambiguous.join(labels, "cell").join(
        _with_other_prefix(labels), "other_cell"
    )
    ambiguous = ambiguous.selectExpr(
        "name", "other_name", "cell AS box", "other_cell AS other_box"
    )
    links = list(
        _resolve_ambiguous_links(
            core, materialize(ambiguous.filter("name != other_name")), radius
        )
    )
    if links:
        labels = _merge_linked_clusters(labels, reduce(DataFrame.union, links))
    return labels.withColumnRenamed("name", "cluster_name")


def _bounding_box_aggregates() -> list[Column]:
    """Return aggregate expressions for a box's sample point and its bounds on each axis."""
    sample = F.min(F.struct(*Z_COLUMNS))
    return [
        column
        for axis in Z_COLUMNS
        for column in (
            sample[axis].alias(axis),
            F.min(axis).alias(f"low_{axis}"),
            F.max(axis).alias(f"high_{axis}"),
        )
    ]


def _filter_box_pairs_in_radius(
    box_pairs: DataFrame, radius: float, *keep: str
) -> DataFrame:
    """Keep box pairs with bounds within `radius`, setting `touching` if their sample points are."""
    gaps = [
        f"greatest(low_{z} - other_high_{z}, other_low_{z} - high_{z}, 0)"
        for z in Z_COLUMNS
    ]
    min_squared_distance = F.expr(squared_distance(gaps, [0] * len(gaps)))
    samples_in_radius = (_pair_squared_distance() <= radius**2).alias("touching")
    return box_pairs.filter(min_squared_distance <= radius**2).select(
        *keep, samples_in_radius
    )


def _resolve_ambiguous_links(
    core: DataFrame, ambiguous: DataFrame, radius: float
) -> Iterator[DataFrame]:
    """Yield cluster links, refining ambiguous box pairs until each is linked or beyond `radius`."""
    link_keys = ["name", "other_name"]
    depth = 0
    while not ambiguous.isEmpty():
        depth += 1
        active_boxes = ambiguous.select(
            F.explode(F.array("box", "other_box")).alias("box")
        ).distinct()
        box_points = lookup_join(
            core.withColumn("box", _box_key(radius, depth - 1)), active_boxes, "box"
        )
        child_key = _box_key(radius, depth).alias("part")
        child_boxes = materialize(
            box_points.groupBy("box", child_key).agg(*_bounding_box_aggregates())
        )
        pairs = ambiguous.join(child_boxes, "box").join(
            _with_other_prefix(child_boxes), "other_box"
        )
        pairs = materialize(
            _filter_box_pairs_in_radius(pairs, radius, *link_keys, "part", "other_part")
        )
        links = pairs.filter("touching").select(*link_keys).distinct()
        yield links
        unresolved = pairs.join(links, link_keys, "left_anti").drop("touching")
        ambiguous = materialize(unresolved.toDF(*link_keys, "box", "other_box"))


def _merge_linked_clusters(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel each cell with the smallest cluster name in its connected component of `links`."""
    components = connected_components(links.select("name", "other_name").toDF("a", "b"))
    joined = lookup_join(
        labels, components.withColumnRenamed("node", "name"), "name", "left"
    )
    return materialize(
        joined.select("cell", F.coalesce("component", "name").alias("name"))
    )
