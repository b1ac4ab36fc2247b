"""Test that sketch- and sample-based estimates stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.brute_force import Z_COLUMNS
from tests.support.comparison import collect_sorted_rows, run_sql
from tillsight.operators.segment_reports import sample_clusters
from tillsight.operators.silhouette import silhouette_scores
from tillsight.queries import (
    customers,
    customers_sql,
    sales,
    sales_sql,
    segments,
    segments_sql,
)


def make_collinear_clusters(spark, clusters):
    rows = [
        (label, float(x), 0.0, 0.0)
        for label, members in enumerate(clusters)
        for x in members
    ]
    return spark.createDataFrame(rows, ["cluster_id", *Z_COLUMNS])


def test_approx_active_customers(spark, shop):
    key_cols = ["country", "period"]
    exact = (
        run_sql(sales_sql.EXACT_ACTIVE_CUSTOMERS, shop).to_pandas().set_index(key_cols)
    )
    estimated = (
        sales.approx_active_customers(spark, shop).toPandas().set_index(key_cols)
    )
    errors = (estimated - exact).abs()
    assert (errors.n_lines == 0).all()
    assert errors.le((0.05 * exact).clip(lower=2)).all(axis=None)


def test_approx_value_quantiles(spark, shop):
    values = run_sql(customers_sql.MEASURED_VALUES, shop).to_pandas()
    estimates = collect_sorted_rows(customers.approx_value_quantiles(spark, shop))
    assert len(estimates) == 5 * 6
    for measure, percentile, estimate, n_values in estimates:
        measure_values = values.value[values.measure == measure]
        assert n_values == len(measure_values) and (measure_values == estimate).any()
        assert (measure_values < estimate).sum() <= (
            percentile / 100 + 0.001
        ) * n_values + 1
        assert (measure_values <= estimate).sum() >= (
            percentile / 100 - 0.001
        ) * n_values - 1


def test_silhouette_score(spark, shop):
    scored = run_sql(segments_sql.ASSIGN_SEGMENTS, shop).to_pandas()
    scored["exact"] = brute_force.silhouettes(
        scored[Z_COLUMNS].to_numpy(), scored.cluster_id
    )
    report = segments.silhouette_score(spark, shop).orderBy("cluster_id").toPandas()
    by_cluster = scored.groupby("cluster_id").exact
    assert list(report.n_customers) == list(by_cluster.size())
    np.testing.assert_allclose(report.silhouette, by_cluster.mean(), atol=0.005)
    np.testing.assert_allclose(
        report.overall_silhouette, scored.exact.mean(), atol=0.005
    )


def test_silhouette_of_large_overlapping_heavy_tailed_clusters(spark):
    rng = np.random.default_rng(4)
    points = rng.pareto(1.2, size=(9000, 3))
    labels = (points[:, 0] * rng.lognormal(size=len(points)) > 1).astype(int)
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=Z_COLUMNS).assign(cluster_id=labels)
    )
    exact = pd.Series(brute_force.silhouettes(points, labels)).groupby(labels).mean()
    for settings, tolerance in [
        ({}, 0.02),
        ({"first_cells": 8, "max_error": 0.001}, 0.001),
    ]:
        estimated = collect_sorted_rows(
            silhouette_scores(df, **settings), "cluster_id", "silhouette"
        )
        assert dict(estimated) == pytest.approx(dict(exact), abs=tolerance)


def test_silhouette_with_far_more_points_than_grid_cells(spark):
    points = np.random.default_rng(2).lognormal(size=(6000, 3))
    points[0] = 1e4
    labels = (points[:, 0] > 1).astype(int) + (points[:, 1] > 2)
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=Z_COLUMNS).assign(cluster_id=labels)
    )
    exact = pd.Series(brute_force.silhouettes(points, labels)).groupby(labels).mean()
    estimated = collect_sorted_rows(
        silhouette_scores(df, first_cells=300), "cluster_id", "silhouette"
    )
    assert dict(estimated) == pytest.approx(dict(exact), abs=0.01)


def test_silhouette_uses_unsquared_euclidean_distance(spark):
    score = (
        silhouette_scores(make_collinear_clusters(spark, [[0, 1], [4, 6]]))
        .first()
        .overall_silhouette
    )
    assert score == pytest.approx(0.653734, abs=1e-6)


@pytest.mark.parametrize(
    ("clusters", "expected"),
    [
        ([[0, 1, 2]], [None]),
        ([[0], [5]], [None, None]),
        ([[0], [5, 5]], [0, 1]),
        ([[3, 3], [3, 3]], [0, 0]),
    ],
)
def test_silhouette_of_degenerate_clusterings(spark, clusters, expected):
    scores = collect_sorted_rows(
        silhouette_scores(make_collinear_clusters(spark, clusters)),
        "cluster_id",
        "silhouette",
    )
    assert scores == list(enumerate(expected))


def test_segment_points(spark, shop):
    population = run_sql(segments_sql.ASSIGN_SEGMENTS, shop).to_pandas()
    sampled = segments.segment_points(spark, shop).toPandas()
    assert sampled.customer_id.is_unique and len(sampled.merge(population)) == len(
        sampled
    )
    for cluster_id, cluster in population.groupby("cluster_id")[
        ["recency", "frequency", "monetary"]
    ]:
        cluster_sample = sampled[sampled.cluster_id == cluster_id][cluster.columns]
        assert len(cluster_sample) == min(len(cluster), 500)
        bias = (cluster_sample <= cluster.median()).mean() - (
            cluster <= cluster.median()
        ).mean()
        assert bias.abs().max() <= 0.1


def test_sampling_is_independent_of_row_order(spark):
    scored = spark.range(300).selectExpr(
        "string(id) AS customer_id", "id % 2 AS cluster_id"
    )
    shuffled = scored.orderBy(scored.customer_id.desc()).repartition(3)
    assert collect_sorted_rows(sample_clusters(scored, 20)) == collect_sorted_rows(
        sample_clusters(shuffled, 20)
    )
