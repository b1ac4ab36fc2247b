"""Test that grid-based DBSCAN exactly matches a brute-force pairwise implementation."""

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.brute_force import Z_COLUMNS
from tests.support.comparison import collect_sorted_rows, run_sql
from tillsight.operators.density import density_clusters
from tillsight.queries import clustering, customers_sql


def cluster_and_compare(spark, points):
    customers = pd.DataFrame(points, columns=Z_COLUMNS, dtype=float)
    ids = [str(i) for i in np.random.default_rng(0).permutation(len(points))]
    actual = collect_sorted_rows(
        density_clusters(spark.createDataFrame(customers.assign(customer_id=ids)))
    )
    assert actual == brute_force.dbscan(ids, customers.to_numpy(), 0.5, 5)
    return actual


def test_density_segments(spark, shop):
    customers = run_sql(customers_sql.STANDARDIZE_RFM, shop).to_pandas()
    ids = list(customers.customer_id)
    points = customers[Z_COLUMNS].to_numpy()
    actual = collect_sorted_rows(clustering.density_segments(spark, shop))
    assert actual == brute_force.dbscan(ids, points, 0.5, 5)


def test_sparse_data_with_many_duplicate_points(spark):
    points = np.random.default_rng(3).uniform(-3, 3, (1500, 3))
    points[:500] = points[0]
    roles = {role for _, role, _ in cluster_and_compare(spark, points)}
    assert roles == {"core", "border", "noise"}


@pytest.mark.parametrize(("gap", "n_clusters"), [(0.5, 1), (0.5 + 2**-30, 2)])
def test_clusters_merge_only_if_closest_points_are_within_eps(spark, gap, n_clusters):
    left = [[0, 0, 0]] * 5 + [[0.125, 0.125, 0.125], [0.125, 0.24, 0]]
    right = [[0.7, 0.24, 0.24]] * 5 + [[0.125 + gap, 0.125, 0.125], [0.62, 0, 0.24]]
    assert (
        len({label for _, _, label in cluster_and_compare(spark, left + right)})
        == n_clusters
    )
