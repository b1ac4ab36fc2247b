"""Compare clustering results with independent reference fits, since there is no unique solution."""

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.brute_force import Z_COLUMNS
from tests.support.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tillsight.errors import TooFewPointsError
from tillsight.operators import kmeans, segmentation, selection
from tillsight.operators.profiles import SEGMENT_NAMES
from tillsight.operators.rfm import customer_features
from tillsight.plans import tasks
from tillsight.queries import clustering, customers_sql, segments_sql
from tillsight.queries.inputs_sql import LINES, recency

FEATURES = ["recency", "frequency", "monetary"]
CUSTOMER_SCHEMA = "customer_id string, recency long, frequency long, monetary double"


def query_points(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas().set_index("customer_id")[Z_COLUMNS]


def assert_good_segments(customers, points, slack):
    by_cluster = customers.groupby("cluster_id")
    assert list(by_cluster.segment.first()) == list(SEGMENT_NAMES)
    assert by_cluster.monetary.mean().is_monotonic_decreasing
    inertia, agreement = brute_force.inertia_and_agreement(points, customers.cluster_id)
    assert agreement >= 0.99
    assert inertia <= brute_force.best_inertia(points, 4) * slack + 1e-9


def test_finds_optimal_segments_for_gift_shop(gift_shop):
    features = customer_features(gift_shop)
    segments = segmentation.train_model(features).segments(features)
    assert dict(collect_sorted_rows(segments, "customer_id", "segment")) == {
        "101": "Regular",
        "102": "Occasional",
        "103": "High-Value",
        "104": "At-Risk",
        "105": "At-Risk",
    }


def test_elbow_curve_caps_k_at_customer_count(gift_shop):
    curve = collect_sorted_rows(
        selection.elbow_curve(customer_features(gift_shop)), "k", "inertia"
    )
    optimal_inertia = {1: 15, 2: 9.240394, 3: 4.219393, 4: 0.120396, 5: 0}
    assert dict(curve) == pytest.approx(optimal_inertia, abs=1e-6)


def test_training_raises_on_too_few_distinct_points(spark):
    rows = [(str(i), 1 + i % 3, 1, 0.1) for i in range(90)]
    with pytest.raises(TooFewPointsError):
        segmentation.train_model(spark.createDataFrame(rows, CUSTOMER_SCHEMA))


def test_coarse_grid_fit_is_independent_of_partitioning(spark, monkeypatch):
    values = np.random.default_rng(1).lognormal(size=(6000, 3))
    values[:2000] = values[0]
    points = kmeans.as_points(
        spark.createDataFrame(pd.DataFrame(values, columns=Z_COLUMNS))
    )
    settings = kmeans.KMeansSettings(grid_cells=300)
    single_partition_fit = kmeans.fit(points.coalesce(1), 5, settings)
    monkeypatch.setattr(tasks, "FAN_IN", 2)
    tree_reduce_fit = kmeans.fit(points.repartition(7), 5, settings)
    np.testing.assert_allclose(tree_reduce_fit.centres, single_partition_fit.centres)
    assert tree_reduce_fit.inertia <= brute_force.best_inertia(values, 5) * 1.05


def test_all_initializations_converge_on_full_data_before_best_is_selected(spark):
    values = np.random.default_rng(3).lognormal(size=(20_000, 3))
    points = kmeans.as_points(
        spark.createDataFrame(pd.DataFrame(values, columns=Z_COLUMNS))
    )
    fits = kmeans.fit_starts(points, [6])
    assert len(fits) == 10
    for fit in fits:
        _, remaining_iterations = brute_force.run_lloyd(values, fit.centres)
        assert (fit.sizes.sum(), remaining_iterations) == (len(values), 1)
    assert kmeans.fit(points, 6).inertia == pytest.approx(
        min(fit.inertia for fit in fits)
    )


def test_segment_customers(spark, shop):
    customers = clustering.segment_customers(spark, shop).toPandas()
    assert len(customers) == len(run_sql(customers_sql.RFM, shop))
    assert customers.segment.isna().equals(customers.recency.isna())
    segmented = customers.dropna()
    assert_good_segments(
        segmented, brute_force.z_scores(segmented[FEATURES]), slack=1.1
    )


def test_segment_customers_log(spark, shop):
    customers = clustering.segment_customers_log(spark, shop).toPandas()
    points = query_points(customers_sql.LOG_RFM_FEATURES, shop)
    assert len(customers) == len(points)
    assert_good_segments(
        customers, points.loc[customers.customer_id].to_numpy(), slack=1.1
    )


def test_segment_customers_by_country(spark, shop):
    customers = clustering.segment_customers_by_country(spark, shop).toPandas()
    latest_sale = "max(max(invoice_ts)) OVER (PARTITION BY country)"
    features_sql = f"""
        WITH {LINES}
        SELECT country, customer_id, {recency("max(invoice_ts)", latest_sale)} AS recency,
               count(DISTINCT invoice_no) AS frequency, sum(line_total)::DOUBLE AS monetary
        FROM lines WHERE country IS NOT NULL GROUP BY country, customer_id
        HAVING count(invoice_ts) > 0 ORDER BY ALL"""
    expected = run_sql(features_sql, shop).to_pandas()
    actual = customers.sort_values(["country", "customer_id"], ignore_index=True)
    pd.testing.assert_frame_equal(actual[expected.columns], expected)

    for _, group in customers.groupby("country"):
        if len(group.drop_duplicates(FEATURES)) < 4:
            assert group.cluster_id.isna().all() and group.segment.isna().all()
        else:
            assert_good_segments(
                group, brute_force.z_scores(group[FEATURES]), slack=1.25
            )


def test_fitting_countries_in_batches_gives_same_result(spark, odd_data, monkeypatch):
    expected = clustering.segment_customers_by_country(spark, odd_data).toArrow()
    monkeypatch.setattr(kmeans, "GROUPS_PER_WAVE", 3)
    assert_same_rows(clustering.segment_customers_by_country(spark, odd_data), expected)


def test_train_segment_model(spark, shop):
    model = (
        clustering.train_segment_model(spark, shop).toPandas().sort_values("cluster_id")
    )
    points = query_points(customers_sql.STANDARDIZE_RFM, shop)
    distances = brute_force.pairwise_distances(
        points.to_numpy(), model[Z_COLUMNS].to_numpy()
    )
    labels = distances.argmin(1)
    assert list(model.segment) == list(SEGMENT_NAMES)
    assert model.avg_monetary.is_monotonic_decreasing
    assert list(model.n_customers) == list(np.bincount(labels))
    np.testing.assert_allclose(
        model.inertia, np.bincount(labels, distances.min(1) ** 2), atol=1e-9
    )
    np.testing.assert_allclose(
        model[Z_COLUMNS], points.groupby(labels).mean(), atol=0.02
    )
    assert model.inertia.sum() <= brute_force.best_inertia(points.to_numpy(), 4) * 1.1


def test_segment_agreement(spark, odd_data):
    deployed = run_sql(segments_sql.ASSIGN_SEGMENTS, odd_data).to_pandas()
    deployed = deployed.fillna({"segment": "Unlabelled"})
    fitted = clustering.segment_customers(spark, odd_data).toPandas()
    transitions = (
        deployed.merge(fitted, on="customer_id")
        .groupby(["segment_x", "segment_y"])
        .monetary_x
    )
    segment_sizes = deployed.segment.value_counts()
    assert collect_sorted_rows(clustering.segment_agreement(spark, odd_data)) == [
        (
            old,
            new,
            len(spend),
            pytest.approx(spend.sum()),
            len(spend) / segment_sizes[old],
        )
        for (old, new), spend in transitions
    ]


def test_elbow_curve(spark, shop):
    points = query_points(customers_sql.STANDARDIZE_RFM, shop).to_numpy()
    curve = dict(
        collect_sorted_rows(clustering.elbow_curve(spark, shop), "k", "inertia")
    )
    assert curve[1] == pytest.approx(3 * len(points))
    reference_curve = {k: brute_force.best_inertia(points, k) for k in range(1, 11)}
    assert curve == pytest.approx(reference_curve, rel=0.1)


def test_choose_k(spark, shop):
    points = query_points(customers_sql.STANDARDIZE_RFM, shop).to_numpy()
    report = (
        clustering.choose_k(spark, shop).toPandas().sort_values(["k", "cluster_id"])
    )
    assert set(report.k) == set(range(2, 11))
    assert set(report.k[report.is_best]) == {report.k[report.silhouette.idxmax()]}
    for k, fit in report.groupby("k"):
        distances = brute_force.pairwise_distances(points, fit[Z_COLUMNS].to_numpy())
        exact_silhouette = brute_force.silhouettes(points, distances.argmin(1)).mean()
        assert fit.z_monetary.is_monotonic_decreasing
        assert list(fit.n_customers) == list(
            np.bincount(distances.argmin(1), minlength=k)
        )
        np.testing.assert_allclose(fit.inertia, (distances.min(1) ** 2).sum())
        np.testing.assert_allclose(fit.silhouette, exact_silhouette, atol=0.005)


def test_hierarchical_segments(spark, shop):
    groups = clustering.hierarchical_segments(spark, shop).toPandas()
    points = query_points(customers_sql.LOG_RFM_FEATURES, shop).loc[groups.customer_id]
    assert groups.groupby("group_8").group_4.nunique().max() == 1
    assert groups.groupby("group_4").group_2.nunique().max() == 1
    for k in (2, 4, 8):
        labels = groups[f"group_{k}"].to_numpy()
        mean_spend = points.z_monetary.groupby(labels).mean()
        assert (
            list(mean_spend.index) == list(range(k))
            and mean_spend.is_monotonic_decreasing
        )
        inertia, _ = brute_force.inertia_and_agreement(points.to_numpy(), labels)
        assert inertia <= brute_force.best_inertia(points.to_numpy(), k) * 1.3


def test_refine_deployed_centres(spark, shop):
    points = query_points(segments_sql.ASSIGN_SEGMENTS, shop).to_numpy()
    deployed = run_sql("FROM deployed_centres ORDER BY cluster_id", shop)
    initial_centres = np.array(deployed["centre"].to_pylist())
    centres, iterations = brute_force.run_lloyd(points, initial_centres)
    distances = brute_force.pairwise_distances(points, centres)

    report = (
        clustering.refine_deployed_centres(spark, shop).orderBy("cluster_id").toPandas()
    )
    assert set(report.n_rounds) == {iterations}
    assert list(report.n_customers) == list(
        np.bincount(distances.argmin(1), minlength=len(initial_centres))
    )
    np.testing.assert_allclose(report[Z_COLUMNS], centres)
    np.testing.assert_allclose(
        report.moved, np.linalg.norm(centres - initial_centres, axis=1)
    )
    np.testing.assert_allclose(report.inertia.sum(), (distances.min(1) ** 2).sum())


def test_deployed_centre_of_empty_cluster_is_unchanged(spark, odd_data):
    empty_cluster = clustering.refine_deployed_centres(spark, odd_data).where(
        "cluster_id = 40"
    )
    assert collect_sorted_rows(
        empty_cluster, "z_recency", "n_customers", "inertia", "moved"
    ) == [(-50, 0, 0, 0)]
