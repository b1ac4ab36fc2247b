"""Tests for scoring and for model persistence between training and serving."""

import math
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import samples
from tests.support.comparison import assert_same_rows, collect_sorted_rows
from tillsight.errors import TableError, TooFewPointsError
from tillsight.jobs import serving, training
from tillsight.operators import profiles, segmentation
from tillsight.operators.scaling import Scaler
from tillsight.operators.scoring import RESPONSE_COLUMNS, SegmentModel
from tillsight.queries import clustering, segments
from tillsight.queries.inputs import read_customers
from tillsight.sources.models import ADVICE_TABLE
from tillsight.sources.published import publish
from tillsight.sources.tables import read_table, table_path

IDENTITY_SCALER = Scaler.from_rows([])
MEANS_SCHEMA = (
    "cluster_id long, avg_recency double, avg_frequency double, avg_monetary double"
)
SAVED_TABLES = ["scaler", "centres", "labels", "recommendations", "catalog"]


@pytest.fixture(scope="module")
def trained(gift_shop, tmp_path_factory):
    return training.train(gift_shop, str(tmp_path_factory.mktemp("trained")))


def answers(spark, model, rfm_values, column):
    requests = [(request_id, None, *rfm) for request_id, rfm in enumerate(rfm_values)]
    responses = model.answer(
        samples.make_dataframe(spark, "segment_requests", requests)
    )
    return [value for _, value in collect_sorted_rows(responses, "request_id", column)]


def test_reject_reason_reports_first_failed_validation(spark):
    reasons = {
        (0, 1, 0.0): None,
        (-1, 0, -1.0): "bad_recency",
        (None, 1, 1.0): "bad_recency",
        (0, 0, -1.0): "bad_frequency",
        (0, 1, -0.01): "bad_monetary",
        (0, 1, math.nan): "bad_monetary",
        (0, 1, math.inf): "bad_monetary",
    }
    model = SegmentModel(IDENTITY_SCALER, {0: [0, 0, 0]})
    assert answers(spark, model, reasons, "reject_reason") == list(reasons.values())


def test_assigns_ties_to_lowest_cluster_id_and_extreme_values_to_nearest_centroid(
    spark,
):
    model = SegmentModel(IDENTITY_SCALER, {8: [0, 1, 10], 3: [0, 1, 0]})
    requests = [(0, 1, monetary) for monetary in (5.0, 5.001, 1e18, 1e300)]
    assert answers(spark, model, requests, "cluster_id") == [3, 8, 8, 8]


@pytest.mark.parametrize("n_centres", [2, 40])
def test_extreme_feature_value_does_not_mask_other_features(spark, n_centres):
    model = SegmentModel(
        IDENTITY_SCALER, {n: [5 * n, 1, 1] for n in range(n_centres)} | {99: [0, 1, 1]}
    )
    requests = [(1, 1, 2e12), (4, 1, 2e12), (4, 1, 1e300)]
    assert answers(spark, model, requests, "cluster_id") == [0, 1, 1]


def test_rule_and_rank_labels_can_differ(spark):
    rows = [
        (0, 10.0, 20.0, 5000.0),
        (1, 40.0, 5.0, 900.0),
        (2, 200.0, 2.0, 300.0),
        (3, 30.0, 1.0, 100.0),
    ]
    labeled = profiles.with_rule_labels(
        profiles.with_spend_ranks(spark.createDataFrame(rows, MEANS_SCHEMA))
    )
    assert set(collect_sorted_rows(labeled, *profiles.RULE_QUANTILES)) == {
        (1925, 3.5, 1.75, 35)
    }
    assert collect_sorted_rows(labeled, "cluster_id", "rule_label", "rank_label") == [
        (0, "High-Value", "High-Value"),
        (1, "Regular", "Regular"),
        (2, "At-Risk", "Occasional"),
        (3, "Occasional", "At-Risk"),
    ]


def test_tied_clusters_share_rank_but_not_label(spark):
    rows = [(i, 1.0, 1.0, spend) for i, spend in enumerate([9.0, 5.0, 5.0, 1.0, 0.5])]
    ranked = profiles.with_spend_ranks(spark.createDataFrame(rows, MEANS_SCHEMA))
    clusters = ranked.orderBy("cluster_id").collect()
    assert [cluster.monetary_rank for cluster in clusters] == [1, 2.5, 2.5, 4, 5]
    assert [cluster.rank_label for cluster in clusters] == [
        *profiles.SEGMENT_NAMES,
        None,
    ]


def test_model_save_and_load_preserves_predictions(spark, odd_data):
    model = segmentation.train_model(read_customers(spark, odd_data))
    expected = model.answer(read_table(spark, odd_data, "segment_requests"))
    actual = clustering.train_save_and_score(spark, odd_data)
    assert_same_rows(
        actual.drop("advice"), expected.select("request_id", *RESPONSE_COLUMNS[:-1])
    )


@pytest.mark.parametrize("missing", SAVED_TABLES)
def test_serving_requires_all_saved_tables(
    spark, trained, odd_data, tmp_path, output, missing
):
    incomplete_dir = str(tmp_path / "incomplete")
    shutil.copytree(
        trained.location, incomplete_dir, ignore=shutil.ignore_patterns(missing)
    )
    with pytest.raises(TableError) as exc_info:
        serving.serve(
            spark, incomplete_dir, table_path(odd_data, "segment_requests"), output
        )
    assert exc_info.value.table == missing
    assert not Path(output).exists()


def test_serving_rejects_mixed_training_runs(
    spark, trained, gift_shop, odd_data, tmp_path, output
):
    mixed_dir = shutil.copytree(trained.location, str(tmp_path / "mixed"))
    training.build_recommendations(gift_shop, mixed_dir)
    with pytest.raises(
        TableError, match="'recommendations' is not from the same training run"
    ):
        serving.serve(
            spark, mixed_dir, table_path(odd_data, "segment_requests"), output
        )


def test_lookup_rejects_duplicate_recommendations(
    spark, trained, odd_data, tmp_path, output
):
    recs = trained.read("recommendations")
    location = str(tmp_path / "doubled")
    publish(
        location,
        {"recommendations": recs.union(recs), "catalog": trained.read("catalog")},
    )
    with pytest.raises(TableError, match="'recommendations' repeats"):
        serving.look_up_products(
            spark, location, table_path(odd_data, "product_requests"), output
        )


@pytest.mark.parametrize(
    ("table", "rows"),
    [
        ("deployed_scaler", [("recency", 1, 1), ("frequency", 1, 1)]),
        (
            "deployed_scaler",
            [("recency", 1, 1), ("frequency", 1, 1), ("monetary", 1, 0)],
        ),
        ("deployed_centres", []),
        ("deployed_centres", [(0, [1.0, 2.0])]),
        ("deployed_centres", [(0, [1.0, 2.0, math.nan])]),
        ("deployed_labels", [(0, "Regular"), (0, "At-Risk")]),
        ("segment_advice", [("Regular", None)]),
    ],
)
def test_malformed_deployed_table_error_includes_table_name(
    spark, tmp_path, table, rows
):
    with pytest.raises(TableError) as exc_info:
        segments.predict_segment(spark, samples.write_data_dir(tmp_path, {table: rows}))
    assert exc_info.value.table == table


def test_schema_mismatch_error_includes_table_name_and_missing_column(spark, tmp_path):
    data_dir = samples.write_data_dir(tmp_path, {})
    pq.write_table(
        pa.table({"cluster_id": ["0"]}), table_path(data_dir, "deployed_labels")
    )
    with pytest.raises(TableError, match="'deployed_labels'.*segment is missing"):
        segments.assign_segments(spark, data_dir)


def test_rerun_removes_stale_audience_memberships(spark, gift_shop, output):
    centres = {0: [0, 0, 0], 1: [0, 0, 200]}
    for labels in ({0: "Regular", 1: "High-Value"}, {0: "At-Risk", 1: "Regular"}):
        serving.write_audiences(
            gift_shop, SegmentModel(IDENTITY_SCALER, centres, labels), output
        )
    audiences = collect_sorted_rows(
        spark.read.parquet(f"{output}/audiences"), "customer_id", "audience"
    )
    assert audiences == [
        (str(n), "Regular" if n == 103 else "At-Risk") for n in range(101, 106)
    ]


def test_best_model_serves_segment_labels_and_advice(spark, odd_data):
    clusters = clustering.serve_best_model(spark, odd_data)
    best = (
        clustering.choose_k(spark, odd_data)
        .filter("is_best")
        .drop("k", "inertia", "is_best")
    )
    assert_same_rows(clusters.select(best.columns), best)

    labeled = profiles.with_rule_labels(profiles.with_spend_ranks(clusters)).collect()
    label_col = "rank_label" if len(labeled) == 4 else "rule_label"
    advice = samples.MODEL[ADVICE_TABLE]
    for cluster in labeled:
        assert cluster.segment == cluster[label_col]
        assert cluster.advice == dict(advice).get(cluster.segment, "")
    valid_requests = segments.predict_segment(spark, odd_data).filter(
        "reject_reason IS NULL"
    )
    assert sum(cluster.n_requests for cluster in labeled) == valid_requests.count()


def test_train_best_model_raises_with_too_few_customers(gift_shop, output):
    with pytest.raises(TooFewPointsError):
        training.train_best_model(gift_shop.filter("customer_id < '103'"), output)
