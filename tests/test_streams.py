"""Streaming results match their batch queries regardless of arrival order and across restarts."""

import os
import time
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute_force, samples
from tests.support.brute_force import Z_COLUMNS
from tests.support.comparison import (
    assert_same_rows,
    count_appended_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.faults import stopped_at_commit
from tests.support.samples import line
from tillsight.functions.money import cast_to_double
from tillsight.jobs.ingest import land_exports
from tillsight.operators.catalog import Catalog
from tillsight.operators.similarity import build_recommender
from tillsight.queries import segments_sql, streams_sql
from tillsight.queries.inputs import read_model_with_advice, read_lines
from tillsight.sources.exports import read_export_folder
from tillsight.sources.models import published_model
from tillsight.sources.published import PublishedTables
from tillsight.sources.tables import stream_input, table_path
from tillsight.streaming import cooccurrence, customers, exports, requests, sales


class FileStreamSource:
    """A Parquet file source that streams a table one file per micro-batch."""

    def __init__(self, spark, base_dir, name):
        self.folder = base_dir / name
        self.folder.mkdir()
        self.name = name
        self.stream = stream_input(spark, str(self.folder), name, files_per_batch=1)

    def deliver(self, table):
        pq.write_table(table, self.folder / f"{len(os.listdir(self.folder))}.parquet")

    def shuffled_thirds(self, data_dir):
        table = pq.read_table(table_path(data_dir, self.name))
        indices = np.random.default_rng(0).permutation(len(table))
        return [table.take(chunk) for chunk in np.array_split(indices, 3)]


@pytest.fixture(scope="module")
def model(spark, odd_data):
    return read_model_with_advice(spark, odd_data)


@pytest.fixture
def append_with_restarts(spark, odd_data, tmp_path, output):
    """Stream a table in three batches, restarting for each, and read the appended output."""

    def run(table_name, start_query, *static_args):
        source = FileStreamSource(spark, tmp_path, table_name)
        for batch in source.shuffled_thirds(odd_data):
            source.deliver(batch)
            start_query(source.stream, *static_args, output).awaitTermination()
        return spark.read.parquet(output)

    return run


@pytest.fixture
def publish_with_crashes(spark, odd_data, tmp_path, output):
    """Stream three batches, injecting failures just after one commit and before the next."""

    def run(table_name, start_query, *static_args):
        source = FileStreamSource(spark, tmp_path, table_name)
        for batch in source.shuffled_thirds(odd_data):
            source.deliver(batch)
        for version, after_commit in ((2, True), (3, False)):
            with stopped_at_commit(version, after_commit):
                start_query(source.stream, *static_args, output).awaitTermination()
        start_query(source.stream, *static_args, output).awaitTermination()
        return PublishedTables(spark, output)

    return run


def test_segment_predictions_match_batch(append_with_restarts, odd_data, model):
    responses_df = append_with_restarts(
        "segment_requests", requests.predict_segments, model
    )
    assert_same_rows(
        responses_df, run_sql(streams_sql.STREAM_PREDICT_SEGMENT, odd_data)
    )


def test_redelivered_product_requests_match_batch(
    spark, append_with_restarts, odd_data
):
    recommender = build_recommender(read_lines(spark, odd_data))
    responses_df = append_with_restarts(
        "product_requests", requests.recommend_products, recommender
    )
    assert_same_rows(
        responses_df, run_sql(streams_sql.STREAM_RECOMMENDATIONS, odd_data)
    )


def test_hourly_outcomes_match_batch(publish_with_crashes, odd_data, model):
    tables = publish_with_crashes("segment_requests", requests.monitor_scoring, model)
    hourly_df = tables.read("hourly_outcomes").drop("month_end")
    assert_same_rows(hourly_df, run_sql(streams_sql.STREAM_SCORING_MONITOR, odd_data))


def test_daily_sales_match_batch(publish_with_crashes, odd_data):
    tables = publish_with_crashes("invoice_lines", sales.track_daily_sales)
    daily_df = cast_to_double(tables.read("daily_sales").drop("month_end"), "revenue")
    assert_same_rows(daily_df, run_sql(streams_sql.STREAM_DAILY_SALES, odd_data))


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, "invoice_lines")
    source.deliver(samples.make_arrow_table("invoice_lines", [line()]))
    original_conf = spark.conf.getAll
    query = sales.track_daily_sales(source.stream, output)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


def test_lost_checkpoint_fails_instead_of_skipping_batches(spark, tmp_path, output):
    tables = PublishedTables(spark, output)
    tables.notes["batch_id"] = 5
    tables.commit()
    source = FileStreamSource(spark, tmp_path, "invoice_lines")
    source.deliver(samples.make_arrow_table("invoice_lines", [line()]))
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        sales.track_top_products(source.stream, output).awaitTermination()


def test_top_products_match_batch(publish_with_crashes, odd_data):
    tables = publish_with_crashes("invoice_lines", sales.track_top_products)
    rankings_df = tables.read("rankings").drop("month_end")
    assert_same_rows(rankings_df, run_sql(streams_sql.STREAM_TOP_PRODUCTS, odd_data))


def test_late_data_reranks_overlapping_windows_across_month_boundary(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, "invoice_lines")
    batches = [
        [
            line(invoice_ts="2023-01-30", quantity=5),
            line(invoice_ts="2023-02-20", quantity=9),
        ],
        [line(invoice_ts="2023-02-02", quantity=2)],
        [line(quantity=0)],
    ]
    for lines in batches:
        source.deliver(samples.make_arrow_table("invoice_lines", lines))
        sales.track_top_products(source.stream, output).awaitTermination()
    quantities = dict(
        collect_sorted_rows(
            PublishedTables(spark, output).read("rankings"), "last_day", "quantity"
        )
    )
    assert list(quantities.values()) == [5] * 3 + [7] * 4 + [2] * 3 + [9] * 7
    assert min(quantities) == date(2023, 1, 30)


def test_customer_segments_match_batch(publish_with_crashes, odd_data, model):
    tables = publish_with_crashes("invoice_lines", customers.track_segments, model)
    expected = run_sql(streams_sql.STREAM_CUSTOMER_SEGMENTS, odd_data)
    assert_same_rows(
        cast_to_double(customers.read_customer_segments(tables), "monetary"), expected
    )


@pytest.mark.parametrize("stream", ["segments", "centres", "shared buyers"])
def test_single_line_batch_appends_one_row(
    spark, gift_shop, model, tmp_path, output, stream
):
    start_query, static_arg, table_name = {
        "segments": (customers.track_segments, model, "customers"),
        "centres": (customers.track_centres, model, "customers"),
        "shared buyers": (
            cooccurrence.track_shared_buyers,
            Catalog.most_popular(gift_shop),
            "pair_counts",
        ),
    }[stream]
    source = FileStreamSource(spark, tmp_path, "invoice_lines")
    versions = []
    for lines in (samples.gift_shop_lines(), [line(customer_id="900")]):
        source.deliver(samples.make_arrow_table("invoice_lines", lines))
        start_query(source.stream, static_arg, output).awaitTermination()
        versions.append(PublishedTables(spark, output))
    assert count_appended_rows(*versions, table_name) == 1


def test_each_batch_advances_model_by_one_kmeans_iteration(
    publish_with_crashes, odd_data, model
):
    tables = publish_with_crashes("invoice_lines", customers.track_centres, model)
    versions = collect_sorted_rows(
        tables.read("centre_history"), "version", "cluster_id"
    )
    assert versions == [
        (version, cluster_id) for version in (1, 2, 3) for cluster_id in model.centres
    ]

    latest_model = published_model(tables)
    assert (latest_model.scaler, latest_model.labels) == (model.scaler, model.labels)
    points = (
        run_sql(segments_sql.ASSIGN_SEGMENTS, odd_data)
        .to_pandas()[Z_COLUMNS]
        .to_numpy()
    )
    prev_centres = collect_sorted_rows(
        tables.read("centre_history").where("version = 2"), "cluster_id", *Z_COLUMNS
    )
    assignments = brute_force.pairwise_distances(
        points, np.array(prev_centres)[:, 1:]
    ).argmin(1)
    for i in set(assignments):
        assert latest_model.centres[prev_centres[i][0]] == pytest.approx(
            points[assignments == i].mean(0)
        )


def test_item_cooccurrence_matches_batch(spark, publish_with_crashes, odd_data):
    catalog = Catalog.most_popular(read_lines(spark, odd_data))
    tables = publish_with_crashes(
        "invoice_lines", cooccurrence.track_shared_buyers, catalog
    )
    expected = run_sql(streams_sql.STREAM_ITEM_COOCCURRENCE, odd_data)
    assert_same_rows(cooccurrence.read_item_similarity(tables), expected)


def test_exports_are_ingested_exactly_once(publish_with_crashes, odd_data):
    tables = publish_with_crashes("export_files", exports.land_exports)
    assert_same_rows(
        tables.read("raw_lines"), run_sql(streams_sql.STREAM_CSV_EXPORTS, odd_data)
    )


def test_running_stream_ingests_csv_files_regardless_of_age(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = exports.ingest_folder(spark, str(input_dir), output, "1 second")
    try:
        for age_years, row in enumerate(samples.edge_case_tables()["export_files"][:3]):
            staged_file = tmp_path / f"{age_years}.csv"
            staged_file.write_bytes(row["payload"])
            os.utime(
                staged_file, (0, staged_file.stat().st_mtime - age_years * 365 * 86400)
            )
            (input_dir / staged_file.name).hardlink_to(staged_file)
            deadline = time.monotonic() + 120
            while PublishedTables(spark, output).version <= age_years:
                assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()
    batch_tables = land_exports(
        read_export_folder(spark, str(input_dir)), str(tmp_path / "at-once")
    )
    for name in ("raw_lines", "quarantine"):
        assert_same_rows(
            PublishedTables(spark, output).read(name), batch_tables.read(name)
        )


def test_redelivered_file_appends_to_existing_rows(spark, tmp_path, output):
    export_file = tmp_path / "inbox" / "a.csv"
    export_file.parent.mkdir()
    for n_records in (3, 5):
        export_file.write_text(
            samples.make_export_csv([["1", "S1", "MUG"]] * n_records)
        )
        exports.ingest_folder(spark, str(export_file.parent), output).awaitTermination()
    exports.ingest_folder(spark, str(export_file.parent), output).awaitTermination()
    tables = PublishedTables(spark, output)
    assert (tables.read("raw_lines").count(), tables.version) == (8, 2)
