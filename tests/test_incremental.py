"""Incremental jobs match a full rebuild, even after interruptions, reruns or out-of-order input."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import samples
from tests.support.comparison import (
    assert_same_rows,
    count_appended_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.faults import stopped_at_commit
from tillsight.functions.money import cast_to_double
from tillsight.jobs import (
    export_upsert,
    history,
    list_refresh,
    restatement,
    rfm_increments,
)
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.rfm import monthly_snapshots
from tillsight.operators.similarity import build_recommender
from tillsight.queries import customers_sql, exports_sql, sales_sql, segments_sql
from tillsight.queries.inputs import FIRST_NEW_LOAD, read_lines
from tillsight.sources.models import deployed_model
from tillsight.sources.published import PublishedTables
from tillsight.sources.tables import read_table


def assert_matches_current_exports(tables, data_dir):
    lines = export_upsert.read_current_lines(tables)
    assert_same_rows(lines, run_sql(exports_sql.CLEAN_CSV_EXPORTS, data_dir))
    files = export_upsert.summarize_stored_files(tables)
    assert_same_rows(files, run_sql(exports_sql.UPSERT_CSV_EXPORTS, data_dir))


def test_export_upsert_resumes_after_interruption_and_is_idempotent(
    spark, odd_data, output
):
    deliveries = read_table(spark, odd_data, "export_files")
    with stopped_at_commit(2):
        export_upsert.upsert_exports(deliveries, output)
    tables = export_upsert.upsert_exports(deliveries, output)
    assert_matches_current_exports(tables, odd_data)
    quarantined = collect_sorted_rows(tables.read("quarantine"))
    assert len(quarantined) == len(set(quarantined)) > 0
    assert export_upsert.upsert_exports(deliveries, output).version == tables.version


def test_older_export_does_not_overwrite_newer_export(spark, odd_data, output):
    deliveries = read_table(spark, odd_data, "export_files")
    export_upsert.upsert_exports(deliveries.filter("file_id IN (10, 12, 15)"), output)
    assert_matches_current_exports(
        export_upsert.upsert_exports(deliveries, output), odd_data
    )


def test_rfm_merge_resumes_partially_loaded_month(spark, odd_data, output):
    lines = read_lines(spark, odd_data)
    rfm_increments.merge_new_loads(
        lines.filter("loaded_at < '2023-12-10'"), output, FIRST_NEW_LOAD
    )
    new_lines = lines.filter("loaded_at >= '2023-12-01'")
    with stopped_at_commit(4):
        rfm_increments.merge_new_loads(new_lines, output, FIRST_NEW_LOAD)
    tables = rfm_increments.merge_new_loads(new_lines, output, FIRST_NEW_LOAD)

    features = cast_to_double(
        rfm_increments.stored_features(tables, FIRST_NEW_LOAD), "monetary"
    )
    assert_same_rows(features, run_sql(customers_sql.MERGE_RFM_INCREMENTS, odd_data))
    assert (
        rfm_increments.merge_new_loads(lines, output, FIRST_NEW_LOAD).version
        == tables.version
    )


def test_restatement_rewrites_only_affected_months_and_is_idempotent(
    spark, odd_data, output
):
    lines = read_lines(spark, odd_data)
    is_june = F.expr("loaded_at >= '2023-06-01' AND loaded_at < '2023-07-01'")
    before = restatement.restate_revenue(lines.filter(~is_june), output)
    after = restatement.restate_revenue(lines.filter(is_june), output)

    rewritten = set(after.folders("monthly_totals")) - set(
        before.folders("monthly_totals")
    )
    corrections = cast_to_double(
        after.read("corrections"), "revenue_added", "revenue_to_date"
    )
    assert len(rewritten) == corrections.filter("load_month_end = '2023-06-30'").count()
    assert_same_rows(corrections, run_sql(sales_sql.RESTATE_MONTHLY_REVENUE, odd_data))
    expected_totals = run_sql(
        f"FROM ({sales_sql.MONTHLY_REVENUE}) WHERE revenue > 0", odd_data
    )
    assert_same_rows(
        cast_to_double(after.read("monthly_totals"), "revenue"), expected_totals
    )
    assert restatement.restate_revenue(lines, output).version == after.version


@pytest.mark.parametrize("second_part", ["just the rest", "everything"])
def test_partial_and_out_of_order_loads_match_full_rebuild(
    spark, odd_data, tmp_path, second_part
):
    rows = samples.edge_case_tables()["invoice_lines"]
    if second_part == "everything":
        batches = rows[::2], rows
    else:
        is_first = [
            row["quantity"] == 2 or row["loaded_at"].year > 2023 for row in rows
        ]
        batches = [
            [row for row, flag in zip(rows, is_first) if flag == value]
            for value in (1, 0)
        ]
    for batch in batches:
        lines = clean_lines(samples.make_dataframe(spark, "invoice_lines", batch))
        merged = rfm_increments.merge_new_loads(
            lines, f"{tmp_path}/features", FIRST_NEW_LOAD
        )
        restated = restatement.restate_revenue(lines, f"{tmp_path}/revenue")

    features = cast_to_double(
        rfm_increments.stored_features(merged, FIRST_NEW_LOAD), "monetary"
    )
    assert_same_rows(features, run_sql(customers_sql.MERGE_RFM_INCREMENTS, odd_data))
    corrections = cast_to_double(
        restated.read("corrections"), "revenue_added", "revenue_to_date"
    )
    assert_same_rows(corrections, run_sql(sales_sql.RESTATE_MONTHLY_REVENUE, odd_data))


def test_single_new_line_appends_one_row_without_rewrites(spark, gift_shop, tmp_path):
    new_line = clean_lines(
        samples.make_dataframe(
            spark, "invoice_lines", [samples.line(customer_id="104")]
        )
    )
    before, after = (
        rfm_increments.merge_new_loads(lines, f"{tmp_path}/features", FIRST_NEW_LOAD)
        for lines in (gift_shop, new_line)
    )
    assert [
        count_appended_rows(before, after, name) for name in ("customers", "invoices")
    ] == [1, 1]

    versions = []
    for lines in (gift_shop, new_line):
        list_refresh.refresh_recommendations(lines, f"{tmp_path}/lists")
        versions.append(PublishedTables(spark, f"{tmp_path}/lists"))
    assert [
        count_appended_rows(*versions, name)
        for name in ("line_counts", "first_purchases")
    ] == [1, 1]
    rebuilt = build_recommender(gift_shop.union(new_line))
    assert_same_rows(versions[-1].read("recommendations"), rebuilt.lists)


def test_redelivered_file_does_not_rewrite_other_files(spark, output):
    payload = samples.make_export_csv(
        [["1", "S1", "MUG", 2, "", "2.5", "7", "UK"]]
    ).encode()
    rows = [samples.make_delivery(n, payload, f"{n % 3}.csv") for n in range(4)]
    before, after = (
        export_upsert.upsert_exports(
            samples.make_dataframe(spark, "export_files", rows[:n]), output
        )
        for n in (3, 4)
    )
    assert count_appended_rows(before, after, export_upsert.LINES_TABLE) == 1
    assert collect_sorted_rows(export_upsert.read_current_lines(after), "file_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_write_snapshots_overwrites_only_requested_month(gift_shop, output):
    history.write_snapshots(gift_shop, output)
    doubled = gift_shop.union(gift_shop)
    snapshots = history.write_snapshots(doubled, output, [date(2023, 2, 28)]).read(
        "snapshots"
    )
    spend = collect_sorted_rows(
        snapshots.filter("customer_id = '102'"), "month_end", "monetary"
    )
    assert [monetary for _, monetary in spend] == [28, 56, 28]


def test_segment_history_merge_is_incremental_and_idempotent(spark, odd_data, output):
    snapshots = monthly_snapshots(read_lines(spark, odd_data))
    scored = deployed_model(spark, odd_data).segments(snapshots)
    history.merge_months(
        scored, PublishedTables(spark, output), through=date(2023, 6, 30)
    )
    tables = history.update_segment_history(scored, output)
    expected = run_sql(segments_sql.SEGMENT_HISTORY, odd_data)
    assert_same_rows(history.read_history(tables), expected)
    assert history.update_segment_history(scored, output).version == tables.version


def test_recommendation_refresh_matches_rebuild_when_catalog_changes(
    spark, odd_data, output
):
    lines = read_lines(spark, odd_data)
    is_new = F.col("loaded_at") >= "2023-04-01"
    list_refresh.refresh_recommendations(lines.filter(~is_new), output, catalog_size=45)
    with stopped_at_commit(2):
        list_refresh.refresh_recommendations(
            lines.filter(is_new), output, catalog_size=45
        )
    changes = list_refresh.refresh_recommendations(
        lines.filter(is_new), output, catalog_size=45
    )
    assert set(collect_sorted_rows(changes, "change")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }

    saved = PublishedTables(spark, output)
    rebuilt = build_recommender(lines, 45)
    assert_same_rows(saved.read("recommendations"), rebuilt.lists)
    assert_same_rows(saved.read("catalog"), rebuilt.catalog)
    assert list_refresh.refresh_recommendations(
        lines, output, catalog_size=45
    ).isEmpty()
    assert PublishedTables(spark, output).version == saved.version
