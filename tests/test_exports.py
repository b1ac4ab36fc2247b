"""Test CSV export parsing. All malformed records and files here are synthetic."""

import os
import random
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import samples
from tests.support.comparison import assert_same_rows, collect_sorted_rows
from tests.support.samples import HEADER_LINE, make_delivery, make_export_csv
from tillsight.errors import UnreadableDateError
from tillsight.functions.csv_text import MISSING_TOKENS
from tillsight.jobs import export_upsert, ingest
from tillsight.operators import parsing
from tillsight.sources import exports, large_exports
from tillsight.sources.exports import parse_deliveries, read_export_folder
from tillsight.sources.published import PublishedTables


def record(
    description="MUG",
    quantity="2",
    date="2023-01-05 09:30:00",
    price="2.5",
    customer="7",
):
    return ["1", "S1", description, quantity, date, price, customer, "UK"]


def make_deliveries(spark, *payloads):
    rows = [make_delivery(file_id, payload) for file_id, payload in enumerate(payloads)]
    return samples.make_dataframe(spark, "export_files", rows)


def parse_payload_lines(spark, *payloads):
    parsed = parsing.parse_records(parse_deliveries(make_deliveries(spark, *payloads)))
    return parsed.filter(parsing.is_valid_record())


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('a,"\n\r \\é🎁'), min_size=30), st.sampled_from([0, 1]))
def test_arbitrary_text_round_trips_through_csv(spark, descriptions, quoting):
    csv_text = make_export_csv(map(record, descriptions), quoting=quoting)
    actual = collect_sorted_rows(
        parse_payload_lines(spark, csv_text.encode()), "record_no", "description"
    )
    assert actual == [
        (record_no, text or None)
        for record_no, text in enumerate(descriptions, start=1)
    ]


def test_encoding_is_detected_per_file(spark):
    csv_text = make_export_csv([record("CAFÉ")])
    mixed_payload = csv_text.encode("utf-8-sig") + b"2,S2,\xc9"
    lines = parse_payload_lines(
        spark,
        csv_text.encode(),
        csv_text.encode("utf-8-sig"),
        csv_text.encode("latin-1"),
        mixed_payload,
    )
    descriptions = [
        text
        for _, _, text in collect_sorted_rows(
            lines, "file_id", "record_no", "description"
        )
    ]
    assert descriptions == [
        "CAFÉ",
        "CAFÉ",
        "CAFÉ",
        "CAFÉ".encode().decode("latin-1"),
        "É",
    ]


def test_missing_values_are_null_whether_quoted_or_not(spark):
    records = [record(token, token, token, token) for token in MISSING_TOKENS]
    payloads = (
        make_export_csv(records, quoting=quoting).encode() for quoting in (0, 1)
    )
    values = collect_sorted_rows(
        parse_payload_lines(spark, *payloads), "description", "quantity", "unit_price"
    )
    assert values == [(None, None, None)] * 2 * len(MISSING_TOKENS)


def test_large_field_is_not_truncated(spark):
    description = 'a"b,\n' * 200_000
    assert (
        parse_payload_lines(spark, make_export_csv([record(description)]).encode())
        .first()
        .description
        == description
    )


def test_malformed_input_is_quarantined_with_position_and_reason(spark, output):
    records = [
        record(quantity="-" + "9" * 18, price="-0.0001"),
        [*record(), ""],
        [],
        record(quantity="9" * 19),
        record(quantity=" 2"),
        record(price="1.23456"),
        record(price="1."),
        record()[:3],
    ]
    payloads = (
        make_export_csv(records).encode(),
        b"",
        b"Bay,OnHand\n1,2",
        HEADER_LINE.encode(),
    )
    tables = ingest.land_exports(make_deliveries(spark, *payloads), output)
    assert collect_sorted_rows(
        tables.read("raw_lines"), "record_no", "quantity", "unit_price"
    ) == [
        (1, 1 - 10**18, Decimal("-0.0001")),
        (7, None, None),
    ]
    assert collect_sorted_rows(
        tables.read("quarantine"), "file_id", "record_no", "reason"
    ) == [
        (0, 2, "extra_fields"),
        (0, 3, "bad_quantity"),
        (0, 4, "bad_quantity"),
        (0, 5, "bad_price"),
        (0, 6, "bad_price"),
        (1, 0, "empty_file"),
        (2, 0, "bad_header"),
    ]


def test_only_two_date_formats_are_accepted_by_default(spark, output):
    valid_dates = ["2023-03-26 01:30:00", "3/26/2023 1:30", "03/26/2023 01:30"]
    invalid_dates = [
        "26/3/2023 1:30",
        "2/29/2023 1:30",
        "2023-03-26",
        "2023-03-26 24:00:00",
        "now",
    ]
    csv_text = make_export_csv(
        record(date=date) for date in ["", *valid_dates, *invalid_dates]
    )
    tables = ingest.clean_exports(make_deliveries(spark, csv_text.encode()), output)
    timestamps = collect_sorted_rows(tables.read("clean_lines"), "invoice_ts")
    assert timestamps == [(None,)] + [(datetime(2023, 3, 26, 1, 30),)] * len(
        valid_dates
    )
    assert collect_sorted_rows(tables.read("quarantine"), "reason") == [
        ("bad_date",)
    ] * len(invalid_dates)


def test_parses_dates_with_custom_format(spark, output):
    csv_text = make_export_csv(
        record(date=date) for date in ["26/3/2023 1:30", "3/26/2023 1:30", "soon"]
    )
    deliveries = make_deliveries(spark, csv_text.encode())
    tables = ingest.clean_exports(deliveries, output, time_format="d/M/yyyy H:mm")
    assert collect_sorted_rows(tables.read("clean_lines"), "invoice_ts") == [
        (datetime(2023, 3, 26, 1, 30),)
    ]


def test_strict_mode_raises_on_invalid_date_only_for_purchases(spark, output):
    non_purchase_csv = make_export_csv([record(), record(date="soon", quantity="0")])
    ingest.clean_exports(
        make_deliveries(spark, non_purchase_csv.encode()), output, strict=True
    )
    purchase_csv = make_export_csv([record(), record(), record(date="soon")])
    with pytest.raises(UnreadableDateError, match="record 3 of 0.csv"):
        ingest.clean_exports(
            make_deliveries(spark, purchase_csv.encode()), output, strict=True
        )
    assert PublishedTables(spark, output).read("clean_lines").count() == 1


def test_block_read_matches_whole_file_read(spark, tmp_path, configure):
    for row in samples.edge_case_tables()["export_files"]:
        (tmp_path / f"shop [{row['file_id']}] 5%.csv").write_bytes(row["payload"])
    long_field_csv = make_export_csv([record(), record('"\n\n\r\n' * 2000), record()])
    (tmp_path / "long.csv").write_bytes(b"\n\r\n" + long_field_csv.encode() + b"\r\n\n")
    expected = parse_deliveries(read_export_folder(spark, str(tmp_path))).toArrow()
    configure("spark.sql.files.maxPartitionBytes", 2500)
    actual = parse_deliveries(
        read_export_folder(spark, str(tmp_path), whole_file_bytes=10)
    )
    assert len(expected) > 500
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("whole_file_bytes", [10, exports.ONE_TASK_BYTES])
def test_unescaped_quotes_drop_no_records_at_any_split_threshold(
    spark, tmp_path, output, whole_file_bytes
):
    for quote_indices in ([10], [10, 90]):
        csv_text = make_export_csv(
            record("STRAY" if i in quote_indices else "MUG") for i in range(100)
        )
        (tmp_path / f"{len(quote_indices)}.csv").write_text(
            csv_text.replace("STRAY", '7" FRAME')
        )
    tables = ingest.land_exports(
        read_export_folder(spark, str(tmp_path), whole_file_bytes), output
    )
    description_counts = collect_sorted_rows(
        tables.read("raw_lines").groupBy("description").count()
    )
    assert description_counts == [('7" FRAME', 3), ("MUG", 197)]
    assert tables.read("quarantine").isEmpty()


def test_parallel_parsing_matches_single_task_on_fuzzed_quotes(spark, monkeypatch):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices('""",,aaaaé\n\n\n\n\r', k=i % 90)) for i in range(400)
    ]
    payloads = [f"{HEADER_LINE}\n{text}".encode("utf-8-sig") for text in fuzzed_texts]
    deliveries = make_deliveries(
        spark, *payloads, *(text.encode("latin-1") for text in fuzzed_texts[:90])
    )
    expected = parse_deliveries(deliveries).toArrow()
    monkeypatch.setattr(exports, "ONE_TASK_BYTES", 3)
    monkeypatch.setattr(large_exports, "BLOCK_BYTES", 4)
    assert_same_rows(parse_deliveries(deliveries), expected)


def test_payloads_in_many_files_are_scanned_once_and_not_shuffled(
    spark, tmp_path, capsys
):
    path = str(tmp_path / "deliveries")
    payloads = (
        [make_export_csv([record()]).encode()]
        * 2
        * spark.sparkContext.defaultParallelism
    )
    make_deliveries(spark, *payloads).write.option("maxRecordsPerFile", 1).parquet(path)
    deliveries = spark.read.parquet(path)
    records = exports.parse_small_deliveries(deliveries)
    records.explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)
    assert (
        exports.parse_deferred_deliveries(deliveries, records.filter("status != 'ok'"))
        is None
    )


def test_upserting_empty_file_quarantines_it_and_deletes_its_lines(
    spark, tmp_path, output
):
    export_path = tmp_path / "inbox" / "shop [1] 5%.csv"
    export_path.parent.mkdir()
    for mtime_offset, n_records in enumerate([5, 3, None]):
        export_path.write_text(
            make_export_csv([record()] * n_records) if n_records else ""
        )
        os.utime(export_path, (0, 10**9 + mtime_offset))
        deliveries = read_export_folder(spark, str(export_path.parent))
        tables = export_upsert.upsert_exports(deliveries, output)
        assert export_upsert.read_current_lines(tables).count() == (n_records or 0)
    assert collect_sorted_rows(tables.read("quarantine"), "reason") == [("empty_file",)]
    assert collect_sorted_rows(
        export_upsert.summarize_stored_files(tables), "n_deliveries", "n_lines"
    ) == [(3, 0)]
