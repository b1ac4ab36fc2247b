"""Tests for invoice line cleaning, schema validation and quarantine."""

from decimal import Decimal

import pytest

from tests.support import samples
from tests.support.comparison import assert_same_rows, collect_sorted_rows
from tests.support.samples import line
from tillsight.errors import TableError
from tillsight.jobs.ingest import clean_with_quarantine
from tillsight.operators.cleaning import clean_lines
from tillsight.sources.published import PublishedTables


def make_clean_lines(spark, lines):
    return clean_lines(samples.make_dataframe(spark, "invoice_lines", lines))


def test_normalizes_customer_ids(spark):
    expected = {
        "0101": "101",
        "101.0": "101",
        "101.7": "101",
        "101.": "101",
        "00.5": "0",
    }
    expected["0" + "9" * 40] = "9" * 40
    invalid_ids = ["", "NA", "-1", "+1", " 1", "1 ", "1\n", ".5", "1.2.3", "1e3", "٥"]
    lines = [
        line(stock_code=raw_id, customer_id=raw_id)
        for raw_id in [*expected, *invalid_ids, None]
    ]
    assert (
        dict(
            collect_sorted_rows(
                make_clean_lines(spark, lines), "stock_code", "customer_id"
            )
        )
        == expected
    )


def test_only_uppercase_c_prefix_marks_cancellation(spark):
    lines = [
        line(invoice_no=number) for number in ("C1", "C", "c1", " C1", "1C", "", None)
    ]
    valid_rows = collect_sorted_rows(make_clean_lines(spark, lines), "invoice_no")
    assert valid_rows == [(None,), ("",), (" C1",), ("1C",), ("c1",)]


def test_max_line_total_has_no_precision_loss(spark):
    quantity, price = 2**63 - 1, 10**18 - 1
    lines = [line(quantity=quantity, unit_price=f"{price}e-4")]
    assert make_clean_lines(spark, lines).first().line_total == Decimal(
        f"{quantity * price}e-4"
    )


def test_cleaning_is_idempotent(gift_shop):
    assert gift_shop.count() == 12
    assert_same_rows(clean_lines(gift_shop), gift_shop)


def test_quarantines_malformed_customer_ids_but_not_nulls(spark, output):
    lines = [line(customer_id=raw_id) for raw_id in ("7", "guest", "", None)]
    assert (
        clean_with_quarantine(
            samples.make_dataframe(spark, "invoice_lines", lines), output
        ).count()
        == 1
    )
    quarantine_df = PublishedTables(spark, output).read("quarantine")
    expected = [("", "bad_customer"), ("guest", "bad_customer")]
    assert collect_sorted_rows(quarantine_df, "customer_id", "reason") == expected


def test_schema_error_lists_all_invalid_columns(gift_shop, output):
    invalid_df = gift_shop.drop("country").withColumn(
        "quantity", gift_shop.quantity.cast("string")
    )
    with pytest.raises(TableError, match="quantity is string.*country is missing"):
        clean_with_quarantine(invalid_df, output)
