"""Validate and normalize raw invoice lines into purchases.

A purchase has a valid customer id, is not a cancellation, and has a positive quantity and price.
Duplicate lines are kept, text is left unchanged, and a cancellation does not reverse the original
purchase. All transformations are stateless, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import line_amount
from tillsight.schemas import SOURCE_COLUMNS

CUSTOMER_ID_PATTERN = r"\A[0-9]++\.?[0-9]*+\z"
CANCELLATION_PREFIX = "C"
CLEAN_COLUMNS = (*SOURCE_COLUMNS, "line_total")


def has_valid_customer_id() -> Column:
    """Check whether `customer_id` is digits with optional decimals, as in spreadsheet exports."""
    return F.isnotnull("customer_id") & F.rlike(
        "customer_id", F.lit(CUSTOMER_ID_PATTERN)
    )


def has_malformed_customer_id() -> Column:
    """Check whether `customer_id` is non-null but not a valid numeric id."""
    return F.isnotnull("customer_id") & ~F.rlike(
        "customer_id", F.lit(CUSTOMER_ID_PATTERN)
    )


def is_cancellation() -> Column:
    """Check whether `invoice_no` has the cancellation prefix. Nulls evaluate to false."""
    return F.expr(
        f"invoice_no IS NOT NULL AND invoice_no LIKE '{CANCELLATION_PREFIX}%'"
    )


def is_positive(*columns: str) -> Column:
    """Check whether all `columns` are non-null and greater than zero."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL AND {name} > 0" for name in columns)
    )


def is_purchase() -> Column:
    """Check whether a raw line passes every rule. All but the last predicate are pushed down."""
    return (
        is_positive("quantity", "unit_price")
        & ~is_cancellation()
        & has_valid_customer_id()
    )


def cleaning_outcome() -> Column:
    """Return the first validation rule that a raw line fails, or `kept` if it passes them all."""
    return (
        F.when(~has_valid_customer_id(), "no_customer")
        .when(is_cancellation(), "cancelled")
        .when(~is_positive("quantity"), "bad_quantity")
        .when(~is_positive("unit_price"), "bad_price")
        .otherwise("kept")
    )


def normalized_customer_id() -> Column:
    """Strip leading zeros and the fractional part from a valid `customer_id` of any length."""
    is_padded = F.expr("customer_id LIKE '0%'")
    unpadded = F.regexp_extract("customer_id", r"\A0*([0-9]+)", 1)
    return F.when(is_padded, unpadded).otherwise(
        F.substring_index("customer_id", ".", 1)
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Filter to purchases, normalize customer ids and add `line_total`. Other columns are kept."""
    return normalize_purchases(raw.filter(is_purchase()))


def normalize_purchases(lines: DataFrame) -> DataFrame:
    """Apply the normalization step of `clean_lines`, for callers that do their own filtering."""
    return lines.withColumns(
        {
            "invoice_no": F.expr("string(invoice_no)"),
            "customer_id": normalized_customer_id(),
            "line_total": line_amount(),
        }
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using a predicate that can be pushed down."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))
