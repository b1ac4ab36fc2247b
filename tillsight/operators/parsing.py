"""Parse raw CSV export records into typed lines and cleaned purchases.

Malformed files and records are retained for quarantine, with a `reason`, their position and their
original text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.csv_text import HEADER, split_fields
from tillsight.functions.dates import parse_export_time
from tillsight.operators.cleaning import (
    normalize_purchases,
    has_malformed_customer_id,
    is_purchase,
)
from tillsight.plans.evaluation import evaluate_once
from tillsight.schemas import SOURCE_COLUMNS

FIELDS = tuple(HEADER.values())
NUMERIC_FIELDS = ("quantity", "unit_price")
POSITION_COLUMNS = ("file_id", "record_no")
QUARANTINE_COLUMNS = ("file_id", "file_name", "record_no", "reason", "record")
QUANTITY_PATTERN = r"\A-?[0-9]{1,18}\z"
PRICE_PATTERN = r"\A-?[0-9]{1,14}(?:\.[0-9]{1,4})?\z"
BAD_DATE = "bad_date"
BAD_CUSTOMER = "bad_customer"


def parse_records(records: DataFrame) -> DataFrame:
    """Add the eight `FIELDS` and a `reason`. Pad short records; keep dates and IDs as strings."""
    fields = (f"get(_fields, {index}) AS {name}" for index, name in enumerate(FIELDS))
    casts = {
        name: F.expr(f"try_cast({name} AS {SOURCE_COLUMNS[name]})")
        for name in NUMERIC_FIELDS
    }
    reason = F.expr(f"""
        CASE WHEN status = 'empty' THEN 'empty_file'
             WHEN status != 'ok' THEN status
             WHEN record_no = 0 THEN NULL
             WHEN size(_fields) > {len(FIELDS)} THEN 'extra_fields'
             WHEN quantity NOT RLIKE r'{QUANTITY_PATTERN}' THEN 'bad_quantity'
             WHEN unit_price NOT RLIKE r'{PRICE_PATTERN}' THEN 'bad_price'
        END
    """)
    return (
        records.withColumn("_fields", evaluate_once(split_fields(F.col("record"))))
        .selectExpr("*", *fields)
        .withColumn("reason", evaluate_once(reason))
        .withColumns(casts)
        .drop("_fields")
    )


def parse_purchases(records: DataFrame, time_format: str | None = None) -> DataFrame:
    """Run `parse_records` and convert the valid records to cleaned, timestamped purchase lines.

    Malformed customer IDs are also flagged, as are unparseable dates unless cleaning drops the
    record anyway. Each file's marker row (`record_no` 0) is retained.
    """
    is_file_row = F.col("record_no") == 0
    invoice_ts = parse_export_time(F.col("invoice_date"), time_format)
    has_bad_date = F.isnull("invoice_ts") & F.isnotnull("invoice_date") & F.col("_kept")
    rejection_reason = (
        F.when(is_file_row, None)
        .when(has_bad_date, BAD_DATE)
        .when(~F.col("_kept") & has_malformed_customer_id(), BAD_CUSTOMER)
    )
    validated = (
        parse_records(records)
        .withColumn("invoice_ts", evaluate_once(invoice_ts))
        .withColumn("_kept", evaluate_once(is_purchase()))
        .withColumn("reason", F.coalesce("reason", rejection_reason))
    )
    return normalize_purchases(
        validated.filter(F.col("_kept") | is_file_row | is_malformed()).drop("_kept")
    )


def is_malformed() -> Column:
    """Return a predicate matching files and records that should be quarantined."""
    return F.isnotnull("reason")


def is_valid_record() -> Column:
    """Return a predicate matching data records that passed validation."""
    return (F.col("record_no") > 0) & ~is_malformed()


def cleaning_faults(records: DataFrame) -> DataFrame:
    """Return the files and records that `parse_purchases` flags as malformed."""
    return parse_purchases(records).filter(is_malformed())


def get_quarantined_records(parsed: DataFrame) -> DataFrame:
    """Return malformed records and malformed files (`record_no` 0), each with its `reason`."""
    return parsed.filter(is_malformed()).selectExpr(*QUARANTINE_COLUMNS)


def clear_valid_raw_text(parsed: DataFrame) -> DataFrame:
    """Set the raw text of valid records to null before they are stored."""
    return parsed.withColumn("record", F.when(is_malformed(), F.col("record")))


def file_report(records: DataFrame) -> DataFrame:
    """Report each file's encoding, status and record counts by parsing outcome."""
    conditions = {
        "n_records": F.col("record_no") > 0,
        "n_extra_fields": F.col("reason") == "extra_fields",
        "n_bad_numbers": F.col("reason").isin("bad_quantity", "bad_price"),
        "n_accepted": is_valid_record(),
    }
    by_file = parse_records(records).groupBy(
        "file_id", "file_name", "encoding", "status"
    )
    return by_file.agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )
