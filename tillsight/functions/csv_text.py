"""Parse the exports' CSV dialect using built-in string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each export header field to its target column name.
HEADER = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"

# All quantifiers are possessive to avoid backtracking and recursion, regardless of field length.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){QUOTED_FIELD}|"|\r(?!\n))++'
# Like RECORD, but allows an unterminated quoted field at the end of the text.
UNFINISHED_RECORD = RECORD.replace(QUOTED_FIELD, r'"(?:[^"]++|"")*+(?:"|\z)')
CLOSING_QUOTE = r'(?<!")(?:"")*+"'
FIELD_AND_COMMA = rf"({QUOTED_FIELD}|[^,]*+),"
HEADER_RECORD = r"\A" + ",".join(f'(?:{name}|"{name}")' for name in HEADER) + r"\z"


def strip_bom(col_name: str) -> Column:
    """Strip a leading UTF-8 byte order mark from a binary column."""
    return F.expr(
        f"if(substring({col_name}, 1, 3) = X'EFBBBF', substring({col_name}, 4), {col_name})"
    )


def is_utf8(data: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(data.cast("string"))


def encoding_name(valid_utf8: Column) -> Column:
    """Return UTF-8 if valid, falling back to Latin-1, which can decode any byte sequence."""
    return F.when(valid_utf8, UTF_8).otherwise(LATIN_1)


def decode_bytes(data: Column, encoding: Column) -> Column:
    """Decode bytes as UTF-8 or Latin-1, according to `encoding`."""
    return F.when(encoding == UTF_8, data.cast("string")).otherwise(
        F.decode(data, LATIN_1)
    )


def split_records(text: Column, unfinished: bool = False) -> Column:
    """Split text into non-empty CSV records, preserving line breaks inside quoted fields.

    A quote opens a quoted field only at the start of a field and only if it has a closing quote,
    which is assumed when `unfinished` is set. Any other quote is treated as a literal character.
    """
    return F.regexp_extract_all(
        text, F.lit(UNFINISHED_RECORD if unfinished else RECORD), 0
    )


def is_header(record: Column) -> Column:
    """Check whether a record matches the expected header. Its fields may be quoted."""
    return record.rlike(HEADER_RECORD)


def file_status(first_record: Column) -> Column:
    """Classify a file as `empty`, `bad_header` or `ok` based on its first record."""
    return (
        F.when(first_record.isNull(), "empty")
        .when(is_header(first_record), "ok")
        .otherwise("bad_header")
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, converting missing values to null.

    Only the few records that contain quotes use the slower regex.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(FIELD_AND_COMMA), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    fields = F.when(record.contains('"'), unquoted_fields).otherwise(
        F.split(record, ",")
    )
    return F.transform(
        fields, lambda field: F.when(~field.isin(*MISSING_TOKENS), field)
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)
