"""Schemas of the input and model tables, as mappings of column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, str]

SOURCE_COLUMNS: Columns = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_ts": "timestamp_ntz",
    "unit_price": "decimal(18,4)",
    "customer_id": "string",
    "country": "string",
}

DELIVERY_COLUMNS: Columns = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
}
RECORD_COLUMNS: Columns = {
    **DELIVERY_COLUMNS,
    "encoding": "string",
    "status": "string",
    "record_no": "bigint",
    "record": "string",
}

SCALER: Columns = {"feature": "string", "mean": "double", "scale": "double"}
CENTRES: Columns = {"cluster_id": "bigint", "centre": "array<double>"}
LABELS: Columns = {"cluster_id": "bigint", "segment": "string"}
ADVICE: Columns = {"segment": "string", "advice": "string"}
RECOMMENDATIONS: Columns = {
    "item": "string",
    "rank": "bigint",
    "neighbor": "string",
    "similarity": "double",
}
CATALOG: Columns = {
    "description": "string",
    "popularity_rank": "bigint",
    "name_rank": "bigint",
    "n_lines": "bigint",
    "n_buyers": "bigint",
}

INPUTS: Mapping[str, Columns] = {
    "invoice_lines": {**SOURCE_COLUMNS, "loaded_at": "timestamp_ntz"},
    "export_files": {**DELIVERY_COLUMNS, "payload": "binary"},
    "segment_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "recency": "bigint",
        "frequency": "bigint",
        "monetary": "double",
    },
    "product_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "item": "string",
    },
    "request_customers": {"request_id": "bigint", "customer_id": "string"},
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
