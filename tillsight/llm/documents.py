"""The document schema shared by all corpus operators, and helpers for joining results back.

A document has a `doc_id` and a `text`. Both are nullable, and neither has to be unique. Operators
work on narrow tables that omit the text and use `doc_key` as the join key to the source rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.kernels.arrays import BATCH_BYTES
from tillsight.plans.joins import lookup_join
from tillsight.plans.names import unique_column_name
from tillsight.plans.settings import set_to

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def words() -> Column:
    """Tokenize the text on ASCII whitespace."""
    return F.regexp_extract_all(sanitize_text(), F.lit(WORD), 0)


def url_host(column: str = "url") -> Column:
    """Extract a URL's lowercase host without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        column, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def apply_arrow_kernel(
    kernel: Callable, result_type: str, column: Column, *kernel_args: object
) -> Column:
    """Apply a kernel as an iterator Arrow UDF. Its output must have the same length as its input."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel(batches, *kernel_args)

    return F.arrow_udf(apply, result_type)(column)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few MB in this context, as both the JVM and Python buffer them."""
    return set_to(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def document_key(**extra_fields: Column) -> Column:
    """Build a non-null join key that rows share only if id, text and `extra_fields` are equal."""
    fields = {
        "doc_id": F.col("doc_id"),
        "text_hash": F.xxhash64(sanitize_text()),
        **extra_fields,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def join_by_key(
    documents: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join documents to materialized `results` that have one row per `doc_key`.

    The documents are not shuffled if the results are small enough to broadcast. Result columns
    replace document columns with the same name.
    """
    key_col = unique_column_name(documents, "_doc_key")
    results = results.withColumnRenamed("doc_key", key_col)
    keyed = documents.withColumn(key_col, key).drop(*set(results.columns) - {key_col})
    return lookup_join(keyed, results, key_col, how).drop(key_col)
