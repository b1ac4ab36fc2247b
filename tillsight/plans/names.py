"""Helpers for quoting column names and avoiding name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to `candidate` until it matches no column in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
