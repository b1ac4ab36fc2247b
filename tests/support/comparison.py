"""Helpers for comparing tables, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillsight.sources.published import PublishedTables


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_appended_rows(
    before: PublishedTables, after: PublishedTables, table_name: str
) -> int:
    """Return the number of appended rows, asserting that no existing data folder was replaced."""
    assert set(before.folders(table_name)) <= set(after.folders(table_name))
    return after.read(table_name).count() - before.read(table_name).count()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n\n{expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for name in actual.schema.names:
        diffs = np.flatnonzero(~_equal_values(actual[name], expected[name]))
        examples = [table.take(diffs[:2]).to_pylist() for table in (actual, expected)]
        assert not len(
            diffs
        ), f"{len(diffs)} rows differ in {name}: {examples[0]} != {examples[1]}"


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _equal_values(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return nulls_match & np.isclose(
            left, right, rtol=1e-9, atol=1e-11, equal_nan=True
        )
    return nulls_match & pc.equal(left, right).fill_null(True).to_numpy()
