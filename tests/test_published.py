"""Readers of published tables see only fully committed versions."""

from datetime import date

import pytest

from tests.support.comparison import collect_sorted_rows
from tillsight.cli.main import main
from tillsight.errors import ConcurrentWriteError, TableError
from tillsight.sources import published
from tillsight.sources.published import PublishedTables, publish

JANUARY = date(2023, 1, 31)
FEBRUARY = date(2023, 2, 28)


def test_staged_tables_are_not_visible_until_commit(spark, output):
    publish(output, {"a": spark.range(1), "b": spark.range(1)})
    writer = PublishedTables(spark, output)
    writer.write_all({"a": spark.range(2), "b": spark.range(2)})
    pre_commit_reader = PublishedTables(spark, output)
    writer.commit()
    assert [pre_commit_reader.read(name).count() for name in "ab"] == [1, 1]
    assert [PublishedTables(spark, output).read(name).count() for name in "ab"] == [
        2,
        2,
    ]


def test_conflicting_commit_raises_concurrent_write_error(spark, output):
    stale_writer = PublishedTables(spark, output)
    stale_writer.write("a", spark.range(5))
    publish(output, {"a": spark.range(1)})
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit()
    assert PublishedTables(spark, output).read("a").count() == 1


def test_missing_table_error_includes_table_name(spark, output):
    with pytest.raises(TableError, match="'scaler' is missing"):
        PublishedTables(spark, output).read("scaler")


def test_replacing_partition_does_not_rewrite_other_partitions(spark, output):
    months = spark.createDataFrame([(JANUARY, 1), (FEBRUARY, 1)], ["month", "n"])
    tables = PublishedTables(spark, output)
    tables.write("a", months, "month")
    january_folders = tables.folders("a", [JANUARY])
    tables.replace_partitions(
        "a", spark.createDataFrame([(FEBRUARY, 2)], months.schema), "month"
    )
    assert tables.folders("a", [JANUARY]) == january_folders
    assert collect_sorted_rows(tables.read("a")) == [(JANUARY, 1), (FEBRUARY, 2)]


@pytest.mark.parametrize(("partition_by", "n_folders"), [(None, 1), ("month", 2)])
def test_compaction_preserves_rows_and_partitions(
    spark, output, partition_by, n_folders
):
    months = spark.createDataFrame([(JANUARY, 1), (FEBRUARY, 2)], ["month", "n"])
    tables = PublishedTables(spark, output)
    for _ in range(3):
        tables.append("a", months, partition_by)
    tables.commit()
    assert main(["compact", f"--output={output}", "--table=a"]) == 0
    compacted = PublishedTables(spark, output)
    assert len(compacted.folders("a")) == n_folders
    assert collect_sorted_rows(compacted.read("a")) == collect_sorted_rows(
        tables.read("a")
    )


def test_small_appends_are_auto_compacted_and_aggregated(spark, output, monkeypatch):
    monkeypatch.setattr(published, "MERGE_EVERY", 3)
    tables = PublishedTables(spark, output)
    folder_counts = []
    for _ in range(10):
        tables.append(
            "a", spark.range(1, 2), fold=lambda df: df.selectExpr("sum(id) AS id")
        )
        folder_counts.append(len(tables.folders("a")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_rows(tables.read("a")) == [(1,), (9,)]


def test_routed_rows_can_be_appended_to_compacted_table(spark, output):
    routed = spark.range(3).selectExpr(
        "id", "-id AS minus", "if(id < 2, 'a', 'b') AS table"
    )
    tables = PublishedTables(spark, output)
    for _ in range(2):
        tables.write_routed(
            routed, {"a": ["id"], "b": ["minus"], "c": ["id"]}, append=True
        )
        rows = [collect_sorted_rows(tables.read(name)) for name in "abc"]
        tables.compact("a")
    assert rows == [[(0,), (0,), (1,), (1,)], [(-2,), (-2,)], []]


def test_unused_folders_include_only_expired_versions(spark, output):
    versions = [publish(output, {"a": spark.range(1)}).folders("a") for _ in range(3)]
    PublishedTables(spark, output).write("a", spark.range(1))
    assert PublishedTables(spark, output).unused_folders(versions_kept=2) == versions[0]
