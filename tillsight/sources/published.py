"""Publish multiple Parquet tables in a single atomic commit.

Spark writes each table into a new folder, `<location>/<table>/write=<id>`. A change is committed by
creating a manifest of the current folders in `<location>/_versions`. Nothing is overwritten or
deleted, so readers still see the previous version if a job is interrupted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.errors import ConcurrentWriteError, TableError
from tillsight.plans.concurrency import run_concurrently
from tillsight.schemas import Columns, to_ddl, create_small_dataframe
from tillsight.sources.folders import Folder

MERGE_EVERY = 16

Compactor = Callable[[DataFrame], DataFrame]


class PublishedTables:
    """A snapshot of the latest version at a location, plus changes staged through this object.

    `notes` holds a job's progress, such as the loads it has applied. It is committed with the
    tables, which makes retries idempotent. Each location supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)
        self.location = self._root.location
        versions = [
            int(name) for name in self._root.children("_versions") if name.isdigit()
        ]
        self.version = max(versions, default=0)
        manifest = self._manifest(self.version)
        self._tables: dict[str, dict] = manifest["tables"]
        self.notes: dict = manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._tables)

    def folders(self, name: str, partitions: Iterable | None = None) -> list[str]:
        """Return the Parquet folders of a table, optionally limited to the given partitions."""
        return [
            f"{self.location}/{folder}" for folder in self._chosen(name, partitions)
        ]

    def written_in(self, name: str) -> int:
        """Return the latest version that wrote any of a table's rows."""
        return max(map(_parse_version, self.folders(name)), default=0)

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of a table or the given partitions. Later changes do not affect it."""
        return self._read_folders(name, self._chosen(name, partitions))

    def read_or_empty(
        self, name: str, template_df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the columns of `template_df` from a table, returning no rows if it is missing."""
        if name not in self:
            return create_small_dataframe(self.spark, [], dict(template_df.dtypes))
        return self.read(name, partitions).selectExpr(*template_df.columns)

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Stage a full overwrite of a table with `df`."""
        self._stage(name, df, self._write_folders(name, df, partition_by))

    def write_all(self, dfs: Mapping[str, DataFrame]) -> None:
        """Stage full overwrites of several tables, running their jobs concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, *table) for table in dfs.items()]
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        fold: Compactor | None = None,
    ) -> DataFrame:
        """Stage an append to a table and return the new rows, read back from storage.

        Small writes are compacted periodically. `fold` may aggregate their rows during compaction,
        provided that the results readers compute from them stay the same.
        """
        new_folders = self._write_folders(name, df, partition_by)
        self._extend(name, df, new_folders, fold)
        return self._read_folders(name, new_folders)

    def write_routed(
        self, df: DataFrame, columns: Mapping[str, Sequence[str]], append: bool = False
    ) -> DataFrame:
        """Stage several tables in one pass over `df`, routing each row by its `table` column.

        `columns` maps each target table to the columns it exposes. Rows that match no target table
        are returned.
        """
        routed_df = df.selectExpr("table", *dict.fromkeys(chain(*columns.values())))
        new_folders = self._write_folders("-and-".join(columns), routed_df, "table")
        stage = self._extend if append else self._stage
        for name, table_columns in columns.items():
            stage(
                name,
                df.selectExpr(*table_columns),
                [f for f in new_folders if _parse_partition_value(f) == name],
            )
        unmatched_paths = [
            f"{self.location}/{f}"
            for f in new_folders
            if _parse_partition_value(f) not in columns
        ]
        return self._parquet(unmatched_paths, dict(routed_df.drop("table").dtypes))

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Stage an overwrite of the partitions present in `df`. Partition values must be dates."""
        new_folders = self._write_folders(name, df, partition_by)
        self.clear_partitions(name, map(_parse_partition_value, new_folders))
        self._stage(name, df, self._staged(name) + new_folders)

    def clear_partitions(self, name: str, partitions: Iterable) -> None:
        """Stage the removal of the given partitions from a table."""
        dropped_partitions = set(map(str, partitions))
        if name in self:
            retained_folders = [
                folder
                for folder in self._staged(name)
                if _parse_partition_value(folder) not in dropped_partitions
            ]
            self._tables[name]["folders"] = retained_folders

    def compact(self, name: str) -> None:
        """Stage a compaction of a table's small appends into a single write with larger files."""
        self._merge(name, self._chosen(name))

    def commit(self) -> PublishedTables:
        """Atomically commit all staged changes."""
        manifest = json.dumps({"tables": self._tables, "notes": self.notes}, indent=1)
        if not self._root.create_text(_manifest_name(self.version + 1), manifest):
            raise ConcurrentWriteError(
                f"another job has published to {self.location} meanwhile"
            )
        self.version += 1
        return self

    def unused_folders(self, versions_kept: int = 2) -> list[str]:
        """List the folders that no retained version references, for a retention policy to expire.

        Folders of in-progress writes belong to a later version and are excluded.
        """
        oldest_retained_version = max(self.version - versions_kept + 1, 1)
        referenced = {
            tuple(folder.split("/")[:2])
            for version in range(oldest_retained_version, self.version + 1)
            for table in self._manifest(version)["tables"].values()
            for folder in table["folders"]
        }
        return [
            f"{self.location}/{name}/{write_dir}"
            for name in sorted({name for name, _ in referenced})
            for write_dir in self._root.children(name)
            if (name, write_dir) not in referenced
            and _parse_version(write_dir) <= self.version
        ]

    def _chosen(self, name: str, partitions: Iterable | None = None) -> list[str]:
        if name not in self:
            raise TableError(name, f"is missing from {self.location}")
        partition_values = None if partitions is None else set(map(str, partitions))
        return [
            f
            for f in self._staged(name)
            if partition_values is None or _parse_partition_value(f) in partition_values
        ]

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        paths = [f"{self.location}/{folder}" for folder in folders]
        options = (
            {"basePath": f"{self.location}/{name}"}
            if self._partition_column(name)
            else {}
        )
        return self._parquet(paths, self._tables[name]["columns"], **options)

    def _parquet(self, paths: list[str], columns: Columns, **options: str) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], columns)
        reader = self.spark.read.schema(to_ddl(columns)).options(**options)
        return reader.parquet(*paths).selectExpr(*columns)

    def _extend(
        self,
        name: str,
        df: DataFrame,
        new_folders: list[str],
        fold: Compactor | None = None,
    ) -> None:
        """Append folders, using tiered compaction to limit file count and write amplification."""
        n_appends = self._tables.get(name, {}).get("n_appends", 0) + bool(new_folders)
        self._stage(name, df, self._staged(name) + new_folders)
        compaction_level = next(
            n for n in count() if not new_folders or n_appends % MERGE_EVERY ** (n + 1)
        )
        if compaction_level:
            write_dirs = list(dict.fromkeys(map(_parse_write_dir, self._staged(name))))
            recent_dirs = write_dirs[-1 - compaction_level * (MERGE_EVERY - 1) :]
            self._merge(
                name,
                [f for f in self._staged(name) if _parse_write_dir(f) in recent_dirs],
                fold,
            )
        self._tables[name]["n_appends"] = n_appends

    def _merge(
        self, name: str, folders: list[str], fold: Compactor | None = None
    ) -> None:
        df = self._read_folders(name, folders)
        partition_by = self._partition_column(name)
        compacted_df = (fold(df) if fold else df).hint(
            "rebalance", *filter(None, [partition_by])
        )
        retained_folders = [
            folder for folder in self._staged(name) if folder not in folders
        ]
        self._stage(
            name,
            df,
            retained_folders + self._write_folders(name, compacted_df, partition_by),
        )

    def _write_folders(
        self, name: str, df: DataFrame, partition_by: str | None
    ) -> list[str]:
        folder = f"{name}/write=v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.location}/{folder}", partitionBy=partition_by)
        if partition_by is None:
            return [folder]
        children = self._root.children(folder)
        return [
            f"{folder}/{child}"
            for child in children
            if child.startswith(f"{partition_by}=")
        ]

    def _stage(self, name: str, df: DataFrame, folders: list[str]) -> None:
        self._tables[name] = {"columns": dict(df.dtypes), "folders": folders}

    def _staged(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if name in self else []

    def _partition_column(self, name: str) -> str | None:
        leaf_dir_keys = {
            folder.rpartition("/")[2].partition("=")[0] for folder in self._staged(name)
        }
        return next(
            (
                column
                for column in self._tables[name]["columns"]
                if column in leaf_dir_keys
            ),
            None,
        )

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(self._root.read_text(_manifest_name(version)))


def publish(location: str, dfs: Mapping[str, DataFrame]) -> PublishedTables:
    """Overwrite the named tables at a location in a single atomic commit."""
    tables = PublishedTables(next(iter(dfs.values())).sparkSession, location)
    tables.write_all(dfs)
    return tables.commit()


def collect_partition_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as month or bucket."""
    return df.agg(F.sort_array(F.collect_set(column))).first()[0]


def _manifest_name(version: int) -> str:
    return f"_versions/{version:010d}"


def _parse_write_dir(folder: str) -> str:
    return folder.split("/")[1]


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("write=v")[2].partition("-")[0])


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
