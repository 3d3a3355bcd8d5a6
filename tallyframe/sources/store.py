"""A file-based table store with atomic multi-table commits.

Every write goes to a new folder, `<root>/<table>/<version>-<id>`. Once all writes in a commit have
finished, a small manifest in `<root>/_commits` records the folders that make up each table.
Readers use the latest manifest, so they never see partial writes, and an interrupted run leaves
committed tables unchanged. Nothing is overwritten or deleted. Only one writer is supported at a
time; a writer with a stale snapshot fails instead of overwriting another writer's commit.
"""

import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyframe.sources.csv_exports import read_export, write_export
from tallyframe.sources.folders import Folder
from tallyframe.sources.workspace import run_concurrently

log = logging.getLogger(__name__)

_PARTITION_COL = "partition_no"

# Compact appended folders into one after this many appends, to keep a stream's manifests small.
# Compacted folders are never compacted again, so each row is rewritten at most once.
MAX_APPENDED_FOLDERS = 100


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`. Any sort order is preserved in file name order."""

    rows: DataFrame
    file_format: Literal["parquet", "csv"] = "parquet"


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table. An empty DataFrame adds no folder to the manifest."""

    rows: DataFrame


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the `touched` partitions with `rows`, leaving other partitions unchanged.

    `partition` is the integer expression that assigns each row to a partition.
    """

    rows: DataFrame
    partition: Column
    touched: Collection[int]


Change = Replace | Append | ReplacePartitions


class Store:
    """A snapshot of the tables under `root`, loaded on open and updated only by its own commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._commits = Folder(spark, f"{root}/_commits")
        self.version = self._newest_version()
        self._prepared = {}
        self._state = {"tables": {}, "bookmark": None}
        if self.version:
            self._state = json.loads(
                self._commits.read_text(_commit_file_name(self.version))
            )

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def tables(self) -> list[str]:
        """The sorted names of the committed tables."""
        return sorted(self._state["tables"])

    @property
    def bookmark(self) -> Any:
        """The job progress marker stored in the latest commit, or None."""
        return self._state["bookmark"]

    def folders(
        self, table: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the folder paths of a table or selected partitions, for direct file access."""
        return self._folders(table, self._entry(table), partitions)

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table or selected partitions. Later commits do not affect the result."""
        return self._scan(self._entry(table), self.folders(table, partitions))

    def prepare(self, table: str, change: Change) -> DataFrame:
        """Write a change ahead of the next commit and return the table with the change applied.

        This lets downstream tables read the uncommitted data without staging a second copy.
        """
        entry = self._prepared[table] = self._write(table, change)
        return self._scan(entry, self._folders(table, entry))

    def commit(self, changes: Mapping[str, Change], bookmark: Any = None) -> None:
        """Write all changes, then commit them atomically with the JSON-serializable `bookmark`."""
        prepared, self._prepared = self._prepared, {}
        writes = {
            table: partial(self._write, table, change)
            for table, change in changes.items()
        }
        manifest = {
            "tables": self._state["tables"]
            | prepared
            | run_concurrently(self.spark, writes),
            "bookmark": self.bookmark if bookmark is None else bookmark,
        }
        self._commits.create_text(
            _commit_file_name(self.version + 1), json.dumps(manifest)
        )
        self._state = manifest
        self.version += 1
        log.info(
            "commit %d in %s changed %s", self.version, self.root, [*prepared, *changes]
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and interrupted runs, for retention cleanup.

        Call this only while no job is writing, because in-progress writes are listed as well.
        """
        unused = []
        for table in self.tables:
            used = {part.split("/")[0] for part in self._entry(table)["parts"].values()}
            folder = Folder(self.spark, f"{self.root}/{table}")
            unused += [
                f"{folder.path}/{name}" for name in folder.names() if name not in used
            ]
        return unused

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise KeyError(f"no table {table!r} has been committed to {self.root}")
        return self._state["tables"][table]

    def _folders(
        self, table: str, entry: dict, partitions: Collection[int | str] | None = None
    ) -> list[str]:
        parts = entry["parts"]
        selected_keys = parts if partitions is None else map(str, partitions)
        return [
            f"{self.root}/{table}/{parts[key]}" for key in selected_keys if key in parts
        ]

    def _scan(self, entry: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        if entry["format"] == "csv":
            return read_export(self.spark, folders, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, table: str, change: Change) -> dict:
        folder_name = f"{self.version + 1:08d}-{uuid4().hex[:12]}"
        path = f"{self.root}/{table}/{folder_name}"
        prev_entry = self._state["tables"].get(table, {})
        parts, uncompacted, file_format = (
            dict(prev_entry.get("parts", {})),
            [],
            "parquet",
        )
        match change:
            case Replace(df, "csv"):
                write_export(df, path)
                parts, file_format = {folder_name: folder_name}, "csv"
            case Replace(df, "parquet"):
                df.write.parquet(path)
                parts = {folder_name: folder_name}
            case Append(df):
                uncompacted = prev_entry.get("recent", [])
                if len(uncompacted) >= MAX_APPENDED_FOLDERS:
                    compacted = f"{folder_name}-folded"
                    folders = self._folders(table, prev_entry, uncompacted)
                    self._scan(prev_entry, folders).write.parquet(
                        f"{self.root}/{table}/{compacted}"
                    )
                    parts = {
                        key: key
                        for key in [*parts, compacted]
                        if key not in uncompacted
                    }
                    uncompacted = []
                df.write.parquet(path)
                if not self.spark.read.schema(df.schema).parquet(path).isEmpty():
                    parts[folder_name], uncompacted = folder_name, [
                        *uncompacted,
                        folder_name,
                    ]
            case ReplacePartitions(df, partition, affected_partitions):
                # Rebalance so that each task does not write a small file to every partition.
                balanced_df = df.withColumn(_PARTITION_COL, partition).hint(
                    "rebalance", _PARTITION_COL
                )
                balanced_df.write.partitionBy(_PARTITION_COL).parquet(path)
                for partition_id in affected_partitions:
                    parts.pop(str(partition_id), None)
                for subdir in Folder(self.spark, path).names():
                    parts[subdir.removeprefix(f"{_PARTITION_COL}=")] = (
                        f"{folder_name}/{subdir}"
                    )
            case _:
                raise ValueError(f"cannot write {change!r} to table {table!r}")
        schema = df.schema.jsonValue()
        return {
            "format": file_format,
            "schema": schema,
            "parts": parts,
            "recent": uncompacted,
        }

    def _newest_version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits.

        Versions are contiguous, so a binary search avoids listing a stream's many commit files.
        """
        low, high = 0, 1
        while self._commits.has(_commit_file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._commits.has(_commit_file_name(mid)):
                low = mid
            else:
                high = mid
        return low


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
