"""Checkpointing and staging for reused intermediate results that must survive executor loss.

Results are written to the shared folder configured by `spark.checkpoint.dir`.
"""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyframe.sources.folders import Folder, ScratchFolder

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_staged_folders: ContextVar[list[ScratchFolder]] = ContextVar("staged_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, setting the checkpoint directory if unset.

    Local sessions fall back to a temporary folder; all other sessions must configure one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a scratch folder under the shared folder, to be deleted by application exit."""
    return ScratchFolder(spark, get_shared_folder(spark))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise the path of a new scratch folder for a trial run."""
    return output_dir or create_scratch_folder(spark).path


def eager_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Best for narrow rows read in full."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staging() -> Iterator[None]:
    """On exit, delete all data staged within this `with` block or decorated function."""
    folders = []
    token = _staged_folders.set(folders)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for folder in folders:
            folder.remove()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet files and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics, which
    Spark uses to decide whether to broadcast it. The files are deleted when the enclosing `staging`
    block exits, or at application exit if there is no such block.
    """
    folder = create_scratch_folder(rows.sparkSession)
    _staged_folders.get([]).append(folder)
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Stage several independent DataFrames concurrently. See `staged`."""
    steps = {str(index): partial(staged, df) for index, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, steps).values())


@dataclass(frozen=True)
class StagedPartitions:
    """Staged data with one folder per partition, so each has its own size statistics."""

    spark: SparkSession
    schema: StructType
    folders: Mapping[int, str]

    def part(self, partition_id: int) -> DataFrame:
        """Read one partition, returning an empty DataFrame if it does not exist."""
        folders = [self.folders[partition_id]] if partition_id in self.folders else []
        return self.spark.read.schema(self.schema).parquet(*folders)

    def whole(self) -> DataFrame:
        """Read all partitions."""
        return self.spark.read.schema(self.schema).parquet(*self.folders.values())


def stage_partitioned(rows: DataFrame, partition: Column) -> StagedPartitions:
    """Stage a DataFrame partitioned by a non-null, low-cardinality integer. See `staged`."""
    folder = create_scratch_folder(rows.sparkSession)
    _staged_folders.get([]).append(folder)
    path = f"{folder.path}/rows"
    # Without rebalancing, each task would sort its entire input and write a small file to every
    # partition.
    balanced_df = rows.withColumn("part_no", partition).hint("rebalance", "part_no")
    balanced_df.write.partitionBy("part_no").parquet(path)
    folder_names = Folder(rows.sparkSession, path).names()
    folders = {
        int(name.removeprefix("part_no=")): f"{path}/{name}" for name in folder_names
    }
    return StagedPartitions(rows.sparkSession, rows.schema, folders)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all steps to finish, then raises the first error in submission order, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
