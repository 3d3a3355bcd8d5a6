"""File source streams that commit each micro-batch to a store exactly once."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyframe.sources.folders import Folder
from tallyframe.sources.schemas import SCHEMAS
from tallyframe.sources.store import Change, Store
from tallyframe.sources.workspace import create_scratch_folder, staging

# State is never evicted, so default to RocksDB to keep it on disk rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and state partitioning options for a streaming query.

    With a trigger `interval` such as `1 minute`, the query keeps polling for files; without one, it
    processes the available files and stops. `files_per_batch` caps the files per micro-batch.
    `state_partitions` is fixed by the first run and defaults to the session's shuffle partitions.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, options: StreamOptions
) -> DataFrame:
    """Stream Parquet files recursively from `inbox`, oldest first, using the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    return reader.parquet(inbox)


def start_merge_stream(
    stream_df: DataFrame,
    store: Store,
    reduce_fn: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[[DataFrame], Mapping[str, Change]],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that commits `merge_fn(reduce_fn(batch_df))` for each micro-batch.

    The reduced batch is materialized, so `merge_fn` can safely read it more than once.

    Each commit records the query ID and batch ID. If Spark replays a committed batch after a
    restart, the batch still runs to update the streaming state, but the store is left unchanged.
    A query that has lost its checkpoint gets a new ID and is rejected.
    """
    checkpoint = Folder(store.spark, f"{store.root}/_checkpoints/merge")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        last_query_id, last_batch_id = store.bookmark or (query_id, -1)
        if query_id != last_query_id or batch_id not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise RuntimeError(
                f"the checkpoint in {store.root} does not belong to its tables"
            )
        reduced_df = reduce_fn(batch_df)
        with staging(), create_scratch_folder(store.spark) as scratch:
            path = f"{scratch.path}/rows"
            reduced_df.write.parquet(path)
            if batch_id > last_batch_id:
                # Use the store's session, since stateful streams disable adaptive query execution.
                updates_df = store.spark.read.schema(reduced_df.schema).parquet(path)
                store.commit(merge_fn(updates_df), bookmark=[query_id, batch_id])

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return start(store.spark, writer, checkpoint.path, options)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a streaming query, resuming from `checkpoint_dir` if a checkpoint exists."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    settings = {
        key: spark.conf.get(key, None) or value for key, value in STATE_DEFAULTS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with _temporary_session_settings(spark, settings):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )


@contextmanager
def _temporary_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings and restore the original values on exit.

    A streaming query clones the session at startup, so the settings are only needed until then.
    """
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
