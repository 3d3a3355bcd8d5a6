"""Corpus-wide lookups for jobs whose key cardinality is close to the corpus word count.

Documents are stored in numbered shards of a few megabytes. Each shard sends one request per
distinct key to that key's hash bucket, so a hot key costs one entry per shard. Responses preserve
request order, so they omit the keys. Values are batched into arrays, one row per shard and bucket,
which keeps the shuffle near eight bytes per key.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyframe.llm.arrays import (
    run_start_mask,
    dense_ranks,
    frequencies,
    from_list_array,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    to_list_array,
)
from tallyframe.llm.frames import stage, iter_text_blocks
from tallyframe.sources.folders import ScratchFolder

SHARD_BYTES = 4 << 20
REQUESTS_SCHEMA = "shard int, bucket int, keys array<long>, counts array<int>"
RESPONSES_SCHEMA = "shard int, bucket int, answers array<long>"
# Shards are large, already compressed values; each row group holds only a few of them.
SHARD_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class Shards(NamedTuple):
    """A staged (`shard`, `documents`) table and its row count, which is also the bucket count."""

    rows: DataFrame
    count: int

    def grouped(self, rows: DataFrame, id_column: str) -> GroupedData:
        """Group by `shard` or `bucket`, assigning ids round-robin; hashing so few causes skew."""
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartitionById(
            max(1, min(n_partitions, self.count)), id_column
        ).groupBy(id_column)


class Occurrences(NamedTuple):
    """Hashes in a shard, with each one's row index and whether it adds to the corpus counts."""

    hashes: np.ndarray
    rows: np.ndarray
    counted: np.ndarray

    def look_up(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each hash's count in the shard's responses, with and without its own row."""
        ranks, _ = dense_ranks(self.hashes >> np.uint64(1))
        same_row_counts = (
            frequencies(self.rows * (len(totals) + 1) + ranks) * self.counted
        )
        total_counts = totals[ranks - 1]
        return total_counts, total_counts - same_row_counts


def pack_shards(
    documents: DataFrame, scratch: ScratchFolder | None, shard_bytes: int
) -> Shards:
    """Stage rows in shards of about `shard_bytes` of `text`. A longer text gets its own shard."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            *full_blocks, last_block = iter_text_blocks(rows["text"], shard_bytes)
            yield from (_serialize_shard(rows[block]) for block in full_blocks)
            pending = [rows[last_block]]
        yield from map(_serialize_shard, pending)

    packed = documents.mapInArrow(pack_batches, "documents binary")
    staged = stage(
        packed.withColumn("id", F.monotonically_increasing_id()),
        scratch,
        **SHARD_WRITE_OPTIONS,
    )
    # The id stores the partition id in its upper bits and the row position in the lower 33.
    partition_id = F.shiftright("id", 33).cast("int")
    position = F.col("id") % (1 << 33)
    sizes = dict(staged.groupBy(partition_id).count().collect())
    offsets = lengths_to_offsets(
        [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
    )
    shard = (
        F.get(F.expr(f"array({', '.join(map(str, offsets))})"), partition_id) + position
    )
    return Shards(
        staged.select(shard.cast("int").alias("shard"), "documents"), int(offsets[-1])
    )


def corpus_counts(
    shards: Shards, find_occurrences: Callable[[pa.Table], Occurrences]
) -> DataFrame:
    """Return corpus-wide counts for each shard's distinct hashes, in ascending hash order.

    Each bucket aggregates its partition of the count table and joins it to the requests. The output
    has `RESPONSES_SCHEMA` plus `contributed`, the occurrence count the shard added to the bucket.
    """
    n_buckets = shards.count

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, payload in zip(batch["shard"].to_pylist(), batch["documents"]):
                hashes, _, counted = find_occurrences(_deserialize_shard(payload))
                tagged_hashes = np.sort(hashes & ~np.uint64(1) | counted)
                keys = (tagged_hashes >> np.uint64(1)).view(np.int64)
                key_offsets = run_offsets(run_start_mask(keys))
                counts = row_sums(tagged_hashes.view(np.int64) & 1, key_offsets).astype(
                    np.int32
                )
                keys = keys[key_offsets[:-1]]
                routing_columns, offsets = route_requests(
                    shard, (keys >> 32) * n_buckets >> 31
                )
                list_columns = {
                    "keys": to_list_array(keys, offsets),
                    "counts": to_list_array(counts, offsets),
                }
                yield pa.record_batch({**routing_columns, **list_columns})

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        keys, offsets = from_list_array(requests["keys"])
        counts, _ = from_list_array(requests["counts"])
        key_ranks, _ = dense_ranks(keys)
        count_table = np.bincount(key_ranks, counts).astype(np.int64)
        responses = build_responses(requests, count_table[key_ranks], offsets)
        return responses.append_column(
            "contributed", pa.array(row_sums(counts, offsets))
        )

    by_bucket = shards.grouped(
        shards.rows.mapInArrow(build_requests, REQUESTS_SCHEMA), "bucket"
    )
    return by_bucket.applyInArrow(
        aggregate_counts, f"{RESPONSES_SCHEMA}, contributed long"
    )


def route_requests(
    shard: int, buckets: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return routing columns and per-bucket offsets for requests already sorted by bucket."""
    offsets = run_offsets(run_start_mask(buckets))
    bucket_ids = buckets[offsets[:-1]].astype(np.int32)
    return {"shard": np.full_like(bucket_ids, shard), "bucket": bucket_ids}, offsets


def build_responses(
    requests: pa.Table, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Build one `RESPONSES_SCHEMA` row for each of a bucket's request rows."""
    routing_columns = requests.select(["shard", "bucket"])
    return routing_columns.append_column("answers", to_list_array(values, offsets))


def map_shards_with_responses(
    shards: Shards,
    response_tables: Sequence[DataFrame],
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Call `func(shard, documents, *responses)` per shard, with one flat array from each table."""
    topics = range(len(response_tables))

    def process_shard(shard_table: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("bucket")
        by_topic = (
            responses.filter(pc.equal(responses["topic"], topic)) for topic in topics
        )
        return func(
            shard_table["shard"][0].as_py(),
            _deserialize_shard(shard_table["documents"][0]),
            *(from_list_array(table["answers"])[0] for table in by_topic),
        )

    tagged_responses = (
        table.select("shard", F.lit(topic).alias("topic"), "bucket", "answers")
        for topic, table in enumerate(response_tables)
    )
    responses_by_shard = shards.grouped(
        reduce(DataFrame.unionByName, tagged_responses), "shard"
    )
    return (
        shards.grouped(shards.rows, "shard")
        .cogroup(responses_by_shard)
        .applyInArrow(process_shard, schema)
    )


def _serialize_shard(rows: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return pa.record_batch({"documents": [sink.getvalue().to_pybytes()]})


def _deserialize_shard(payload: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
