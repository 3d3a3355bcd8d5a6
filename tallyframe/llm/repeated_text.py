"""Exact substring deduplication across documents, using distributed suffix sorting.

A window is the first `length` bytes of a suffix. Its minimizer is the minimum hash of its k-grams,
so equal windows have equal minimizers and adjacent windows usually share one. Partitioning the
suffix array by minimizer therefore never separates two suffixes that could match:

1. Count minimizers across the corpus. Skip those found in only one document, which cannot match.
2. Shuffle each remaining run of windows to its minimizer's bucket as one text segment. Windows with
   a hot minimizer are deduplicated within their shard and then partitioned by their own hash.
3. Sort each bucket's suffixes with the difference-cover algorithm and compare adjacent prefixes.
4. Return the duplicate flags to the shards, which merge the flagged windows into spans.

Hashes are used only for partitioning; duplicates are identified by comparing bytes.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_row_blocks,
    run_start_mask,
    distinct,
    from_list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    fast_argsort,
    to_list_array,
    to_struct_array,
)
from tallyframe.llm.frames import stage
from tallyframe.llm.shards import (
    RESPONSES_SCHEMA,
    SHARD_BYTES,
    Occurrences,
    route_requests,
    build_responses,
    corpus_counts,
    pack_shards,
    map_shards_with_responses,
)
from tallyframe.llm.suffix_array import suffix_array
from tallyframe.llm.texts import LOW_BYTE_MASKS, Texts
from tallyframe.sources.folders import ScratchFolder

SEGMENTS_SCHEMA = "shard int, bucket int, keys array<int>, ids array<long>, widths array<byte>, text binary"
REMOVALS_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long, end:long>>, "
    "kept binary"
)
# Block size in bytes for hashing and sorting, chosen so the arrays fit in the CPU cache.
CACHED_BYTES = 48_000
# A segment's duplicate flags, one bit per window, must fit in a long.
MAX_WIDTH = 63
MAX_DOC_ID = np.iinfo(np.int64).max


class Segments(NamedTuple):
    """Runs of `widths` consecutive windows in a shard, with the hashes used to partition them."""

    starts: np.ndarray
    widths: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    def take(self, indexer: np.ndarray) -> "Segments":
        return Segments(*(column[indexer] for column in self))

    def occurrences(self) -> Occurrences:
        return Occurrences(self.hashes, self.rows, np.ones(len(self.rows), bool))


class SegmentRequests:
    """The segments a shard sends for duplicate detection, recomputed to decode the responses."""

    def __init__(
        self, documents: pa.Table, totals: np.ndarray, length: int, hot_count: int
    ) -> None:
        self.texts = Texts.of(documents["text"])
        self.length = length
        self.ids = documents["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        runs = _group_by_minimizer(self.texts, length)
        total_counts, other_row_counts = runs.occurrences().look_up(totals)
        regular_segments = runs.take(
            (other_row_counts > 0) & (total_counts <= hot_count)
        )
        leaders = self._combine(
            runs.take((other_row_counts > 0) & (total_counts > hot_count))
        )
        unsorted = Segments(*map(np.concatenate, zip(leaders, regular_segments)))
        self.order = np.argsort(unsorted.hashes, kind="stable")
        self.segments = unsorted.take(self.order)

    def to_table(self, shard: int, n_buckets: int) -> pa.Table:
        """Return the requests as a table matching `SEGMENTS_SCHEMA`."""
        starts, widths, rows, hashes = self.segments
        sizes = widths + self.length - 1
        bounds = lengths_to_offsets(sizes)
        segment_bytes = b"".join(
            self.texts.data[concat_ranges(starts[block], sizes[block])].tobytes()
            for block in iter_row_blocks(bounds, CACHED_BYTES)
        )
        high_bits = (hashes >> np.uint64(33)).view(np.int64)
        low_bits = hashes & np.uint64(0xFFFF)
        routing_columns, offsets = route_requests(shard, high_bits * n_buckets >> 31)
        return pa.table(
            {
                **routing_columns,
                "keys": to_list_array(low_bits.astype(np.int32), offsets),
                "ids": to_list_array(self.ids[rows], offsets),
                "widths": to_list_array(widths.astype(np.int8), offsets),
                "text": Texts(segment_bytes, bounds[offsets]).to_arrow(),
            }
        )

    def repeats(self, duplicate_masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and row of each window also found in a document with a smaller id."""
        matched = self.segments.take(duplicate_masks != 0)
        bits = duplicate_masks[duplicate_masks != 0]
        is_duplicate = (
            np.repeat(bits, matched.widths) >> concat_ranges(0, matched.widths)
        ) & 1 == 1
        masks_by_leader = np.empty_like(duplicate_masks)
        masks_by_leader[self.order] = duplicate_masks
        is_hot_duplicate = self.preceded | (masks_by_leader[self.leader] != 0)
        return (
            np.append(
                concat_ranges(matched.starts, matched.widths)[is_duplicate],
                self.hot_starts[is_hot_duplicate],
            ),
            np.append(
                np.repeat(matched.rows, matched.widths)[is_duplicate],
                self.hot_rows[is_hot_duplicate],
            ),
        )

    def _combine(self, hot_segments: Segments) -> Segments:
        """Deduplicate hot windows before the shuffle, keeping each group's leader (smallest id)."""
        loads = self.texts.eight_bytes()
        starts = concat_ranges(hot_segments.starts, hot_segments.widths)
        hashes = mix64(
            _hash_strings(lambda offset: loads[starts + offset], self.length)
        )
        order = np.argsort(hashes, kind="stable")
        self.hot_starts, self.hot_rows = (
            starts[order],
            np.repeat(hot_segments.rows, hot_segments.widths)[order],
        )
        ids = self.ids[self.hot_rows]
        self.leader, self.preceded = _compare_adjacent(
            loads, self.hot_starts, ids, self.length
        )
        leader_indices = np.flatnonzero(~self.preceded)
        leader_indices = leader_indices[run_start_mask(self.leader[leader_indices])]
        rows = self.hot_rows[leader_indices]
        widths = np.ones_like(leader_indices)
        return Segments(
            self.hot_starts[leader_indices], widths, rows, hashes[order[leader_indices]]
        )


def remove_repeated_text(
    documents: DataFrame,
    length: int = 50,
    hot_count: int = 10_000,
    shard_bytes: int = SHARD_BYTES,
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller id.

    Returns one `REMOVALS_SCHEMA` row per input row: `spans` are the maximal removed UTF-8 byte
    ranges, and `kept` is the remainder, which may begin or end mid-character. Substrings are
    matched on the original input and never cross documents. Minimizers that occur more than
    `hot_count` times are split across buckets, which does not change the result. The result reads
    tables in `scratch`, which must outlive it.

    Null text is treated as empty. Duplicates within a text or between rows with the same id are
    preserved, and a null id sorts last. Texts are never truncated; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    shards = pack_shards(rows, scratch, shard_bytes)
    n_buckets = shards.count

    def find_minimizers(shard_rows: pa.Table) -> Occurrences:
        return _group_by_minimizer(Texts.of(shard_rows["text"]), length).occurrences()

    def build_requests(
        shard: int, shard_rows: pa.Table, totals: np.ndarray
    ) -> pa.Table:
        return SegmentRequests(shard_rows, totals, length, hot_count).to_table(
            shard, n_buckets
        )

    def flag_duplicates(bucket: pa.Table) -> pa.Table:
        return _flag_duplicate_windows(bucket, length)

    def remove_duplicates(
        shard: int,
        shard_rows: pa.Table,
        totals: np.ndarray,
        duplicate_masks: np.ndarray,
    ) -> pa.Table:
        requests = SegmentRequests(shard_rows, totals, length, hot_count)
        columns = _remove_spans(
            requests.texts, *requests.repeats(duplicate_masks), length
        )
        return pa.table({"doc_id": shard_rows["doc_id"], **columns})

    counts = stage(corpus_counts(shards, find_minimizers), scratch, compression="zstd")
    segments = map_shards_with_responses(
        shards, [counts], build_requests, SEGMENTS_SCHEMA
    )
    responses = shards.grouped(segments, "bucket").applyInArrow(
        flag_duplicates, RESPONSES_SCHEMA
    )
    return map_shards_with_responses(
        shards, [counts, responses], remove_duplicates, REMOVALS_SCHEMA
    )


def _hash_strings(load: Callable[[int], np.ndarray], length: int) -> np.ndarray:
    """Hash fixed-length strings. `load(offset)` returns eight bytes of each string at `offset`."""
    hashes = np.uint64(0)
    for offset in range(0, length, 8):
        hashes = (
            hashes ^ (load(offset) & LOW_BYTE_MASKS[min(8, length - offset)])
        ) * GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _compute_minimizers(
    loads: np.ndarray, gram_size: int, grams_per_window: int
) -> np.ndarray:
    """Return the minimum hash of the `gram_size`-byte substrings in each window."""
    count = len(loads) - gram_size + 1
    min_hashes = _hash_strings(lambda offset: loads[offset : offset + count], gram_size)
    covered = 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _group_by_minimizer(texts: Texts, length: int) -> Segments:
    """Group all windows of the texts into consecutive runs that share a minimizer."""
    gram_size = max(1, 2 * length // 5)
    grams_per_window = length - gram_size + 1
    loads = texts.eight_bytes()[:-1]
    run_starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    for offset in range(0, len(loads) - length + 1, CACHED_BYTES):
        min_hashes = _compute_minimizers(
            loads[offset : offset + CACHED_BYTES + length - 1].copy(),
            gram_size,
            grams_per_window,
        )
        local_starts = np.flatnonzero(run_start_mask(min_hashes))
        run_starts.append(offset + local_starts)
        minimizers.append(min_hashes[local_starts])
    run_starts = np.concatenate(run_starts)
    minimizers = mix64(np.concatenate(minimizers))

    window_ends = np.maximum(texts.offsets[:-1], texts.offsets[1:] - length + 1)
    bounds = distinct(np.concatenate([run_starts, texts.offsets, window_ends]))
    rows = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    max_width = min(grams_per_window, MAX_WIDTH)
    segment_counts = -(-np.diff(bounds) // max_width) * (
        bounds[:-1] < window_ends[rows]
    )
    run_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = bounds[run_ids] + max_width * concat_ranges(0, segment_counts)
    widths = np.minimum(bounds[run_ids + 1] - starts, max_width)
    return Segments(
        starts,
        widths,
        rows[run_ids],
        minimizers[np.searchsorted(run_starts, starts, "right") - 1],
    )


def _compare_adjacent(
    loads: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign run ids to adjacent equal windows and flag those whose run has a smaller doc id."""
    is_run_start = np.zeros(len(starts), bool)
    for offset in range(0, length, 8):
        is_run_start |= run_start_mask(
            loads[starts + offset] & LOW_BYTE_MASKS[min(8, length - offset)]
        )
    run_ids = np.cumsum(is_run_start) - 1
    return (
        run_ids,
        ids > np.minimum.reduceat(ids, np.flatnonzero(is_run_start))[run_ids],
    )


def _flag_duplicate_windows(segments: pa.Table, length: int) -> pa.Table:
    """Return a bitmask per segment marking windows also found in a document with a smaller id."""
    keys, offsets = from_list_array(segments["keys"])
    ids = from_list_array(segments["ids"])[0]
    widths = from_list_array(segments["widths"])[0].astype(np.int64)
    texts = Texts.of(segments["text"])
    starts = lengths_to_offsets(widths + length - 1)
    loads = texts.eight_bytes()
    duplicate_masks = np.zeros(len(keys), np.int64)
    order = fast_argsort(keys)
    key_offsets = run_offsets(run_start_mask(keys[order]))
    for block in iter_row_blocks(
        lengths_to_offsets(widths[order] + length)[key_offsets], CACHED_BYTES
    ):
        block_segments = order[key_offsets[block.start] : key_offsets[block.stop]]
        sizes = widths[block_segments] + length
        bounds = lengths_to_offsets(sizes)
        symbols = (
            texts.data.take(
                concat_ranges(starts[block_segments], sizes), mode="clip"
            ).astype(np.int64)
            + 1
        )
        # A unique separator after each segment limits the recursion to a few levels.
        symbols[bounds[1:] - 1] = 257 + np.arange(len(block_segments))
        is_window_start = np.zeros(len(symbols), bool)
        is_window_start[concat_ranges(bounds[:-1], widths[block_segments])] = True
        suffixes = suffix_array(symbols)
        suffixes = suffixes[np.flatnonzero(is_window_start[suffixes])]
        local_indices = offsets_to_row_indices(bounds)[suffixes]
        segment_indices = block_segments[local_indices]
        positions = suffixes - bounds[local_indices]
        _, is_duplicate = _compare_adjacent(
            loads, starts[segment_indices] + positions, ids[segment_indices], length
        )
        np.add.at(
            duplicate_masks, segment_indices, is_duplicate.astype(np.int64) << positions
        )
    return build_responses(segments, duplicate_masks, offsets)


def _remove_spans(
    texts: Texts, starts: np.ndarray, rows: np.ndarray, length: int
) -> dict:
    """Merge windows into spans and remove them. A gap per row prevents merging across texts."""
    starts, ends = merge_spans(starts + rows, starts + rows + length)
    text_starts = texts.offsets + np.arange(len(texts) + 1)
    offsets = np.searchsorted(starts, text_starts)
    rows = offsets_to_row_indices(offsets)
    n_bytes = np.diff(texts.offsets)
    n_removed = row_sums(ends - starts, offsets)
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[concat_ranges(starts - rows, ends - starts)] = False
    spans = to_struct_array(
        start=starts - text_starts[rows], end=ends - text_starts[rows]
    )
    return {
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "spans": to_list_array(spans, offsets),
        "kept": Texts(
            texts.data[keep_mask].tobytes(), lengths_to_offsets(n_bytes - n_removed)
        ).to_arrow(),
    }
