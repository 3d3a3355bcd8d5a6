"""Detect and remove benchmark contamination in training documents.

Each task builds a word-level FM-index over one shard of documents at a time, runs a backward search
for every benchmark window, locates the matches and merges them into removal spans. Words are
compared exactly, and the documents are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import (
    merge_spans,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
    to_struct_array,
)
from tallyframe.llm.fm_index import FmIndex
from tallyframe.llm.frames import Columns, annotate, stage
from tallyframe.llm.texts import Texts, byte_class
from tallyframe.sources.workspace import create_scratch_folder

WORD_BYTE_CLASS = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
END_OF_TEXT, FIRST_WORD = 1, 2
SPANS_TYPE = "array<struct<start:long, end:long, first_word:long, n_words:long>>"
FINDINGS_SCHEMA = f"n_words long, n_hit long, items array<string>, spans {SPANS_TYPE}"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    shard_bytes: int = 1 << 20,
    benchmark_bytes: int = 16 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, matched benchmark `items` and removal `spans` to every row.

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters. Each
    `benchmark` item (`item_id`, `text`) is split into sliding windows of `window_size` words; a
    shorter item forms a single window. `n_hit` counts the words covered by a matching window.
    Spans are maximal runs of matched words: (start, end) in code points, `first_word` and
    `n_words`. `items` holds distinct ids as sorted strings; an item with a null id still matches
    but is not listed.

    The benchmark is broadcast in chunks of about `benchmark_bytes`, with one scan per chunk.
    Null and empty texts have no words, and a text longer than `shard_bytes` gets its own shard.
    Rows are processed independently, so duplicates are preserved. Existing columns with any of
    the four output names are overwritten.
    """
    spark = documents.sparkSession
    findings = documents.withColumns(
        {"items": F.array().cast("array<string>"), "spans": F.array().cast(SPANS_TYPE)}
    )
    phrases_broadcast = previous_scratch = None
    for chunk in _partition_benchmark(benchmark, benchmark_bytes):
        if phrases_broadcast is not None:
            scratch = create_scratch_folder(spark)
            findings = stage(findings, scratch)
            phrases_broadcast.destroy()
            if previous_scratch:
                previous_scratch.remove()
            previous_scratch = scratch
        phrases_broadcast = spark.sparkContext.broadcast(
            _extract_phrases(chunk, window_size)
        )
        search = partial(_search_shard, phrases_broadcast)
        findings = annotate(
            findings, ["text", "items", "spans"], FINDINGS_SCHEMA, search, shard_bytes
        )
    return findings


def remove_contamination(findings: DataFrame) -> DataFrame:
    """Remove the spans reported by `find_contamination` from `text`. Null text stays null."""
    text, spans = F.col("text"), F.col("spans")
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    clean_parts = F.zip_with(
        starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
    )
    return findings.withColumn(
        "text", F.when(text.isNotNull(), F.array_join(clean_parts, ""))
    )


def _partition_benchmark(benchmark: DataFrame, target_bytes: int) -> Iterator[pa.Table]:
    """Hash items into buckets and pack them into one or more chunks of about `target_bytes`."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    items = items.distinct()
    total_bytes = F.sum(F.octet_length("text") + 16)
    n_buckets = 16 * (items.agg(total_bytes).first()[0] or 0) // target_bytes + 1
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_buckets))
    first_bucket = chunk_bytes = 0
    for bucket_id, bucket_bytes in sorted(
        items.groupBy(bucket).agg(total_bytes).collect()
    ):
        if chunk_bytes and chunk_bytes + bucket_bytes > target_bytes:
            yield items.filter(bucket.between(first_bucket, bucket_id - 1)).toArrow()
            first_bucket, chunk_bytes = bucket_id, 0
        chunk_bytes += bucket_bytes
    yield items.filter(bucket >= first_bucket).toArrow()


def _extract_phrases(items: pa.Table, window_size: int) -> dict:
    texts = Texts.of(items["text"]).lowered()
    words = texts.runs(WORD_BYTE_CLASS)
    n_words = np.diff(words.offsets)
    n_windows = np.where(n_words > 0, np.maximum(1, n_words - window_size + 1), 0)
    return {
        "words": texts.strings(words).dictionary_encode(),
        "starts": concat_ranges(words.offsets[:-1], n_windows),
        "lengths": np.repeat(np.minimum(n_words, window_size), n_windows),
        "items": np.repeat(np.arange(len(texts)), n_windows),
        "ids": items["item_id"].to_pylist(),
    }


def _search_shard(
    shared: Broadcast, texts: Texts, items: pa.Array, spans: pa.Array
) -> Columns:
    """Merge matches for one benchmark chunk into the `items` and `spans` from previous chunks."""
    phrases, texts = shared.value, texts.lowered()
    words = texts.runs(WORD_BYTE_CLASS)
    encoded = texts.strings(words).dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy() + FIRST_WORD, words.offsets[1:], END_OF_TEXT
    )
    text_starts = words.offsets + np.arange(len(texts) + 1)
    index = FmIndex(symbols)
    row_by_position = offsets_to_row_indices(text_starts)

    vocab_ids = pc.index_in(phrases["words"].dictionary, encoded.dictionary).fill_null(
        -FIRST_WORD
    )
    query_symbols = (vocab_ids.to_numpy() + FIRST_WORD)[
        phrases["words"].indices.to_numpy()
    ]
    low, counts = index.search(query_symbols, phrases["starts"], phrases["lengths"])
    matched_phrases = np.flatnonzero(counts)
    # Identical phrases share a suffix range, so deduplicate them to locate each range only once.
    matches, match_by_phrase = np.unique(
        np.stack([low, counts, phrases["lengths"]])[:, matched_phrases],
        axis=1,
        return_inverse=True,
    )
    low, counts, lengths = matches
    starts = index.locate(concat_ranges(low, counts))
    match_ids = np.repeat(np.arange(len(low)), counts)

    item_ids_by_match = [set() for _ in low]
    for match_id, item_index in zip(
        match_by_phrase.ravel(), phrases["items"][matched_phrases]
    ):
        item_ids_by_match[match_id].add(phrases["ids"][item_index])
    item_ids_by_row = [set(previous_ids) for previous_ids in items.to_pylist()]
    for row_match_key in np.unique(
        row_by_position[starts] * len(low) + match_ids
    ).tolist():
        item_ids_by_row[row_match_key // len(low)] |= item_ids_by_match[
            row_match_key % len(low)
        ]

    previous_spans = spans.flatten()
    previous_starts = text_starts[
        np.repeat(np.arange(len(texts)), spans.value_lengths())
    ]
    previous_starts += previous_spans.field("first_word").to_numpy()
    starts, ends = merge_spans(
        np.append(starts, previous_starts),
        np.append(
            starts + lengths[match_ids],
            previous_starts + previous_spans.field("n_words").to_numpy(),
        ),
    )
    rows = row_by_position[starts]
    offsets = np.searchsorted(starts, text_starts)
    removal_spans = to_struct_array(
        start=texts.code_points(rows, words.starts[starts - rows]),
        end=texts.code_points(rows, words.ends[ends - rows - 1]),
        first_word=starts - text_starts[rows],
        n_words=ends - starts,
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": row_sums(ends - starts, offsets),
        "items": pa.array(
            [sorted(ids - {None}) for ids in item_ids_by_row], pa.list_(pa.string())
        ),
        "spans": to_list_array(removal_spans, offsets),
    }
