"""A multiple-instance quality classifier that learns passage weights from document labels.

A document is a bag of passages. Each passage is encoded as character, word-length, vocabulary and
repetition features; gated attention weights the passages, and their weighted mean is scored.
Scores depend only on the text.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import (
    combine_hashes,
    frequencies,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tallyframe.llm.attention import AttentionNetwork, forward, train
from tallyframe.llm.frames import Columns, annotate, stage, iter_text_blocks
from tallyframe.llm.texts import ByteSpans, Texts, window_hashes
from tallyframe.sources.workspace import create_scratch_folder

PASSAGE_WORDS = 64
# Characters in the same class share a histogram bin. All other bytes map to class 0.
CHARACTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    *string.punctuation,
)
CLASS_BY_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES, 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
CLASSES = len(CHARACTER_CLASSES) + 1
LENGTHS = 16
WORD_BUCKETS = 32
REPETITIONS = 4
NUM_FEATURES = CLASSES + LENGTHS + WORD_BUCKETS + REPETITIONS + 1


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_passages: int = 150_000,
) -> AttentionNetwork:
    """Train the quality classifier on `labels` (`doc_id`, `label` 0 or 1).

    The network is fitted on a sample, selected by id hash, of at most `max_documents` labelled
    documents and `max_passages` passages; documents are never truncated. Null labels and ids with
    conflicting labels are skipped. With no labels, every document scores 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    bags = labelled.select(
        F.xxhash64("doc_id").alias("lot"), "label", "text"
    ).mapInArrow(_encode_bags, "lot long, label double, features binary")
    with create_scratch_folder(documents.sparkSession) as scratch:
        bags = stage(
            bags.groupBy("lot", "label").agg(F.max("features").alias("features")),
            scratch,
        )
        remaining_bytes, excluded_hashes = max_passages * NUM_FEATURES * 2, []
        for id_hash, n_bytes in sorted(
            bags.select("lot", F.length("features")).collect()
        ):
            if n_bytes <= remaining_bytes:
                remaining_bytes -= n_bytes
            else:
                excluded_hashes.append(id_hash)
        sample = sorted(bags.filter(~F.col("lot").isin(excluded_hashes)).collect())
    features = np.frombuffer(b"".join(bag.features for bag in sample), np.float16)
    bag_sizes = np.array(
        [len(bag.features) // (2 * NUM_FEATURES) for bag in sample], np.int64
    )
    targets = np.array([bag.label for bag in sample])
    return train(
        features.reshape(-1, NUM_FEATURES).astype(np.float32),
        lengths_to_offsets(bag_sizes),
        targets,
    )


def score_quality(documents: DataFrame, network: AttentionNetwork) -> DataFrame:
    """Add a quality `score` from 0 to 1, `n_passages`, `focus_start` and `focus_end` to each row.

    `focus_start` and `focus_end` are the code point offsets of the passage with the highest
    attention weight, or the first such passage on a tie. A null or blank text counts as one passage
    with no words; long texts are scored without truncation. Duplicate rows get the same score, and
    existing columns with these four names are replaced.
    """

    def score_texts(texts: Texts) -> Columns:
        passages, features = _encode_passages(texts)
        result = forward(network, features, passages.offsets)
        weight_order = np.lexsort(
            (-result.weights, offsets_to_row_indices(passages.offsets))
        )
        top_passages = weight_order[passages.offsets[:-1]]
        rows = np.arange(len(texts))
        return {
            "score": result.scores.round(9),
            "n_passages": np.diff(passages.offsets),
            "focus_start": texts.code_points(rows, passages.starts[top_passages]),
            "focus_end": texts.code_points(rows, passages.ends[top_passages]),
        }

    schema = "score double, n_passages long, focus_start long, focus_end long"
    return annotate(documents, ["text"], schema, score_texts)


def _encode_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            passages, features = _encode_passages(Texts.of(batch["text"][block]))
            packed = Texts(
                features.astype(np.float16).tobytes(),
                passages.offsets * NUM_FEATURES * 2,
            )
            yield batch[block].drop_columns("text").append_column(
                "features", packed.to_arrow()
            )


def _encode_passages(texts: Texts) -> tuple[ByteSpans, np.ndarray]:
    """Split the texts into passages of nearly equal word count and extract features for each."""
    words = texts.runs()
    n_words = np.diff(words.offsets)
    row_ids = offsets_to_row_indices(words.offsets)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    offsets = lengths_to_offsets(n_passages)
    word_positions = concat_ranges(0, n_words)
    passage_ids = (
        offsets[row_ids] + word_positions * n_passages[row_ids] // n_words[row_ids]
    )
    total_passages = offsets[-1]
    starts = np.append(words.starts, 0)[
        np.searchsorted(passage_ids, np.arange(total_passages))
    ]
    starts[offsets[:-1]] = texts.offsets[:-1]
    bounds = np.append(starts, len(texts.raw))

    def compute_bin_fractions(
        group_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            group_ids * n_bins + bin_ids, minlength=total_passages * n_bins
        ).reshape(total_passages, n_bins)
        return counts / np.maximum(1, counts.sum(1, keepdims=True))

    hashes = texts.lowered().hashes(words)
    repetition_flags = (
        (hashes == np.roll(hashes, 1)) & (word_positions > 0),
        frequencies(combine_hashes(passage_ids, hashes)) > 1,
        frequencies(
            combine_hashes(passage_ids, window_hashes(hashes, words.offsets, 2))
        )
        > 1,
        frequencies(combine_hashes(row_ids, window_hashes(hashes, words.offsets, 4)))
        > 1,
    )
    char_classes = np.frombuffer(texts.raw.translate(CLASS_BY_BYTE), np.uint8)
    features = np.column_stack(
        [
            3
            * np.sqrt(
                compute_bin_fractions(
                    offsets_to_row_indices(bounds), char_classes, CLASSES
                )
            ),
            compute_bin_fractions(
                passage_ids, np.minimum(words.ends - words.starts, LENGTHS) - 1, LENGTHS
            ),
            compute_bin_fractions(
                passage_ids, (hashes % WORD_BUCKETS).astype(np.int64), WORD_BUCKETS
            ),
            *(
                compute_bin_fractions(passage_ids, flags, 2)[:, 1]
                for flags in repetition_flags
            ),
            np.bincount(passage_ids, minlength=total_passages) / PASSAGE_WORDS,
        ]
    )
    return ByteSpans(starts, bounds[1:], offsets), features
