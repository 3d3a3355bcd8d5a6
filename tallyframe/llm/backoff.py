"""Stupid Backoff language model scoring (Brants et al., 2007).

Every document is exploded into its n-grams. For each order, the n-grams are counted in a
hash-partitioned table and the counts are joined back to them. Log scores are then summed per
document. N-gram counts are never pruned, broadcast or collected to the driver.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import offsets_to_row_indices, concat_ranges, row_counts
from tallyframe.llm.frames import stage
from tallyframe.llm.shards import (
    SHARD_BYTES,
    Occurrences,
    corpus_counts,
    pack_shards,
    map_shards_with_responses,
)
from tallyframe.llm.texts import Texts, window_hashes
from tallyframe.sources.workspace import create_scratch_folder

SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unknown long, log10_score double"
)


class HashedWords:
    """Word hashes for the documents in a shard."""

    def __init__(self, documents: pa.Table) -> None:
        texts = Texts.of(documents["text"]).lowered()
        words = texts.runs()
        self.hashes = texts.hashes(words)
        self.offsets = words.offsets
        self.rows = offsets_to_row_indices(words.offsets)
        self.learnt = documents["learnt"].to_numpy()[self.rows]

    def ngrams(self, order: int) -> Occurrences:
        """Return the hashed n-gram ending at each word."""
        return Occurrences(
            window_hashes(self.hashes, self.offsets, order), self.rows, self.learnt
        )


def backoff_scores(
    documents: DataFrame,
    training_filter: Column | None = None,
    order: int = 3,
    discount: float = 0.4,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return leave-one-out scores (`SCORES_SCHEMA` plus `perplexity`) for each input row.

    The model is trained on rows matching `training_filter` (all by default). A row's own n-grams
    are excluded when scoring it; otherwise it would never back off. Text is split on ASCII
    whitespace and A-Z is lowercased. N-grams are compared by 63-bit hashes.

    A word scores count(context, word) / count(context) with up to `order - 1` words of context.
    If that is zero, it scores `discount` times its score with one less word of context, down to
    its relative frequency among all N training words. An out-of-vocabulary word backs off once
    more, to 1 / N, with N at least 1.

    Null and blank texts have no words, a score of 0 and null perplexity. Duplicate rows are
    counted separately, so they raise each other's scores. Rows with null ids are preserved, and
    other columns are ignored.
    """
    is_training = (
        F.lit(True)
        if training_filter is None
        else F.coalesce(training_filter, F.lit(False))
    )
    input_df = documents.select(
        F.col("doc_id").cast("long"), "text", is_training.alias("learnt")
    )
    with create_scratch_folder(documents.sparkSession) as scratch:
        shards = pack_shards(input_df, scratch, shard_bytes)
        # Run the largest shuffle (the highest order) first, while disk usage is lowest.
        ngram_counts = [
            stage(
                corpus_counts(shards, partial(_extract_ngrams, n)),
                scratch,
                compression="zstd",
            )
            for n in range(order, 0, -1)
        ][::-1]
        total = ngram_counts[0].agg(F.sum("contributed")).first()[0] or 0
        scores_df = stage(
            map_shards_with_responses(
                shards,
                ngram_counts,
                partial(_score_shard, total, discount),
                SCORES_SCHEMA,
            )
        )
    perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    return scores_df.withColumn("perplexity", perplexity)


def _extract_ngrams(order: int, documents: pa.Table) -> Occurrences:
    return HashedWords(documents).ngrams(order)


def _score_shard(
    total: int, discount: float, shard: int, documents: pa.Table, *answers: np.ndarray
) -> pa.Table:
    words = HashedWords(documents)
    n_words = np.diff(words.offsets)
    max_order = np.minimum(concat_ranges(1, n_words), len(answers))
    context_counts = np.maximum(1, total - n_words[words.rows] * words.learnt)
    relative_freq = 1 / context_counts
    matched_order = np.zeros(len(max_order), np.int64)
    for order, corpus_totals in enumerate(answers, 1):
        _, counts = words.ngrams(order).look_up(corpus_totals)
        hits = np.flatnonzero((counts > 0) & (max_order >= order))
        relative_freq[hits], matched_order[hits] = (
            counts[hits] / context_counts[hits],
            order,
        )
        context_counts = np.roll(counts, 1)
    log_scores = np.log10(relative_freq) + (max_order - matched_order) * np.log10(
        discount
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": n_words,
            "n_backed_off": row_counts(matched_order < max_order, words.offsets),
            "n_unknown": row_counts(matched_order == 0, words.offsets),
            "log10_score": np.bincount(words.rows, log_scores, len(n_words)).astype(
                float
            ),
        }
    )
