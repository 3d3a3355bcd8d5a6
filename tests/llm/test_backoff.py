import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.llm.backoff import backoff_scores
from tests.helpers import assert_same_rows, index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    words,
)


def brute_force(rows, order=3, is_training_doc=lambda doc_id: True):
    def count_ngrams(tokens):
        sizes = range(order + 1)
        return Counter(
            tuple(tokens[start : start + size])
            for start in range(len(tokens))
            for size in sizes[: len(tokens) - start + 1]
        )

    corpus_counts = Counter()
    for doc_id, text in rows:
        corpus_counts.update(
            count_ngrams(words(text) if is_training_doc(doc_id) else [])
        )
    for doc_id, text in rows:
        tokens, log10_score, n_backed_off, n_unknown = words(text), 0.0, 0, 0
        doc_counts = count_ngrams(tokens if is_training_doc(doc_id) else [])
        for end in range(1, len(tokens) + 1):
            ngram = tuple(tokens[max(0, end - order) : end])
            factor = 1.0
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, factor = ngram[1:], factor * 0.4
            count = corpus_counts[ngram] - doc_counts[ngram]
            context_count = corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
            log10_score += math.log10(
                factor * (count / context_count if ngram else 1 / max(1, count))
            )
            n_backed_off = n_backed_off + (factor < 1)
            n_unknown = n_unknown + (not ngram)
        yield doc_id, len(tokens), n_backed_off, n_unknown, log10_score


def test_matches_hand_computed_scores(spark):
    docs_df = documents(spark, [(1, "a b c a b d"), (2, "A b c b z"), (3, None)])
    scores_df = backoff_scores(
        docs_df.withColumn("learnt", F.lit("no")), F.col("doc_id") == 1
    )
    scores = index_by_key(scores_df, "doc_id", "log10_score", "perplexity")
    expected_score = (2 / 6) * (2 / 2) * (1 / 2) * (0.4**2 * 2 / 6) * (0.4**3 / 6)
    assert scores[2] == pytest.approx(
        (math.log10(expected_score), expected_score**-0.2)
    )
    assert scores[3] == (0.0, None)


@pytest.mark.parametrize("order", [1, 4])
def test_matches_brute_force(spark, order):
    base_text = generate_text("base", 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *(mutate_text(base_text, seed, 9) for seed in range(9)),
        "so " * 500,
        generate_text(1, 9000),
    ]
    rows = [*enumerate(texts), (None, base_text), (50, "only here"), (50, "only here")]
    scores_df = backoff_scores(documents(spark, rows), order=order, shard_bytes=3000)
    assert_same_rows(scores_df.drop("perplexity").collect(), brute_force(rows, order))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone")]])
def test_empty_and_single_document_corpora(spark, rows):
    scores_df = backoff_scores(documents(spark, rows), order=2)
    assert_same_rows(scores_df.drop("perplexity").collect(), brute_force(rows, 2))
