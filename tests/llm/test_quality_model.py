import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm.attention import forward, gradients, train
from tallyframe.llm.quality_model import fit_quality_model, score_quality
from tests.helpers import make_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABEL_SCHEMA = "doc_id long, label int"


def make_corrupted_text(seed):
    """Generate text with one deliberately corrupted passage."""
    return f"{generate_text(seed, 320)} {generate_text(-seed, 64).replace(' ', '$$ ')} {generate_text(seed + 999, 256)}"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(9, 4))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([0, 1, 1])
    network = train(features, offsets, labels, steps=5, width=4)

    def compute_loss():
        scores = forward(network, features, offsets).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for param, grad in zip(network, gradients(network, features, offsets, labels)):
        base_loss = compute_loss()
        param.flat[0] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            grad.flat[0], abs=1e-6
        )


def test_training_learns_from_end_of_large_bag():
    features = np.zeros((200_002, 1))
    offsets = np.array([0, 2, 200_002])
    features[-20_000:] = 3
    network = train(features, offsets, np.array([1, 0]), steps=100, bags_per_step=8)
    small_bag_score, large_bag_score = forward(network, features, offsets).scores
    assert small_bag_score > 0.9 and large_bag_score < 0.1


def test_attention_locates_corrupted_passage_in_held_out_documents(spark):
    rows = [
        (seed, make_corrupted_text(seed) if seed % 2 else generate_text(seed, 640))
        for seed in range(1, 121)
    ]
    labels = [(seed, 1 - seed % 2) for seed in range(1, 81)]
    labels += [(1, 1), (2, 1), (90, None), (None, 0)]
    docs_df = documents(spark, rows)
    network = fit_quality_model(
        docs_df, make_df(spark, LABEL_SCHEMA, labels), 70, max_passages=600
    )
    for row in score_quality(docs_df.filter("doc_id > 80"), network).collect():
        assert (row.score >= 0.5, row.n_passages) == (row.doc_id % 2 == 0, 10)
        assert row.doc_id % 2 == 0 or "$$" in row.text[row.focus_start : row.focus_end]

    edge_cases_df = documents(
        spark, ((None, text) for text in [*EDGE_CASE_TEXTS, generate_text(0, 100_000)])
    )
    scores = values(
        score_quality(edge_cases_df.withColumn("score", F.lit("high")), network),
        "score",
    )
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_scores_default_to_one_half_without_labels(spark):
    empty_df = documents(spark, [])
    network = fit_quality_model(empty_df, make_df(spark, LABEL_SCHEMA, []))
    scores_df = score_quality(documents(spark, [(1, "a"), (2, None)]), network)
    assert values(scores_df, "score") == [0.5, 0.5]
    assert score_quality(empty_df, network).collect() == []
