"""Compare production queries on the sample tables with brute-force reference implementations."""

import html
import re
import zlib
from hashlib import sha256

import pytest

from tallyframe.llm import queries
from tallyframe.llm.__main__ import main
from tests.helpers import assert_same_rows, index_by_key, read_rows, values
from tests.llm import (
    test_backoff,
    test_decontamination,
    test_near_duplicates,
    test_personal_data,
    test_pieces,
    test_quality_rules,
    test_repeated_text,
    test_secret_scan,
)


@pytest.fixture(scope="module")
def rows(sample_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def test_repeated_text_removals_match_brute_force(spark, sample_dir, rows):
    expected = [
        (*fields, len(spans), sha256(retained_bytes).hexdigest())
        for *fields, spans, retained_bytes in test_repeated_text.brute_force(rows)
    ]
    assert_same_rows(
        queries.repeated_text_removals(spark, sample_dir).collect(), expected
    )


def test_near_duplicate_classes_match_brute_force(spark, sample_dir, rows):
    result_df = queries.near_duplicate_classes(spark, sample_dir)
    assert_same_rows(result_df.collect(), test_near_duplicates.brute_force(rows, 4))


def test_language_model_scores_match_brute_force(spark, sample_dir, rows):
    result_df = queries.language_model_scores(spark, sample_dir).drop("perplexity")
    assert_same_rows(result_df.collect(), test_backoff.brute_force(rows))


def test_quality_verdicts_match_brute_force_and_labels(spark, sample_dir, rows):
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    expected = [
        (*row, row[1] < 50 or 2 * row[5] > row[1])
        for row in test_quality_rules.brute_force(rows)
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_document_tokens_match_reference_tokenizer(spark, sample_dir, rows):
    tokenizer = test_pieces.load_reference_tokenizer()
    result_df = queries.document_tokens(spark, sample_dir)
    expected = {doc_id: (tokenizer.encode(text), True) for doc_id, text in rows}
    assert index_by_key(result_df, "doc_id", "token_ids", "restores") == expected


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    assert (
        index_by_key(queries.page_texts(spark, sample_dir), "page_id", "text")
        == expected
    )


def test_benchmark_contamination_matches_brute_force(spark, sample_dir, rows):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), digest(item_ids), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in test_decontamination.brute_force(
            rows, items
        )
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).collect(), expected
    )


@pytest.mark.parametrize(
    "query, plain",
    [
        (queries.personal_data_spans, test_personal_data),
        (queries.secret_spans, test_secret_scan),
    ],
)
def test_span_reports_have_no_false_positives_on_prose(
    spark, sample_dir, rows, query, plain
):
    def build_expected_row(doc_id, text):
        spans = plain.brute_force(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in plain.PLAIN_RULES)
        return doc_id, *counts, digest(serialized_spans), ",".join(serialized_spans)

    assert_same_rows(
        query(spark, sample_dir).collect(), [build_expected_row(*row) for row in rows]
    )


def test_quality_scores_on_held_out_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    actual = values(
        queries.quality_scores(spark, sample_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _ in actual
    )
    correct = [
        labels[doc_id] == pred
        for doc_id, held_out, pred in actual
        if held_out and doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_cli_writes_query_output(spark, sample_dir, rows, tmp_path):
    main(
        [
            "quality_verdicts",
            "--data-dir",
            sample_dir,
            "--output-dir",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(rows)
