"""Tests for every query and pipeline stage, using sample, edge-case and empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyframe.llm import queries, sql
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, mutate_text, generate_text

SCHEMAS = {
    "documents": "doc_id long, text string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id string, text string",
    "labels": "doc_id long, quality int",
}
# Names that collide with the operators' own columns, plus two that need quoting.
CONFLICTING_COLUMNS = [
    *"count document id items kept label learnt listed lot n_hit n_words redacted".split(),
    *"score shard spans text_hash wanted".split(),
    "text.length",
    "two words",
]
SQL_QUERY_NAMES = [
    name.lower() for name in vars(sql) if name.isupper() and not name.startswith("_")
]


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory):
    story = generate_text("story", 120)
    question = generate_text("question", 14)
    # The email address and password are fake, and the symbols deliberately corrupt the text.
    texts = [
        *EDGE_CASE_TEXTS,
        story,
        story.upper(),
        mutate_text(story, 1, 1),
        f"{generate_text(1, 8000)} {question} {story}",
        f"{generate_text(2, 80)} ann@example.org password=hunter2000",
        generate_text(3, 80).replace(" ", " ### "),
        f"{generate_text(4, 12)}\n" * 9,
        "é" * 300,
    ]
    rows = [
        *enumerate(texts, -2),
        (5, story),
        (5, "other words"),
        (None, story),
        (2**62, story),
    ]
    page = (1, "https://example.org/", f"<nav>Home</nav><article><p>{story}</article>")
    return write_corpus(
        tmp_path_factory.mktemp("awkward_corpus"),
        documents=[(*row, None) for row in [*rows, (None, None)]],
        pages=[
            page,
            page,
            (None, None, None),
            (2, "", ""),
            (3, None, "<p><b>never closed <"),
        ],
        benchmark=[
            ("q", question),
            ("10", "Same, same"),
            (None, "x"),
            ("9", None),
            ("8", ""),
        ]
        * 2,
        labels=[
            (5, 1),
            (5, 1),
            (8, 1),
            (9, 1),
            (10, 0),
            (11, 0),
            (11, 1),
            (None, 0),
            (7, None),
        ],
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.mark.parametrize("corpus", ["sample_dir", "awkward_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_queries_match_reference_sql(spark, request, name, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), getattr(sql, name.upper()), data_dir
    )


@pytest.mark.parametrize("corpus", ["awkward_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    "query, table, key",
    [
        (queries.document_tokens, "documents", "doc_id"),
        (queries.page_texts, "pages", "page_id"),
        (queries.personal_data_spans, "documents", "doc_id"),
        (queries.secret_spans, "documents", "doc_id"),
        (queries.quality_scores, "documents", "doc_id"),
    ],
)
def test_queries_without_reference_sql_return_one_row_per_input(
    spark, request, query, table, key, corpus
):
    data_dir = request.getfixturevalue(corpus)
    output_rows = [row.asDict() for row in query(spark, data_dir).collect()]
    input_rows = read_rows(data_dir, table)
    assert_same_rows(
        [[row[key]] for row in output_rows], [[row[key]] for row in input_rows]
    )
    assert {name for row in output_rows for name in row if row[name] is None} <= {
        key,
        "url",
    }


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_extra_columns(spark, awkward_corpus, name, step):
    docs_df = spark.read.parquet(f"{awkward_corpus}/documents.parquet")
    result_df = step(spark, docs_df, awkward_corpus)
    assert result_df.dtypes == docs_df.dtypes
    assert {row[3:] for row in result_df.collect()} == {tuple(CONFLICTING_COLUMNS)}
