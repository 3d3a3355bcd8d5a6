import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyframe.llm.frames import stage
from tests.helpers import make_arrow_table, values
from tests.llm.corpus import mutate_text, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, n_chars long, score string, spans string, document string"
QUESTION = generate_text("question", 30)


def write_corpus(data_dir, texts):
    rows = [
        (doc_id, text, len(text) if text else None, "a", None, "c")
        for doc_id, text in texts
    ]
    tables = {
        "documents": make_arrow_table(DOCUMENT_SCHEMA, rows),
        "labels": make_arrow_table(
            "doc_id long, quality int", [(n, int(n >= 20)) for n in range(70)]
        ),
        "benchmark": make_arrow_table("item_id long, text string", [(1, QUESTION)]),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_cleans_documents_and_preserves_schema(spark, tmp_path):
    # The password is fake, and the first 20 texts are deliberately corrupted.
    texts = [
        *((n, generate_text(n, 100).replace(" ", "### ")) for n in range(20)),
        *((n, generate_text(n, 100)) for n in range(20, 60)),
        *((n, None if n % 2 else "") for n in range(60, 70)),
        (100, mutate_text(generate_text(20, 100), 0, 1)),
        (101, f"{generate_text(101, 100)} {QUESTION}"),
        (102, f"{generate_text(102, 200)} password=hunter2000"),
        *[(103, generate_text(103, 8000))] * 2,
        (None, generate_text(104, 100)),
    ]
    data_dir = write_corpus(tmp_path, texts)
    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids_by_stage = []
    for _, step in corpus_pipeline.STAGES[:-1]:
        input_ids = set(values(docs_df, "doc_id"))
        docs_df = stage(step(spark, docs_df, data_dir))
        assert docs_df.dtypes == original_df.dtypes
        dropped_ids_by_stage.append(input_ids - set(values(docs_df, "doc_id")))
    assert dropped_ids_by_stage == [set(range(20)), {100}, {101}, set()]
    assert values(docs_df, "doc_id").count(103) == 1
    redacted_text = f"{generate_text(102, 200)} password=[SECRET]"
    assert values(docs_df.exceptAll(original_df)) == [
        (102, redacted_text, len(redacted_text), "a", None, "c")
    ]
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert values(tokens_df, "restores") == [True] * (len(texts) - 23)


@pytest.mark.parametrize("texts", [[], [(30, None)]])
def test_pipeline_handles_corpus_without_text(spark, tmp_path, texts):
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, texts))
    assert values(tokens_df, "n_tokens") == [0] * len(texts)
