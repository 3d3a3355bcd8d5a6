from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.llm.decontamination import remove_contamination, find_contamination
from tests.helpers import assert_same_rows, make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text, WORD_PATTERN)
        for start in range(max(1, len(tokens) - 9) if tokens else 0):
            ngram_index[tuple(tokens[start : start + 10])].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens = words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids.update(item_ids)
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items).coalesce(1)


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 500, "benchmark_bytes": 600}])
def test_matches_brute_force(spark, options):
    first_text = generate_text("first", 40)
    second_text = generate_text("second", 25)
    items = [
        (2, first_text),
        (10, first_text),
        (3, second_text),
        (3, second_text),
        (4, "Same, same"),
        (5, "?!"),
    ]
    items += [(6, None), (None, "x"), (7, "la " * 12), (8, "É é ü")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 20)} {mutate_text(first_text, seed, seed)}-{second_text.upper()}"
            for seed in range(6)
        ),
        *(" ".join(first_text.split()[:count]) for count in (9, 10)),
        *(
            "la " * 5,
            "la " * 5,
            "la " * 300,
            generate_text("long", 30_000) + " " + second_text,
        ),
    ]
    rows = [*enumerate(texts), (None, first_text), (3, "x")]
    docs_df = documents(spark, rows).withColumn("items", F.lit(1))
    contamination_df = find_contamination(docs_df, benchmark(spark, items), **options)
    assert_same_rows(
        values(contamination_df, "doc_id", "n_words", "n_hit", "items"),
        brute_force(rows, items),
    )


def test_removes_spans_by_code_point_offset(spark):
    docs_df = documents(
        spark, enumerate(["Ça va: Two, words two words! é", "clean", None])
    )
    contamination_df = find_contamination(docs_df, benchmark(spark, [(1, "two words")]))
    assert values(remove_contamination(contamination_df), "text") == [
        "Ça va: ! é",
        "clean",
        None,
    ]


def test_empty_tables(spark):
    empty_benchmark_df = benchmark(spark, [])
    benchmark_df = benchmark(spark, [(1, "a")])
    assert values(
        find_contamination(documents(spark, [(1, "a")]), empty_benchmark_df), "n_hit"
    ) == [0]
    assert values(
        find_contamination(documents(spark, [(1, None)]), benchmark_df), "n_hit"
    ) == [0]
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
