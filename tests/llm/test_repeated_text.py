import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyframe.llm.repeated_text import remove_repeated_text
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, mutate_text, generate_text


def brute_force(rows, length=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, raw in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(raw) - length + 1):
            first_doc_by_ngram.setdefault(raw[offset : offset + length], doc_id)
    for doc_id, raw in encoded_docs:
        removal_mask, rank = bytearray(len(raw)), math.inf if doc_id is None else doc_id
        for offset in range(len(raw) - length + 1):
            if first_doc_by_ngram.get(raw[offset : offset + length], math.inf) < rank:
                removal_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        yield doc_id, len(raw), sum(removal_mask), spans, retained_bytes


def collect_removals(df, **options):
    rows = remove_repeated_text(df, **options).collect()
    return [(*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in rows]


def test_removes_only_repeats_of_at_least_50_bytes(spark):
    shared = "0123456789" * 4 + "abcdefghé"
    rows = [
        (2, f"<{shared}>"),
        (1, shared),
        (3, f"({shared[1:]})"),
        (4, shared[:25]),
        (5, shared[25:]),
    ]
    actual = {
        row[0]: row[2:]
        for row in collect_removals(
            documents(spark, rows).withColumn("shard", F.lit(1))
        )
    }
    assert actual[2] == (50, [(1, 51)], b"<>")
    assert [actual[doc_id][0] for doc_id in (1, 3, 4, 5)] == [0, 0, 0, 0]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"hot_count": 3, "shard_bytes": 9000},
        {"length": 7, "hot_count": 9, "shard_bytes": 20_000},
    ],
)
def test_matches_brute_force(spark, options):
    base = generate_text("base", 200)
    boilerplate = generate_text("notice", 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *(mutate_text(base, seed, seed) for seed in range(8)),
        *(
            f"{generate_text(seed, 30)} {boilerplate} {generate_text(-seed, 9)}"
            for seed in range(1, 40)
        ),
        *[base] * 5,
        *("ab" * 400, "ba" * 300, "é" * 200, "é" * 25, generate_text("twice", 40) * 2),
        generate_text("long", 20_000) + boilerplate,
    ]
    random.Random(1).shuffle(texts)
    same_id_text = generate_text("own", 30)
    rows = [
        *enumerate(texts, -5),
        (None, base),
        (2**40, same_id_text),
        (2**40, same_id_text),
    ]
    expected = brute_force(rows, options.get("length", 50))
    assert_same_rows(collect_removals(documents(spark, rows), **options), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_text(spark, rows):
    assert_same_rows(collect_removals(documents(spark, rows)), brute_force(rows))
