import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import near_duplicates
from tallyframe.llm.components import connected_components
from tallyframe.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.helpers import assert_same_rows, index_by_key, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    words,
)


def brute_force(rows, shingle_size):
    def build_shingles(text):
        tokens = words(text)
        starts = range(max(1, len(tokens) - shingle_size + 1))
        return {tuple(tokens[start : start + shingle_size]) for start in starts} - {()}

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None], 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            min_id, max_id = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return [
        (doc_id, len(shingles), clusters[doc_id], clusters[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_clusters_handle_exact_threshold_transitive_matches_and_edge_cases(spark):
    rows = [
        (1, make_numbered_words(0, 83)),
        (2, make_numbered_words(0, 103)),
        (3, make_numbered_words(0, 128).upper()),
        (4, make_numbered_words(0, 66)),
        (5, "two words"),
        (6, " Two\nwords"),
        (6, " Two\nwords"),
        (7, None),
        (8, " "),
        (None, "two words"),
    ]
    docs_df = documents(spark, rows).withColumn("parent", F.lit(0))
    assert_same_rows(
        find_duplicate_clusters(
            docs_df, NearDuplicateConfig(shingle_words=4)
        ).collect(),
        [
            (1, 80, 1, True),
            (2, 100, 1, False),
            (3, 125, 1, False),
            (4, 63, 4, True),
            (5, 1, 5, True),
            (6, 1, 5, False),
            (6, 1, 5, False),
            (7, 0, 7, True),
            (8, 0, 8, True),
            (None, 1, None, True),
        ],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    expected_rows = [
        (1, "two words"),
        (1, "other words"),
        (3, None),
        (4, "alone"),
        *[(None, "x")] * 2,
    ]
    duplicate_rows = [(1, "two words"), (2, "Two words"), (2, "Two words"), (3, None)]
    docs_df = documents(spark, expected_rows + duplicate_rows).select(
        F.create_map(F.lit("a"), F.lit(1)).alias("listed"), "text", "doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        [(row.doc_id, row.text) for row in deduplicated_df.collect()], expected_rows
    )


def make_near_duplicate_corpus():
    base_text = generate_text("base", 150)
    other_text = generate_text("other", 90)
    shared_passage = generate_text("passage", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(mutate_text(base_text, seed, seed % 6) for seed in range(70)),
        *(mutate_text(other_text, seed, 1) for seed in range(25)),
        *(f"{shared_passage} {generate_text(seed, 4 + seed)}" for seed in range(50)),
        *(mutate_text(generate_text("long", 20_000), seed, 100) for seed in range(2)),
    ]
    random.Random(2).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "search",
    [
        NearDuplicateConfig(),
        NearDuplicateConfig(leaf_size=8, max_depth=3, recall=0.99999),
    ],
)
def test_matches_brute_force(spark, search):
    rows = make_near_duplicate_corpus()
    assert_same_rows(
        find_duplicate_clusters(documents(spark, rows), search).collect(),
        brute_force(rows, 5),
    )


def test_forest_search_finds_all_duplicates_without_first_pass(spark, monkeypatch):
    original_first_pass = near_duplicates._first_pass_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_first_pass_tiles",
        lambda *args: original_first_pass(*args).limit(0),
    )
    rows = make_near_duplicate_corpus()
    config = NearDuplicateConfig(
        leaf_size=12, max_depth=3, recall=0.99999, cell_shingles=2000
    )
    assert_same_rows(
        find_duplicate_clusters(documents(spark, rows), config).collect(),
        brute_force(rows, 5),
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []


def test_tree_count_scales_with_target_recall():
    assert NearDuplicateConfig(max_depth=1, recall=0.999).trees == math.ceil(
        math.log(0.001, 1 - 0.8**2)
    )
    assert (
        NearDuplicateConfig(recall=0.9).trees
        < NearDuplicateConfig().trees
        < NearDuplicateConfig(recall=0.9999).trees
    )
    assert NearDuplicateConfig(threshold=1.0).trees == 1


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 200)),
    ]
    edges_df = make_df(
        spark, "child long, parent long", [sorted(edge)[::-1] for edge in edges]
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert index_by_key(connected_components(edges_df), "child", "parent") == expected
