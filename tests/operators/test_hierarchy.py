import random
from collections import Counter

import pytest

from tallyframe.operators.hierarchy import roll_up
from tests.helpers import index_by_key, make_df


def compute_expected_rollup(parents: dict, weights: dict) -> dict:
    totals = Counter()
    for start, weight in weights.items():
        seen, node = set(), start
        while node is not None and node not in seen:
            seen.add(node)
            totals[node] += weight
            node = parents[node]
    return dict(totals)


def make_cycle(start_id: int, size: int) -> dict:
    return {start_id + n: start_id + (n + 1) % size for n in range(size)}


HIERARCHY_CASES = {
    "deep chain": {n: n - 1 if n else None for n in range(300)},
    "long cycle": make_cycle(0, 37),
    "cycles and a tail": make_cycle(0, 2)
    | make_cycle(2, 1)
    | make_cycle(3, 8)
    | {n: n - 1 for n in range(11, 40)},
    "random": {n: random.Random(n).choice([None, 0, *range(120)]) for n in range(120)},
}


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_rollup_matches_ancestor_traversal(spark, shape):
    parents = HIERARCHY_CASES[shape]
    weights = {node: node % 7 - 2 for node in parents}
    records = [(node, parent, weights[node]) for node, parent in parents.items()]
    nodes_df = make_df(
        spark, "id BIGINT, parent BIGINT, weight BIGINT", records
    ).coalesce(2)
    totals_df = roll_up(nodes_df, "id", "parent", ["weight"])
    assert index_by_key(totals_df, "id", "weight") == compute_expected_rollup(
        parents, weights
    )
