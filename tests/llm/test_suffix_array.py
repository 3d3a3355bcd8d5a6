import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm.arrays import concat_ranges
from tallyframe.llm.fm_index import FmIndex
from tallyframe.llm.suffix_array import suffix_array

SEQUENCES = st.lists(st.integers(1, 3), min_size=1, max_size=80)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=80), st.sampled_from([1, 10**6, 10**9]))
def test_suffixes_are_sorted_for_small_and_large_alphabets(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@settings(deadline=None)
@given(SEQUENCES, st.lists(st.integers(0, 3), min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(symbols, pattern):
    index = FmIndex(np.array(symbols))
    encoded_pattern = np.array(
        [symbol if symbol in symbols else 0 for symbol in pattern]
    )
    low, count = index.search(encoded_pattern, np.array([0]), np.array([len(pattern)]))
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(concat_ranges(low, count))) == expected
