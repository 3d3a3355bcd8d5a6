"""Suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from tallyframe.llm.arrays import dense_ranks, fast_argsort


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of each suffix of a positive integer sequence, in ascending suffix order.

    Ranks the triples at the sampled positions (difference cover {1, 2} modulo 3). If any ranks tie,
    the rank sequence is sorted recursively. The suffixes at multiples of three are then merged in.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    num_mod0, num_mod2 = (size + 2) // 3, size // 3
    text = np.zeros(3 * num_mod0 + 3, np.int64)
    text[:size] = symbols
    base, rank_base = int(text.max()) + 1, size + 2
    pairs = text[:-1] * base + text[1:]
    if base * base * max(base, rank_base) >= 1 << 63:
        pairs = dense_ranks(pairs)[0]

    def take_every_third(
        values: np.ndarray, start: int, count: int = num_mod0
    ) -> np.ndarray:
        return values[start : start + 3 * count : 3]

    ranks, order = dense_ranks(
        np.concatenate(
            [
                take_every_third(pairs, 1) * base + take_every_third(text, 3),
                take_every_third(pairs, 2, num_mod2) * base
                + take_every_third(text, 4, num_mod2),
            ]
        )
    )
    if ranks[order[-1]] < len(ranks):
        order = suffix_array(ranks)
        ranks[order] = np.arange(1, len(ranks) + 1)
    mod1_ranks = np.append(ranks[:num_mod0], 0)
    mod2_ranks = np.append(ranks[num_mod0:], 0)[:num_mod0]
    if size % 3 == 1:
        order = order[1:]

    # Skipping one or two symbols moves both an unsampled and a sampled suffix to sampled positions,
    # where they can be compared by rank.
    is_mod2 = order >= num_mod0
    mod1_order = order[np.flatnonzero(~is_mod2)]
    mod2_order = order[np.flatnonzero(is_mod2)] - num_mod0
    mod0_symbol_keys = take_every_third(text, 0) * rank_base + mod1_ranks[:-1]
    mod0_pair_keys = take_every_third(pairs, 0) * rank_base + mod2_ranks
    mod1_keys = take_every_third(text, 1) * rank_base + mod2_ranks
    mod2_keys = take_every_third(pairs, 2) * rank_base + mod1_ranks[1:]
    mod0_order = fast_argsort(mod0_symbol_keys)
    merge_positions = (
        np.arange(num_mod0)
        + np.searchsorted(mod1_keys[mod1_order], mod0_symbol_keys[mod0_order])
        + np.searchsorted(mod2_keys[mod2_order], mod0_pair_keys[mod0_order])
    )
    suffixes = np.full(size, -1)
    suffixes[merge_positions] = 3 * mod0_order
    suffixes[np.flatnonzero(suffixes < 0)] = (
        3 * order + 1 + is_mod2 * (1 - 3 * num_mod0)
    )
    return suffixes
