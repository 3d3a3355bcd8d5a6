"""Word shingling, MinHash signatures and task-local Jaccard similarity checks."""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tallyframe.llm.arrays import (
    iter_row_blocks,
    run_start_mask,
    dense_ranks,
    distinct,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    fast_argsort,
    to_list_array,
)
from tallyframe.llm.components import local_components
from tallyframe.llm.frames import Columns
from tallyframe.llm.texts import Texts, window_hashes

TOKENS, TOKEN_BYTES = 128, 4
PERMUTATIONS = mix64(np.arange(1, TOKENS + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
SIGNATURES_SCHEMA = (
    "n_shingles long, fingerprint binary, signature binary, sketch binary"
)
# Maximum probability that the sketch filter drops a pair whose similarity is at the threshold.
SKETCH_FALSE_NEGATIVE_RATE = 1e-6
PAIR_BATCH_SIZE = 1 << 13
MATRIX_CELLS = 1 << 22


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and offsets."""
    texts = texts.lowered()
    words = texts.runs()
    shingle_hashes = window_hashes(texts.hashes(words), words.offsets, width)
    word_offsets = words.offsets.tolist()
    sets = [
        distinct(shingle_hashes[max(start, min(start + width, end) - 1) : end])
        for start, end in zip(word_offsets, word_offsets[1:])
    ]
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def sign(width: int, texts: Texts) -> Columns:
    """Compute the `SIGNATURES_SCHEMA` columns for each text.

    `fingerprint` is a digest of the shingle set, `signature` holds its MinHash values, and `sketch`
    holds a one-byte hash of each of those values.
    """
    shingles, offsets = shingle_sets(texts, width)
    sizes = np.diff(offsets)
    shingles_32 = shingles.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    minhashes = np.zeros((len(texts), TOKENS), np.uint32)
    minhashes[sizes > 0] = np.column_stack(
        [
            np.minimum.reduceat(shingles_32 * multiplier, starts)
            for multiplier in PERMUTATIONS
        ]
    )
    digests = [
        hashlib.sha256(part).digest()[:16] for part in np.split(shingles, offsets[1:-1])
    ]
    return {
        "n_shingles": sizes,
        "fingerprint": pa.array(digests),
        "signature": _to_binary_array(minhashes),
        "sketch": _to_binary_array(mix64(minhashes.astype(np.uint64)).astype(np.uint8)),
    }


def min_matching_tokens(threshold: float) -> int:
    """Return the minimum number of matching MinHash values required of a candidate pair.

    A pair at `threshold` falls short with probability at most `SKETCH_FALSE_NEGATIVE_RATE`.
    """
    binomial_pmf = (
        math.comb(TOKENS, matches)
        * threshold**matches
        * (1 - threshold) ** (TOKENS - matches)
        for matches in range(TOKENS + 1)
    )
    return sum(cdf <= SKETCH_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))


def candidate_cells(
    tiles: pa.ListArray, threshold: Fraction, shingles_per_cell: int, best_only: bool
) -> pa.ListArray:
    """Find candidate pairs in each tile and group them into cells for exact verification.

    Members on different sides of a tile are compared by sketch and set size. Returns one list of
    document ids per cell. Every candidate pair shares a cell, and cells are limited to roughly
    `shingles_per_cell` shingles. With `best_only`, each right-side member keeps only its best match.
    """
    members = tiles.flatten()
    tile_ids = offsets_to_row_indices(
        lengths_to_offsets(tiles.value_lengths().to_numpy())
    )
    ids = members.field("doc_id").to_numpy()
    sizes = members.field("n_shingles").to_numpy()
    left, right, match_counts = map(
        np.concatenate, zip(*_iter_candidate_pairs(members, tile_ids, threshold))
    )
    if best_only:
        order = fast_argsort(right * (TOKENS + 1) + TOKENS - match_counts)
        best_pairs = order[run_start_mask(right[order])]
        left, right = left[best_pairs], right[best_pairs]
    count = len(members)
    components = local_components(count, left, right)
    order = np.lexsort((ids, components))
    offsets = run_offsets(run_start_mask(components[order]))
    cum_sizes = lengths_to_offsets(sizes[order])
    chunk_ids = (
        (cum_sizes[:-1] - np.repeat(cum_sizes[offsets[:-1]], np.diff(offsets)))
        * 2
        // shingles_per_cell
    )
    blocks = np.empty_like(order)
    positions = np.empty_like(order)
    blocks[order] = np.cumsum(
        run_start_mask(components[order]) | run_start_mask(chunk_ids)
    )
    positions[order] = np.arange(count)
    low = np.minimum(blocks[left], blocks[right])
    high = np.maximum(blocks[left], blocks[right])
    cell_ids, _ = dense_ranks(low * (count + 1) + high)
    member_keys = distinct(
        np.append(
            cell_ids * count + positions[left], cell_ids * count + positions[right]
        )
    )
    return to_list_array(
        ids[order[member_keys % count]],
        run_offsets(run_start_mask(member_keys // count)),
    )


def verify_links(width: int, threshold: Fraction, cell: pa.Table) -> pa.Table:
    """Verify all pairs in a cell by exact Jaccard similarity.

    Returns an edge from each document to the smallest id in its connected component, excluding
    self-loops.
    """
    cell = cell.sort_by("doc_id")
    shingles, offsets = shingle_sets(Texts.of(cell["text"]), width)
    sizes = np.diff(offsets)
    intersections = _intersection_sizes(shingles, offsets)
    unions = sizes[:, None] + sizes - intersections
    is_similar = intersections * threshold.denominator >= unions * threshold.numerator
    ids = cell["doc_id"].to_numpy()
    parents = ids[
        local_components(
            len(ids), *np.nonzero(np.triu(is_similar & (intersections > 0), 1))
        )
    ]
    return pa.table({"child": ids[parents < ids], "parent": parents[parents < ids]})


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return Texts(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix[0].nbytes
    ).to_arrow()


def _iter_candidate_pairs(
    members: pa.StructArray, tile_ids: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that pass the sketch and size filters, with their match counts.

    Members must be sorted by side within each tile: each is paired with those on later sides.
    """
    sketches = Texts.of(members.field("sketch")).data.reshape(-1, TOKENS)
    sizes = members.field("n_shingles").to_numpy()
    min_matches = min_matching_tokens(float(threshold))
    side_offsets = run_offsets(
        run_start_mask(tile_ids) | run_start_mask(members.field("side").to_numpy())
    )
    right_starts = np.repeat(side_offsets[1:], np.diff(side_offsets))
    pair_counts = np.searchsorted(tile_ids, tile_ids, "right") - right_starts
    for batch in iter_row_blocks(lengths_to_offsets(pair_counts), PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(batch.start, batch.stop), pair_counts[batch])
        right = concat_ranges(right_starts[batch], pair_counts[batch])
        is_match = sketches.take(left, axis=0) == sketches.take(right, axis=0)
        match_counts = is_match.view(np.uint8).sum(1, dtype=np.uint8)
        candidates = np.flatnonzero(match_counts >= min_matches)
        smaller, larger = np.sort(
            [sizes[left[candidates]], sizes[right[candidates]]], axis=0
        )
        candidates = candidates[
            smaller * threshold.denominator >= larger * threshold.numerator
        ]
        yield left[candidates], right[candidates], match_counts[candidates]


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose.

    Only shingles that occur in at least two sets are counted.
    """
    num_sets = len(offsets) - 1
    ranks, order = dense_ranks(shingles)
    order = order[np.bincount(ranks)[ranks[order]] > 1]
    rows = offsets_to_row_indices(offsets)[order]
    columns = np.cumsum(run_start_mask(ranks[order])) - 1
    num_columns = int(columns.max(initial=-1)) + 1
    batch_size = MATRIX_CELLS // num_sets + 1
    intersections = np.zeros((num_sets, num_sets), np.int64)
    for start in range(0, num_columns, batch_size):
        batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros(
            (num_sets, min(batch_size, num_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
