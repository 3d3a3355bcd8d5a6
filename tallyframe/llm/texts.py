"""Batches of texts stored in one UTF-8 buffer for vectorized tokenization and hashing."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyframe.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([code]))) for code in range(256))


NON_SPACE_BYTE_CLASS = byte_class(rb"[^\x20\x09-\x0D]")
CONTINUATION_BYTE_CLASS = byte_class(rb"[\x80-\xBF]")
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class ByteSpans(NamedTuple):
    """Ordered byte ranges in the buffer; spans `offsets[i]:offsets[i + 1]` belong to text `i`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts:
    """A batch of texts in one buffer, where text `i` is `raw[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, raw: bytes, offsets: np.ndarray) -> None:
        self.raw, self.offsets = raw, offsets
        self.data = np.frombuffer(raw, np.uint8)

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.raw[self.offsets[row] : self.offsets[row + 1]]

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.raw),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.offsets)

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def runs(self, class_table: bytes = NON_SPACE_BYTE_CLASS) -> ByteSpans:
        """Find the maximal runs of a `byte_class` in each text; by default, split on whitespace."""
        in_class = self.flags(class_table)
        continues_run = np.zeros(len(in_class) + 1, bool)
        continues_run[1:-1] = in_class[1:] & in_class[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(in_class & ~continues_run[:-1])
        ends = np.flatnonzero(in_class & ~continues_run[1:]) + 1
        return ByteSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def strings(self, spans: ByteSpans) -> pa.Array:
        """Return the bytes of each span as an Arrow binary array."""
        bounds = np.append(np.column_stack([spans.starts, spans.ends]), len(self.raw))
        return Texts(self.raw, bounds).to_arrow().take(2 * np.arange(len(spans.starts)))

    def eight_bytes(self) -> np.ndarray:
        """Return the little-endian uint64 at every byte offset, zero-padded past the buffer's end."""
        return np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))

    def hashes(self, spans: ByteSpans) -> np.ndarray:
        """Compute a 64-bit hash of the full contents of each span."""
        chunks = self.eight_bytes()
        lengths = spans.ends - spans.starts
        hashes = mix64(chunks[spans.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = (
            chunks[spans.starts[span_ids] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            combine_hashes(offsets, mix64(tail_chunks)),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64

    def code_points(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the buffer to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.flags(CONTINUATION_BYTE_CLASS))
        starts = self.offsets[rows]
        num_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return positions - starts - num_continuations


def window_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Hash the n-gram of `width` words ending at each word, truncated at the start of its text."""
    text_starts = offsets[offsets < len(word_hashes)]
    hashes = np.zeros(len(word_hashes), np.uint64)
    for _ in range(width):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[text_starts] = 0
        hashes = combine_hashes(prefix_hashes, word_hashes)
    return hashes
