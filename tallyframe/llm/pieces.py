"""SentencePiece encoding and decoding, with very large documents distributed across tasks.

A document is split into chunks at fixed offsets. Each chunk yields a transfer matrix between its
boundary states, the max-plus product of those matrices determines the state at every boundary, and
each chunk is then encoded independently. A single-chunk document has only its two ends as states,
so it is encoded in its input partition, without a shuffle.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import (
    iter_row_blocks,
    from_list_array,
    lengths_to_offsets,
    to_list_array,
)
from tallyframe.llm.frames import BLOCK_BYTES, iter_text_blocks
from tallyframe.llm.piece_lattice import Lattice, find_best_path
from tallyframe.llm.texts import Texts

DOCUMENT_KEY_SCHEMA = "doc_id long, text_hash long"
# With a nullable join key, Spark would add a filter to one branch and compute the chunks twice.
CHUNKS_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, number long not null, text string, entry_cut long, exit_cut long"
MATRICES_SCHEMA = "document string, number long, entries array<long>, exits array<long>, weights binary"
PATHS_SCHEMA = "document string, number long, start long, end long"
CHUNK_CACHE_SIZE = 64


def encode_documents(
    documents: DataFrame, lattice: Lattice, chunk_chars: int = 16_384
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `token_ids` and `n_chunks` for each input row.

    The token ids match SentencePiece's encoding of the whole text, without BOS or EOS tokens, and
    `text_hash` is the text's `xxhash64`. Chunks have between `chunk_chars` and twice that many
    characters. Null text is treated as empty and has no tokens. Duplicate rows and rows with a
    null id are preserved, and other columns are ignored.
    """
    if chunk_chars < 2 * lattice.longest:
        raise ValueError(f"chunks need at least {2 * lattice.longest} characters")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    needs_chunking = F.length("text") >= 2 * chunk_chars
    encoded_whole = rows.filter(~needs_chunking).mapInArrow(
        partial(_encode_whole_documents, lattice),
        f"{DOCUMENT_KEY_SCHEMA}, token_ids array<int>",
    )
    chunks = (
        rows.filter(needs_chunking)
        .mapInArrow(partial(_split_into_chunks, lattice, chunk_chars), CHUNKS_SCHEMA)
        .groupBy("doc_id", "text_hash", "number", "text", "entry_cut", "exit_cut")
        .agg(F.count("*").alias("copies"))
        .withColumn("document", F.concat_ws(":", "text_hash", "doc_id"))
    )
    paths = (
        chunks.mapInArrow(partial(_compute_transfer_matrices, lattice), MATRICES_SCHEMA)
        .groupBy("document")
        .applyInArrow(_scan, PATHS_SCHEMA)
    )
    segment = F.substr("text", F.col("start") + 1, F.col("end") - F.col("start"))
    sorted_chunks = F.sort_array(F.collect_list(F.struct("number", "token_ids")))
    encoded_chunked = (
        chunks.join(paths, ["document", "number"])
        .select("doc_id", "text_hash", "copies", "number", segment.alias("text"))
        .mapInArrow(
            partial(_encode_chunks, lattice),
            f"{DOCUMENT_KEY_SCHEMA}, copies long, number long, token_ids array<int>",
        )
        .groupBy("doc_id", "text_hash", "copies")
        .agg(sorted_chunks.alias("parts"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            "doc_id",
            "text_hash",
            F.flatten("parts.token_ids").alias("token_ids"),
            F.size("parts").alias("n_chunks"),
        )
    )
    return encoded_whole.withColumn("n_chunks", F.lit(1)).unionByName(encoded_chunked)


def decode_tokens(token_ids: Column | str, lattice: Lattice) -> Column:
    """Decode a list of token ids to text, matching SentencePiece's output.

    Null and empty lists give an empty string. Each byte of an invalid UTF-8 sequence becomes
    U+FFFD, and an out-of-vocabulary id raises an error. U+2581, the model's space marker, is the
    only character that does not round-trip: it decodes to a space.
    """

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        id_lists = id_lists.fill_null([])
        blocks = iter_row_blocks(
            lengths_to_offsets(id_lists.value_lengths().to_numpy() + 1), BLOCK_BYTES
        )
        texts = chain.from_iterable(
            _decode(lattice, id_lists[block]) for block in blocks
        )
        return pa.array(texts, pa.string())

    return decode(token_ids)


def with_verification(encoded: DataFrame, lattice: Lattice) -> DataFrame:
    """Return the `encode_documents` rows with `n_tokens` and a round-trip check, `restores`."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "n_chunks",
        "token_ids",
        (F.xxhash64(decode_tokens("token_ids", lattice)) == F.col("text_hash")).alias(
            "restores"
        ),
    )


def _decode(lattice: Lattice, id_lists: pa.Array) -> Iterator[str]:
    ids, offsets = from_list_array(id_lists)
    vocab_size = len(lattice.surfaces) // 2
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError(f"token ids must lie between 0 and {vocab_size - 1}")
    nonempty_indices = np.flatnonzero(
        pc.binary_length(lattice.surfaces).to_numpy()[ids]
    )
    nonempty_offsets = np.searchsorted(nonempty_indices, offsets)
    ids = ids.copy()
    ids[
        nonempty_indices[nonempty_offsets[:-1][np.diff(nonempty_offsets) > 0]]
    ] += vocab_size
    surfaces = Texts.of(lattice.surfaces.take(ids))
    texts = Texts(surfaces.raw, surfaces.offsets[offsets])
    for row in range(len(texts)):
        try:
            yield texts[row].decode()
        except UnicodeDecodeError:
            yield re.sub(
                r"[\udc80-\udcff]",
                "\ufffd",
                texts[row].decode(errors="surrogateescape"),
            )


def _encode_batch(
    lattice: Lattice, rows: pa.RecordBatch, segments: Iterator[str]
) -> pa.RecordBatch:
    encodings = [np.array(lattice.merge(segment), np.int32) for segment in segments]
    id_lists = to_list_array(
        np.concatenate(encodings), lengths_to_offsets([len(ids) for ids in encodings])
    )
    return rows.drop_columns("text").append_column("token_ids", id_lists)


def _encode_whole_documents(
    lattice: Lattice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[block] for batch in batches for block in iter_text_blocks(batch["text"])
    ):
        yield _encode_batch(
            lattice, rows, map(lattice.normalised, rows["text"].to_pylist())
        )


def _encode_chunks(
    lattice: Lattice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[block] for batch in batches for block in iter_text_blocks(batch["text"])
    ):
        yield _encode_batch(lattice, rows, rows["text"].to_pylist())


def _split_into_chunks(
    lattice: Lattice, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks with enough overlap to enumerate the states at each boundary."""
    for batch in batches:
        for row, raw_text in enumerate(batch["text"]):
            text = lattice.normalised(raw_text.as_py())
            boundaries = np.append(size * np.arange(len(text) // size), len(text))
            starts, ends = (
                np.maximum(0, boundaries[:-1] - lattice.longest),
                boundaries[1:] + lattice.longest,
            )
            document_keys = batch.drop_columns("text").take(np.full(len(starts), row))
            yield pa.record_batch(
                {
                    "doc_id": document_keys["doc_id"],
                    "text_hash": document_keys["text_hash"],
                    "number": np.arange(len(starts)),
                    "text": [text[start:end] for start, end in zip(starts, ends)],
                    "entry_cut": boundaries[:-1] - starts,
                    "exit_cut": boundaries[1:] - starts,
                }
            )


def _compute_transfer_matrices(
    lattice: Lattice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the transfer matrix of each chunk.

    Long runs of one character have the most states, but their identical chunks hit the cache.
    """

    @lru_cache(CHUNK_CACHE_SIZE)
    def compute_matrix(text: str, *boundaries: int) -> dict:
        entries, exits = (lattice.states(text, boundary) for boundary in boundaries)
        return {
            "entries": [end for _, end in entries],
            "exits": [end for _, end in exits],
            "weights": lattice.transfer(text, entries, exits).tobytes(),
        }

    def build_record(chunk: dict) -> dict:
        chunk_key = {"document": chunk["document"], "number": chunk["number"]}
        return chunk_key | compute_matrix(
            chunk["text"], chunk["entry_cut"], chunk["exit_cut"]
        )

    for batch in filter(len, batches):
        yield pa.RecordBatch.from_pylist(
            [build_record(chunk) for chunk in batch.to_pylist()]
        )


def _scan(matrices: pa.Table) -> pa.Table:
    """Return each chunk's start and end offsets on the best path through a document's matrices."""
    matrices = matrices.sort_by("number")
    chunks = matrices.to_pylist()
    states = find_best_path(
        [
            np.frombuffer(chunk["weights"]).reshape(len(chunk["entries"]), -1)
            for chunk in chunks
        ]
    )
    return pa.table(
        {
            "document": matrices["document"],
            "number": matrices["number"],
            "start": [chunk["entries"][state] for chunk, state in zip(chunks, states)],
            "end": [chunk["exits"][state] for chunk, state in zip(chunks, states[1:])],
        }
    )
