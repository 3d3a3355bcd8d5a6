"""SentencePiece lattice operations for encoding the chunks of a text independently.

A boundary state records where the piece before a chunk boundary ends. A chunk's transfer matrix
holds the weight of the best path between each pair of states, and the best max-plus path through
all matrices encodes the whole text. The SentencePiece library finds the path within each segment.
"""

import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE_MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# A unigram model scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

State = tuple[int, int]


class Lattice(ABC):
    """Base class for lattice operations on normalised text. Tasks load the model lazily."""

    def __init__(
        self, broadcast_tables: Broadcast, prefix: str, max_piece_length: int
    ) -> None:
        self._shared = broadcast_tables
        self.prefix = prefix
        self.longest = max_piece_length
        self._model = None

    @property
    def surfaces(self) -> pa.Array:
        """The decoded bytes of every token id, followed by their start-of-text variants."""
        return self._shared.value["surfaces"]

    def normalised(self, text: str | None) -> str:
        """Add the model's prefix and escape spaces. Null and empty texts give an empty string."""
        return self.prefix + text.replace(" ", SPACE_MARKER) if text else ""

    def merge(self, segment: str) -> list[int]:
        """Return the token ids of a segment that starts and ends on piece boundaries."""
        if self._model is None:
            self._model = SentencePieceProcessor(
                model_proto=self._shared.value["model"]
            )
        return self._model.encode(segment)

    def states(self, text: str, boundary: int) -> list[State]:
        """Return the possible (start, end) states at a boundary. Each end of the text has one."""
        return (
            [(boundary, boundary)]
            if boundary in (0, len(text))
            else self._crossings(text, boundary)
        )

    def transfer(
        self, text: str, entries: Sequence[State], exits: Sequence[State]
    ) -> np.ndarray:
        """Return the matrix of entry-to-exit weights, up to a constant; -inf if unreachable.

        All paths agree between the first and last positions that no piece can span, so only the
        chunk's two ends are encoded if it has such a position.
        """
        piece_bigrams = self._shared.value["joined"]
        interior = range(
            max(end for _, end in entries), min(start for start, _ in exits) + 1
        )
        first_split = next(
            (pos for pos in interior if text[pos - 1 : pos + 1] not in piece_bigrams),
            None,
        )
        last_split = next(
            (
                pos
                for pos in interior[::-1]
                if text[pos - 1 : pos + 1] not in piece_bigrams
            ),
            None,
        )
        encode_segment = cache(lambda start, end: self.merge(text[start:end]))

        def compute_weight(entry_state: State, exit_state: State) -> float:
            if first_split is None:
                path = encode_segment(entry_state[0], exit_state[1])
            else:
                path = encode_segment(entry_state[0], first_split) + encode_segment(
                    last_split, exit_state[1]
                )
            return self._weight(
                path, text[slice(*entry_state)], text[slice(*exit_state)]
            )

        return np.array(
            [
                [compute_weight(entry_state, exit_state) for exit_state in exits]
                for entry_state in entries
            ],
            float,
        )

    @abstractmethod
    def _crossings(self, text: str, boundary: int) -> list[State]:
        """Return the possible states at a chunk boundary inside the text."""

    @abstractmethod
    def _weight(self, path: list[int], entry_text: str, exit_text: str) -> float:
        """Return the weight of a segment's token ids, given the text of its boundary states."""


class UnigramLattice(Lattice):
    """Lattice for unigram models, where the encoding is the path with the highest total score.

    Every path has a piece boundary within one piece's length of a chunk boundary, so those
    positions are the states. Tie-breaking between paths can depend on the chunk boundaries.
    """

    def _crossings(self, text: str, boundary: int) -> list[State]:
        return [(pos, pos) for pos in range(boundary, boundary + self.longest)]

    def _weight(self, path: list[int], entry_text: str, exit_text: str) -> float:
        return self._shared.value["scores"][path].sum()


class MergeLattice(Lattice):
    """Lattice for BPE models, where the encoding is the result of applying the merge rules.

    A state is a piece that could cover the character before a chunk boundary. A segmentation
    matches the model's if and only if each segment re-encodes to itself, provided that consecutive
    segments overlap by one piece. The weight of a state pair is therefore its negated token count
    if the merges lead from one state to the other, and only one path through all chunks is finite.
    """

    def _crossings(self, text: str, boundary: int) -> list[State]:
        piece_to_id = self._shared.value["ids"]
        return [
            (start, end)
            for start in range(boundary - self.longest, boundary)
            for end in range(boundary, start + self.longest + 1)
            if end - start == 1 or text[start:end] in piece_to_id
        ]

    def _weight(self, path: list[int], entry_text: str, exit_text: str) -> float:
        entry_ids = self._own_ids(entry_text)
        exit_ids = self._own_ids(exit_text)
        matches_states = (
            path[: len(entry_ids)] == entry_ids
            and path[len(path) - len(exit_ids) :] == exit_ids
        )
        return len(entry_ids) - len(path) if matches_states else -np.inf

    def _own_ids(self, piece: str) -> list[int]:
        """Return the piece's id, or the byte-fallback ids of an out-of-vocabulary character."""
        piece_to_id = self._shared.value["ids"]
        return [piece_to_id[piece]] if piece in piece_to_id else self.merge(piece)


def load_lattice(spark: SparkSession, path: str | None = None) -> Lattice:
    """Load and broadcast a model. The broadcast size depends only on the vocabulary size.

    `path` defaults to `MODEL_FILE` in the TOKENIZER_DIR directory. The model must be lossless:
    BPE or unigram with byte fallback, no normalisation and no user-defined pieces.
    """
    tables = _read_model(Path(path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)))
    max_piece_length = max(map(len, tables["ids"]))
    lattice_cls = UnigramLattice if tables["is_unigram"] else MergeLattice
    return lattice_cls(
        spark.sparkContext.broadcast(tables), tables["prefix"], max_piece_length
    )


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two transfer matrices. The operation is associative."""
    return (left[:, :, None] + right[None]).max(1)


def find_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at every boundary on the best path from state 0 to state 0.

    Adjacent matrices are multiplied in a tree reduction, then backtracking recovers the states.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_path(
        [*(max_plus_product(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + outer_states[len(pairs) :]


def _read_model(path: Path) -> dict:
    model = ModelProto.FromString(path.read_bytes())
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    if (
        trainer_spec.model_type not in (trainer_spec.BPE, trainer_spec.UNIGRAM)
        or not trainer_spec.byte_fallback
        or trainer_spec.treat_whitespace_as_suffix
        or normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or not normalizer_spec.escape_whitespaces
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        )
    ):
        raise ValueError(f"{path} is not a lossless BPE or unigram model")
    prefix, normalizer_spec.add_dummy_prefix = (
        SPACE_MARKER if normalizer_spec.add_dummy_prefix else ""
    ), False

    def decode_piece(piece: ModelProto.SentencePiece, prefix_to_strip: str) -> bytes:
        if piece.type == piece_types.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        special_surfaces = {
            piece_types.CONTROL: "",
            piece_types.UNKNOWN: trainer_spec.unk_surface,
        }
        surface = piece.piece.removeprefix(prefix_to_strip).replace(SPACE_MARKER, " ")
        return special_surfaces.get(piece.type, surface).encode()

    piece_to_id = {
        piece.piece: i
        for i, piece in enumerate(model.pieces)
        if piece.type == piece_types.NORMAL
    }
    unknown_score = (
        min(model.pieces[i].score for i in piece_to_id.values()) - UNKNOWN_PENALTY
    )

    def score_piece(piece: ModelProto.SentencePiece) -> float:
        """Return the piece's score. An unknown character's score is assigned to its first byte."""
        if piece.type == piece_types.BYTE:
            return 0.0 if 0x80 <= decode_piece(piece, "")[0] < 0xC0 else unknown_score
        return piece.score

    return {
        "is_unigram": trainer_spec.model_type == trainer_spec.UNIGRAM,
        "scores": np.array([score_piece(piece) for piece in model.pieces]),
        "prefix": prefix,
        "model": model.SerializeToString(),
        "ids": piece_to_id,
        "joined": {
            piece[pos : pos + 2]
            for piece in piece_to_id
            for pos in range(len(piece) - 1)
        },
        "surfaces": pa.array(
            [
                decode_piece(piece, prefix_to_strip)
                for prefix_to_strip in ("", prefix)
                for piece in model.pieces
            ]
        ),
    }
