"""SentencePiece model parsing and vectorised unigram tokenisation."""

from __future__ import annotations

from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from chartlake.llm.batches import slice_by_bytes
from chartlake.llm.double_array import DoubleArray

WHITESPACE_MARKER = "▁"

# A character encoded with byte fallback scores this much lower than the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0

_LATTICE_BYTES = 2**16
_CACHE_BYTES = 2**21


class UnigramModel:
    """Lossless unigram tokeniser using Viterbi search over piece log scores (Kudo, 2018).

    ``surfaces`` holds the decoded bytes of each token id, ``scores`` the log scores of regular
    pieces by id, and ``byte_ids`` the token id of each byte. Text is not normalised. The whitespace
    marker in a piece is matched as a space, so a literal marker in the input uses byte fallback
    and round-trips correctly.

    If two adjacent bytes never occur together in a piece, every segmentation splits between them.
    Text is pre-split at these boundaries into chunks, mostly words, which are deduplicated and
    then searched in vectorised batches.
    """

    def __init__(
        self,
        surfaces: list[bytes],
        scores: dict[int, float],
        byte_ids: list[int],
        prefix: bytes,
    ) -> None:
        self.surfaces = pa.array(surfaces, pa.binary())
        self.byte_ids = byte_ids
        self.scores = np.zeros(len(surfaces))
        self.scores[list(scores)] = list(scores.values())
        # Apply the penalty once per character, on its leading UTF-8 byte.
        self.scores[byte_ids[:0x80] + byte_ids[0xC0:]] = (
            self.scores.min() - _FALLBACK_PENALTY
        )

        self._prefix = prefix
        self._lengths = np.array([len(surface) for surface in surfaces])
        self._trie = DoubleArray.of(
            {surfaces[piece]: piece for piece in [*byte_ids, *scores]}
        )
        self._is_cut = np.ones(2**16, bool)
        self._is_cut[
            [a << 8 | b for piece in scores for a, b in pairwise(surfaces[piece])]
        ] = False
        self._known_runs = pa.array([], pa.binary())
        self._known_pieces = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. An empty text produces an empty list."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data, text_offsets = _concat_with_offsets(
            [text and self._prefix + text for text in encoded]
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pieces = self._pieces_of(
            pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
        )
        offsets = pieces.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(offsets, pieces.values)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode token ids to text. Control pieces are dropped and invalid UTF-8 becomes U+FFFD."""
        offsets = pc.subtract(sequences.offsets, sequences.offsets[0])
        surfaces = pa.ListArray.from_arrays(
            offsets, self.surfaces.take(sequences.flatten())
        )
        texts = (
            t.removeprefix(self._prefix)
            for t in pc.binary_join(surfaces, b"").to_pylist()
        )
        return pa.array((text.decode(errors="replace") for text in texts), pa.string())

    def _pieces_of(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenise chunks, searching only cache misses. The first chunks a task sees are cached."""
        num_cached = len(self._known_runs)
        encoded = pa.concat_arrays([self._known_runs, chunks]).dictionary_encode()
        new_pieces = map(
            self._best_paths,
            slice_by_bytes(encoded.dictionary[num_cached:], _LATTICE_BYTES),
        )
        pieces = pa.concat_arrays([self._known_pieces, *new_pieces])
        cumulative_bytes = np.cumsum(pc.binary_length(encoded.dictionary).to_numpy())
        cache_end = np.searchsorted(cumulative_bytes, _CACHE_BYTES)
        self._known_runs, self._known_pieces = (
            encoded.dictionary[:cache_end],
            pieces[:cache_end],
        )
        return pieces.take(encoded.indices[num_cached:])

    def _best_paths(self, chunks: pa.Array) -> pa.ListArray:
        data, offsets = _concat_with_offsets(chunks.to_pylist())
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        ends, pieces = self._trie.occurrences(data, is_boundary)

        # Each Viterbi step extends paths in all chunks at once, from the same chunk-relative offset.
        local_offsets = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        steps = local_offsets.astype(np.min_scalar_type(local_offsets.max()))[
            ends - self._lengths[pieces]
        ]
        order = np.argsort(steps, kind="stable")
        ends, pieces = ends[order], pieces[order]
        starts = ends - self._lengths[pieces]
        scores = self.scores[pieces]
        best_scores = np.full(len(data) + 1, -np.inf)
        last_piece = np.zeros(len(data) + 1, np.int32)
        for lo, hi in pairwise([0, *np.cumsum(np.bincount(steps)).tolist()]):
            path_scores = scores[lo:hi] + (best_scores[starts[lo:hi]] if lo else 0)
            improved = np.flatnonzero(path_scores > best_scores[ends[lo:hi]])
            targets = ends[lo:hi][improved]
            best_scores[targets], last_piece[targets] = (
                path_scores[improved],
                pieces[lo:hi][improved],
            )

        on_path = np.zeros(len(data) + 1, bool)
        positions = offsets[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
            positions = positions[~is_boundary[positions]]
        return pa.ListArray.from_arrays(
            np.cumsum(on_path)[offsets], last_piece[on_path]
        )


def parse_model(serialized: bytes) -> UnigramModel:
    """Parse the contents of a SentencePiece ``.model`` file, which must support byte fallback.

    BPE models store merge ranks instead of log scores. Their pieces, listed in rank order, are
    assigned Zipfian log probabilities. Token ids are preserved, but segmentation may differ.
    """
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    surfaces, scores, byte_ids = [], {}, {}
    for index, piece in enumerate(model.pieces):
        if piece.type == piece_types.BYTE:
            byte = int(piece.piece.strip("<>"), 16)
            byte_ids[byte] = index
            surfaces.append(bytes([byte]))
        elif piece.type == piece_types.CONTROL:
            surfaces.append(b"")
        elif piece.type == piece_types.UNKNOWN:
            surfaces.append(model.trainer_spec.unk_surface.encode())
        else:
            surfaces.append(piece.piece.replace(WHITESPACE_MARKER, " ").encode())
            if piece.type != piece_types.UNUSED:
                scores[index] = piece.score
    if len(byte_ids) < 256:
        raise ValueError("the model has no byte pieces to fall back on")
    if model.trainer_spec.model_type != TrainerSpec.UNIGRAM:
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = {
            index: -log(rank * harmonic_sum) for rank, index in enumerate(scores, 1)
        }
    prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
    return UnigramModel(
        surfaces, scores, [byte_ids[byte] for byte in range(256)], prefix
    )


def _concat_with_offsets(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each value's start offset, plus the final end offset."""
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum([0, *map(len, values)])
