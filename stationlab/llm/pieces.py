"""N-best segmentation and decoding of whole texts with a SentencePiece vocabulary."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, islice, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2

from stationlab.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    owners,
    to_utf8_buffer,
)
from stationlab.llm.lattice import Lattice

SPACE_MARK = "▁"
# Scores are stored as fixed-point integers, in millionths.
SCORE_SCALE = 1_000_000
# Log-probability penalty for a fallback byte, relative to the rarest piece.
BYTE_PENALTY = 10


class Segmentations(NamedTuple):
    """The ids and score of each text's best segmentation, plus the next-best alternatives.

    Each alternative is a score and a list of edits to the best ids, in descending position order.
    An edit ``(start, length, ids)`` replaces ``length`` ids at index ``start`` with ``ids``.
    """

    ids: pa.ListArray
    scores: np.ndarray
    runners_up: list[list[tuple[float, list[tuple[int, int, list[int]]]]]]


class PieceModel:
    """A vocabulary of pieces with log-probabilities, and byte fallback for unknown characters.

    ``pieces`` maps a piece's text, with plain spaces, to its id and score. With ``leading_space``,
    a space is prepended to every non-empty text and stripped when decoding.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        leading_space: bool = True,
    ) -> None:
        self.pieces = dict(pieces)
        self.byte_ids = byte_ids
        self.leading_space = leading_space
        surfaces = {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces |= {piece_id: text.encode() for text, (piece_id, _) in pieces.items()}
        self._surfaces = pa.array(
            [surfaces.get(n, b"") for n in range(max(surfaces) + 1)]
        )
        min_score = min((score for _, score in pieces.values()), default=0.0)
        self._scores = np.full(
            len(self._surfaces), round((min_score - BYTE_PENALTY) * SCORE_SCALE)
        )

        # Whether two bytes, packed as a 16-bit index, can be adjacent within a piece or character.
        self._joined = np.tile(_is_continuation_byte(np.arange(256)), 256)
        self._joined[
            [a << 8 | b for text in surfaces.values() for a, b in pairwise(text)]
        ] = True

        # Build a byte trie. Edge n is encoded as parent * 256 + byte and leads to node n + 1.
        edges, piece_by_node = {}, {}
        for piece_id, score in pieces.values():
            node = 0
            for byte in surfaces[piece_id]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            piece_by_node[node], self._scores[piece_id] = piece_id, round(
                score * SCORE_SCALE
            )
        self._edges = pd.Index(list(edges), np.int64)
        self._piece_at = np.array(
            [piece_by_node.get(n, -1) for n in range(len(edges) + 1)], np.int32
        )

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file that uses byte fallback and no text normalization.

        Unigram scores are already log-probabilities. A BPE model only ranks its pieces, so their
        probabilities are derived from rank using Zipf's law. The best path then decodes to the
        same text as the result of the BPE merges, but may use different pieces.
        """
        model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        normalizes_text = (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        if (
            normalizes_text
            or trainer.treat_whitespace_as_suffix
            or not trainer.byte_fallback
        ):
            raise ValueError(
                f"{path} must have byte fallback, leading spaces and no normalizer."
            )
        normal_pieces = [
            (n, piece)
            for n, piece in enumerate(model.pieces)
            if piece.type == piece.NORMAL
        ]
        scores = [piece.score for _, piece in normal_pieces]
        if trainer.model_type != trainer.UNIGRAM:
            harmonic_sum = sum(1 / rank for rank in range(1, len(normal_pieces) + 1))
            scores = [
                -math.log(rank * harmonic_sum)
                for rank in range(1, len(normal_pieces) + 1)
            ]
        pieces = {
            piece.piece.replace(SPACE_MARK, " "): (piece_id, score)
            for (piece_id, piece), score in zip(normal_pieces, scores, strict=True)
        }
        piece_to_id = {
            piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)
        }
        byte_ids = [piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)]
        return cls(pieces, byte_ids, normalizer.add_dummy_prefix)

    def segment(self, texts: pa.Array, n_best: int) -> Segmentations:
        """Return the exact ``n_best`` segmentations of each whole text, or all if it has fewer.

        Every path passes through the boundaries that no piece can span. Texts are split there into
        roughly word-sized chunks, which often repeat, so each distinct chunk is searched once.
        Alternatives can differ from the best path only in the ``n_best - 1`` chunks whose
        second-best path has the smallest score gap, so only those are searched to rank them.
        """
        chunks, offsets = self._chunks(texts)
        lattice = self._lattice(chunks.dictionary)
        chunk_ids = chunks.indices.to_numpy()
        arcs, gaps = lattice.best_path()
        lengths = np.bincount(lattice.chunks[arcs])
        paths = to_list_array(lattice.pieces[arcs], lengths_to_offsets(lengths)).take(
            chunk_ids
        )
        scores = np.diff(lattice.forward[lattice.cuts])[chunk_ids]
        id_offsets = paths.offsets.to_numpy()
        totals = np.diff(lengths_to_offsets(scores)[offsets])

        candidates = [
            a + _smallest_k_indices(gaps[chunk_ids[a:b]], n_best - 1)
            for a, b in pairwise(offsets)
        ]
        selected = np.concatenate(candidates)
        bounds = lengths_to_offsets(list(map(len, candidates)))
        candidate_lattice = self._lattice(chunks.dictionary.take(chunk_ids[selected]))
        positions = id_offsets[selected] - id_offsets[offsets[owners(bounds)]]
        best_paths = list(
            zip(positions.tolist(), paths.take(selected).to_pylist(), strict=True)
        )
        alternatives = [
            list(
                _iter_alternative_paths(
                    candidate_lattice, span, n_best, best_paths, total
                )
            )
            for span, total in zip(
                pairwise(candidate_lattice.cuts[bounds].tolist()), totals, strict=True
            )
        ]
        ids = to_list_array(paths.flatten(), id_offsets[offsets])
        return Segmentations(ids, totals / SCORE_SCALE, alternatives)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list. Control ids and nulls emit nothing; invalid UTF-8 becomes U+FFFD."""
        data, piece_offsets = to_utf8_buffer(self._surfaces.take(ids.flatten()))
        bounds = piece_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            str(data[start:end].data, "utf-8", "replace")
            for start, end in pairwise(bounds)
        )
        return [text.removeprefix(" " if self.leading_space else "") for text in texts]

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded chunks of all texts and each text's offset into them."""
        data, offsets = to_utf8_buffer(texts)
        if self.leading_space:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], ord(" "))
            offsets = offsets + lengths_to_offsets(has_text)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return pc.dictionary_encode(to_binary_array(data, bounds)), np.searchsorted(
            bounds, offsets
        )

    def _lattice(self, chunks: pa.Array) -> Lattice:
        """Build a lattice of all matching pieces, walking the trie from every character at once."""
        data, bounds = to_utf8_buffer(chunks)
        start = np.flatnonzero(~_is_continuation_byte(data))
        widths = np.diff(start, append=len(data))
        chunk_end = np.repeat(bounds[1:], np.diff(bounds))
        node = np.zeros_like(start)
        end = start
        arcs, char_starts = [], start
        while len(start):
            node = self._edges.get_indexer(node << 8 | data[end]) + 1
            end = end + 1
            matches = np.flatnonzero((piece := self._piece_at[node]) >= 0)
            arcs.append((start[matches], end[matches], piece[matches]))
            active = np.flatnonzero((node > 0) & (end < chunk_end[start]))
            start = start[active]
            end = end[active]
            node = node[active]

        # Add byte fallback arcs for characters that have no single-character piece.
        min_lengths = np.zeros(len(data), np.intp)
        for start, end, _ in reversed(arcs):
            min_lengths[start] = end - start
        fallback = np.flatnonzero(np.repeat(min_lengths[char_starts] != widths, widths))
        arcs.append(
            (fallback, fallback + 1, np.array(self.byte_ids, np.int32)[data[fallback]])
        )
        return Lattice(
            bounds, *map(np.concatenate, zip(*arcs, strict=True)), self._scores
        )


def _iter_alternative_paths(
    lattice: Lattice,
    span: tuple[int, int],
    n_best: int,
    best_paths: list[tuple],
    best_score: int,
) -> Iterator[tuple]:
    """Yield the score and edits of each alternative path between two chunk boundaries.

    ``best_paths`` holds each chunk's token offset within its text and its best ids.
    """
    for gap, path in islice(lattice.ranked_paths(*span, n_best), 1, None):
        edits = []
        for chunk, arcs in groupby(path, lattice.chunks.item):
            start, best_ids = best_paths[chunk]
            if (ids := list(map(lattice.pieces.item, arcs))) != best_ids:
                edits.append((start, len(best_ids), ids))
        yield (best_score - gap) / SCORE_SCALE, sorted(edits, reverse=True)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data >> 6 == 0b10


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values, breaking ties by lowest index."""
    if not 0 < k < len(values):
        return np.arange(min(k, len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return candidates[np.argsort(values[candidates], kind="stable")[:k]]
