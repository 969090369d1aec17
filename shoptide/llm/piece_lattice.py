"""Batched sampling of segmentations from a SentencePiece lattice.

The lattice has an edge for every piece that matches the text. Forward filtering sums the weights of
all paths to each position; backward sampling then starts from the end and picks each piece in
proportion to its contribution to that sum. This samples a segmentation with probability
proportional to the product of its piece weights (Kudo, "Subword regularization", 2018).

All paths converge between two adjacent characters that never occur together in a piece. The text is
split at these positions into *spans*, mostly words. The forward pass runs once per distinct span,
and each occurrence is then sampled independently. Spans of thousands of characters, such as
horizontal rules or gene sequences, are split at fixed intervals that no piece can cross.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shoptide.llm.hashing import GOLDEN_GAMMA, mix64
from shoptide.llm.tasks import code_points, unpack_ragged_array, pack_ragged_array

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
_CODE_POINT_BITS = 21
_PAIR_SLOTS = 1 << 22
# Number of characters whose lattice is held in memory at once.
_WINDOW = 1 << 20
# Cap the span length, since both passes iterate once per character of the longest span.
_MAX_SPAN_LENGTH = 1 << 12

# Sentinel piece ids: no piece, and a character encoded with byte fallback.
_NO_PIECE, _AS_BYTES = -1, -2


def _pair_slots(points: np.ndarray) -> np.ndarray:
    return (points[:-1] * np.uint32(2053) + points[1:]) & np.uint32(_PAIR_SLOTS - 1)


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE ranks to log probabilities by Zipf's law."""
    if (scores != scores.round()).any():
        return scores
    frequencies = 1 / np.arange(1, len(scores) + 1)
    return np.log(frequencies / frequencies.sum())


class PieceLattice:
    """A trie over the pieces of a byte-fallback model, weighted by ``probability ** alpha``.

    Text is not normalized and literal whitespace markers are encoded as bytes, so encoding and
    decoding round-trip exactly.
    """

    def __init__(self, model_path: str, alpha: float):
        model = SentencePieceProcessor(model_file=model_path)
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self._byte_ids.tolist())):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot encode every text"
            )
        self._prefix = " " * model.normalize("a").startswith(_SPACE_MARK)

        special_piece_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_piece_checks)
        }
        scores = np.array([model.get_score(piece_id) for piece_id in self.pieces])
        self.log_weights = np.full(len(model) + 2, -np.inf)
        self.log_weights[list(self.pieces)] = weights = alpha * _log_probabilities(
            scores
        )
        self.log_weights[_AS_BYTES] = weights.min() - 10

        piece_bytes = [
            self.pieces.get(piece_id, "").encode() for piece_id in range(len(model))
        ]
        for byte, piece_id in enumerate(self._byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._index_pieces()

    def _index_pieces(self) -> None:
        """Build the trie (edge ``i`` leads to node ``i + 1``) and the character-pair lookup."""
        edges: dict[int, int] = {}
        terminal_nodes: dict[int, int] = {}
        self._is_joined = np.zeros(_PAIR_SLOTS, bool)
        for piece_id, piece in self.pieces.items():
            node = 0
            for character in piece:
                node = edges.setdefault(
                    node << _CODE_POINT_BITS | ord(character), len(edges) + 1
                )
            terminal_nodes[node] = piece_id
        points, offsets = code_points(list(self.pieces.values()))
        self._is_joined[np.delete(_pair_slots(points), offsets[1:-1] - 1)] = True
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._piece_at = np.full(len(edges) + 1, _NO_PIECE, np.int32)
        self._piece_at[list(terminal_nodes)] = list(terminal_nodes.values())

    def sample(self, texts: Sequence[str], seeds: np.ndarray) -> pa.ListArray:
        """Sample piece ids for each text. The result depends only on the text and its seed."""
        points, offsets = code_points([text and self._prefix + text for text in texts])
        span_offsets = self._cuts(points, offsets)

        # Each random draw is derived from the text's seed and the piece's end offset in that text.
        rng_states = (
            mix64(seeds.view(np.uint64)) - offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA
        )
        rng_states = rng_states.repeat(np.diff(span_offsets.searchsorted(offsets)))
        sampled_ids = np.full(len(points), _NO_PIECE, np.int32)
        start = 0
        while start < len(rng_states):
            stop = min(
                span_offsets.searchsorted(span_offsets[start] + _WINDOW),
                len(rng_states),
            )
            window = span_offsets[start : stop + 1]
            for ends, pieces in self._walk_back(points, window, rng_states[start:stop]):
                sampled_ids[ends] = pieces
            start = stop
        return self._to_ids(points, offsets, sampled_ids)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, skipping null ids and ids that map to no text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_invalid = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        piece_bytes = self._spellings.take(pa.array(flat_ids, mask=is_invalid))
        content, piece_offsets = unpack_ragged_array(piece_bytes, np.uint8)
        offsets = np.concatenate(
            [[0], ids.value_lengths().fill_null(0).to_numpy().cumsum()]
        )
        texts = pack_ragged_array(content, piece_offsets[offsets]).to_pylist()
        return [
            text.decode(errors="replace").removeprefix(self._prefix) for text in texts
        ]

    def _cuts(self, points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of every span, followed by the end offset of the last one."""
        is_boundary = np.ones(len(points) + 1, bool)
        is_boundary[1:-1] = ~self._is_joined[_pair_slots(points)]
        is_boundary[text_offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        for span in np.flatnonzero(np.diff(span_offsets) > _MAX_SPAN_LENGTH):
            is_boundary[
                span_offsets[span] : span_offsets[span + 1] : _MAX_SPAN_LENGTH
            ] = True
        return np.flatnonzero(is_boundary)

    def _match(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Match pieces per span: ``[k, i]`` is the piece of length ``k + 1`` ending at ``i``."""
        rows = []
        is_span_end = np.zeros(len(symbols), bool)
        is_span_end[offsets[1:] - 1] = True
        ends = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(ends):
            nodes = (
                self._edges.get_indexer(nodes << _CODE_POINT_BITS | symbols[ends]) + 1
            )
            rows.append(np.full(len(symbols), _NO_PIECE, np.int32))
            rows[-1][ends] = self._piece_at[nodes]
            active = np.flatnonzero((nodes > 0) & ~is_span_end[ends])
            ends, nodes = ends[active] + 1, nodes[active]
        rows[0][rows[0] == _NO_PIECE] = _AS_BYTES
        return np.stack(rows)

    def _filter_forward(self, pieces: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return piece-length CDFs: ``[k, i]`` is P(length <= k + 1) at end position ``i``."""
        lengths = np.diff(offsets)
        starts = offsets[np.argsort(-lengths, kind="stable")]
        active_counts = len(lengths) - np.bincount(lengths).cumsum()
        cdf = np.ones(pieces.shape, np.float32)
        # Row k holds, per span, the log of the total weight of all paths ending k characters back.
        log_forward = np.zeros((1, len(starts)))
        for depth, num_active in enumerate(active_counts[:-1]):
            ends = starts[:num_active] + depth
            log_forward = log_forward[: len(pieces), :num_active]
            terms = (
                log_forward
                + self.log_weights[pieces[: len(log_forward)].take(ends, axis=1)]
            )
            max_term = terms.max(axis=0)
            sums = np.exp(terms - max_term).cumsum(axis=0)
            cdf[: len(log_forward), ends] = sums / sums[-1]
            log_forward = np.concatenate([[max_term + np.log(sums[-1])], log_forward])
        return cdf

    def _walk_back(
        self, points: np.ndarray, splits: np.ndarray, states: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Backward-sample all spans one piece at a time, yielding end positions and piece ids."""
        spans = pack_ragged_array(points, splits).dictionary_encode()
        symbols, offsets = unpack_ragged_array(spans.dictionary, np.uint32)
        pieces = self._match(symbols, offsets)
        cdf = self._filter_forward(pieces, offsets)

        starts = splits[:-1]
        ends = splits[1:] - 1
        cols = offsets[1:][spans.indices.to_numpy()] - 1
        while len(ends):
            random_bits = mix64(states + ends.view(np.uint64) * GOLDEN_GAMMA) >> 40
            draws = random_bits.astype(np.float32) / (1 << 24)
            extra_chars = np.zeros(len(ends), np.int64)
            pending = np.flatnonzero(cdf[0][cols] <= draws)
            for row in cdf[1:]:
                extra_chars[pending] += 1
                pending = pending[row[cols[pending]] <= draws[pending]]
            yield ends, pieces[extra_chars, cols]
            ends = ends - extra_chars - 1
            cols = cols - extra_chars - 1
            active = np.flatnonzero(ends >= starts)
            starts = starts[active]
            ends = ends[active]
            cols = cols[active]
            states = states[active]

    def _to_ids(
        self, points: np.ndarray, offsets: np.ndarray, sampled: np.ndarray
    ) -> pa.ListArray:
        """Group the ``sampled`` piece ids by text, expanding unmatched characters to byte ids."""
        ends = np.flatnonzero(sampled != _NO_PIECE)
        ids = sampled[ends]
        id_offsets = ends.searchsorted(offsets)
        fallback = np.flatnonzero(ids == _AS_BYTES)
        characters = points[ends[fallback]]
        insert_at = fallback.repeat(
            np.searchsorted([0x80, 0x800, 0x10000], characters, "right")
        )
        ids = np.insert(ids, insert_at, _AS_BYTES)
        utf8_bytes = characters.tobytes().decode("utf-32-le").encode()
        ids[ids == _AS_BYTES] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        id_offsets += insert_at.searchsorted(id_offsets)
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)
