"""SentencePiece lattice construction and n-best decoding for a batch of texts.

A forward Viterbi pass computes the best score of every prefix. Those scores are an exact heuristic
for a backward A* search, which therefore yields paths in descending score order
(Nagata, 1994; Kudo, 2018).

Texts are split into segments at byte boundaries that no piece can span, and each distinct segment
is decoded once per batch. The n best paths of a text can diverge from the best path only in the
n - 1 segments with the smallest score gap to their second-best path, so only those are searched.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_to_bytes,
    offsets_to_segment_ids,
    concat_ranges,
)

_SPACE_MARK = "▁"
# SentencePiece scores an out-of-vocabulary character this far below the lowest piece score.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_ID = -1


class Vocabulary:
    """The pieces of a serialised SentencePiece model as bytes, with space markers as spaces."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        self.ids: dict[bytes, int] = {}
        self.unknown_id = processor.unk_id()
        self.byte_ids = np.full(256, self.unknown_id, np.int32)
        surfaces = []
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self.byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
                if not processor.is_unused(piece_id):
                    self.ids[surfaces[-1]] = piece_id
        self.has_bytes = self.unknown_id not in self.byte_ids
        self._surfaces = pa.array(surfaces, pa.large_binary())
        scores = [processor.get_score(piece_id) for piece_id in range(len(surfaces))]
        self.scores = np.array([*scores, min(scores) - _UNKNOWN_PENALTY])
        self.longest = max(4, *map(len, self.ids))
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        probe = " ﬁ  ＡA\té "
        self._keeps_text = self._normalized(probe) == self._prefix + probe
        self._index_pieces()

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Normalise each non-empty text and prepend the model's dummy space prefix, if any."""
        normalize = self._prefix.__add__ if self._keeps_text else self._normalized
        return pa.array(
            [text and normalize(text) for text in texts.to_pylist()], pa.large_string()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode id lists to text. Null or out-of-range ids map to unknown, bad UTF-8 to U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self.unknown_id,
        )
        data, byte_offsets = flatten_to_bytes(self._surfaces.take(flat_ids))
        token_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        prefix_mask = np.append(flat_ids != self.unknown_id, True)[token_offsets[:-1]]
        texts = [
            raw.decode(errors="replace").removeprefix(
                self._prefix if has_prefix else ""
            )
            for raw, has_prefix in zip(
                to_binary_array(data, byte_offsets[token_offsets]).tolist(), prefix_mask
            )
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _normalized(self, text: str) -> str:
        return self._model.normalize(text).replace(_SPACE_MARK, " ")

    def _index_pieces(self) -> None:
        """Build the piece trie as a transition table, where 0 is the dead state and 1 the root."""
        prefixes = sorted({piece[:n] for piece in self.ids for n in range(len(piece))})
        states = {
            text: n for n, text in enumerate(dict.fromkeys([*prefixes, *self.ids]), 1)
        }
        self.steps = np.zeros((len(prefixes) + 1, 256), np.min_scalar_type(len(states)))
        self.piece_at = np.array(
            [_UNKNOWN_ID, *(self.ids.get(t, _UNKNOWN_ID) for t in states)], np.int32
        )
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        for text, state in islice(states.items(), 1, None):
            self.steps[states[text[:-1]], text[-1]] = state
            if len(text) > 1:
                self.joins[text[-2], text[-1]] = True


@dataclass(frozen=True)
class Path:
    """The token ids of a path through a segment, and its score loss relative to the best path."""

    loss: float
    ids: list[int]


class Lattice:
    """Vectorised forward Viterbi over a batch of segments, with backward A* search per segment.

    Node k + s is the position before byte k in segment s, so each segment has its own end node.
    """

    def __init__(self, segments: pa.Array, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._data, self._bounds = flatten_to_bytes(segments)
        self._segment_of = offsets_to_segment_ids(self._bounds).astype(np.int32)
        self._first_nodes = self._bounds + np.arange(len(self._bounds))
        source, target, piece = self._forward(*self._edges())
        self.scores = self._best[self._first_nodes[1:] - 1]

        # Record each node's best incoming edge (longest on ties) and the loss of its second best.
        loss = self._best[target] - (self._best[source] + vocabulary.scores[piece])
        optimal_edges = np.flatnonzero(loss == 0)
        backpointers = np.full(len(self._best), len(self._best), np.int32)
        np.minimum.at(backpointers, target[optimal_edges], source[optimal_edges])
        selected_edges = optimal_edges[
            backpointers[target[optimal_edges]] == source[optimal_edges]
        ]
        last_piece = np.zeros(len(self._best), np.int32)
        last_piece[target[selected_edges]] = piece[selected_edges]
        loss[selected_edges] = np.inf
        second_best_loss = np.full(len(self._best), np.inf)
        np.minimum.at(second_best_loss, target, loss)
        self._trace_back(backpointers, last_piece, second_best_loss)

    def paths(self, segment: int) -> Iterator[Path]:
        """Yield all paths through a segment, best first, breaking ties depth-first."""
        vocabulary = self._vocabulary
        text = self._data[self._bounds[segment] : self._bounds[segment + 1]].tobytes()
        best_scores = self._best[
            self._first_nodes[segment] : self._first_nodes[segment + 1]
        ].tolist()
        tiebreaker = count()
        heap = [(0.0, len(text), next(tiebreaker), None)]
        while heap:
            loss, end, _, suffix = heapq.heappop(heap)
            if end == 0:
                ids = []
                while suffix:
                    edge_ids, suffix = suffix
                    ids += edge_ids
                yield Path(loss, ids)
                continue
            for start, piece in self._edges_into(text, end):
                edge_loss = best_scores[end] - (
                    best_scores[start] + vocabulary.scores.item(piece)
                )
                ids = (
                    [piece] if piece != _UNKNOWN_ID else self._fallback(text[start:end])
                )
                heapq.heappush(
                    heap, (loss + edge_loss, start, next(tiebreaker), (ids, suffix))
                )

    def _edges_into(self, text: bytes, end: int) -> Iterator[tuple[int, int]]:
        is_single_char = True
        for start in range(end - 1, max(end - self._vocabulary.longest, 0) - 1, -1):
            if text[start] & 0xC0 != 0x80:
                piece = self._vocabulary.ids.get(text[start:end], _UNKNOWN_ID)
                if piece != _UNKNOWN_ID or is_single_char:
                    yield start, piece
                is_single_char = False

    def _fallback(self, char_bytes: bytes) -> list[int]:
        ids = self._vocabulary.byte_ids[list(char_bytes)].tolist()
        return ids if self._vocabulary.has_bytes else ids[:1]

    def _edges(self) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece match and out-of-vocabulary character."""
        vocabulary, data = self._vocabulary, self._data
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True)).astype(
            np.int32
        )
        start = char_offsets[:-1]
        char_end = char_offsets[1:]
        limit = self._bounds[1:].astype(np.int32)[self._segment_of[start]]
        end, state = start, np.ones(len(start), np.int32)
        edges = []
        while len(start):
            state = vocabulary.steps.ravel()[state << 8 | data[end]].astype(np.int32)
            end, piece = end + 1, vocabulary.piece_at[state]
            matched = np.flatnonzero(piece != _UNKNOWN_ID)
            edges.append((start[matched], end[matched], piece[matched]))
            active = np.flatnonzero(
                (state > 0) & (state < len(vocabulary.steps)) & (end < limit)
            )
            start = start[active]
            end = end[active]
            state = state[active]
            limit = limit[active]
        shortest_end = np.zeros(len(data), np.int32)
        for start, end, _ in reversed(edges[:4]):
            shortest_end[start] = end
        oov_chars = np.flatnonzero(shortest_end[char_offsets[:-1]] != char_end)
        unknown_ids = np.full(len(oov_chars), _UNKNOWN_ID, np.int32)
        edges.append((char_offsets[oov_chars], char_end[oov_chars], unknown_ids))
        return tuple(np.concatenate(part) for part in zip(*edges, strict=True))

    def _forward(self, start: np.ndarray, end: np.ndarray, piece: np.ndarray) -> tuple:
        """Score all nodes, one depth at a time, and return the edges as (source, target, piece)."""
        segment = self._segment_of[start]
        depth = end - self._bounds[segment]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        source = (start + segment)[order]
        target = (end + segment)[order]
        piece = piece[order]
        self._best = best_scores = np.full(self._first_nodes[-1], -np.inf)
        best_scores[self._first_nodes[:-1]] = 0
        for lo, hi in pairwise(sizes_to_offsets(np.bincount(depth)).tolist()):
            candidate_scores = (
                best_scores[source[lo:hi]] + self._vocabulary.scores[piece[lo:hi]]
            )
            np.maximum.at(best_scores, target[lo:hi], candidate_scores)
        return source, target, piece

    def _trace_back(
        self,
        backpointers: np.ndarray,
        last_piece: np.ndarray,
        second_best_loss: np.ndarray,
    ):
        """Backtrack to set each segment's best-path ``ids`` and the ``gaps`` to its second best."""
        self.gaps = np.full(len(self.scores), np.inf)
        on_path = np.zeros(len(backpointers), bool)
        segment = np.arange(len(self.scores))
        node = self._first_nodes[1:] - 1
        while len(node):
            on_path[node] = True
            self.gaps[segment] = np.minimum(self.gaps[segment], second_best_loss[node])
            active = backpointers[node] > self._first_nodes[segment]
            segment = segment[active]
            node = backpointers[node[active]]
        nodes = np.flatnonzero(on_path)
        piece_offsets = np.searchsorted(nodes, self._first_nodes)
        piece = last_piece[nodes]
        first_byte = backpointers[nodes] - offsets_to_segment_ids(piece_offsets)
        uses_byte_fallback = (piece == _UNKNOWN_ID) & self._vocabulary.has_bytes
        sizes = np.where(uses_byte_fallback, nodes - backpointers[nodes], 1)
        ids = np.repeat(piece, sizes)
        oov_indices = np.flatnonzero(piece == _UNKNOWN_ID)
        oov_bytes = self._data[
            concat_ranges(first_byte[oov_indices], sizes[oov_indices])
        ]
        ids[ids == _UNKNOWN_ID] = self._vocabulary.byte_ids[oov_bytes]
        self.ids = pa.ListArray.from_arrays(sizes_to_offsets(sizes)[piece_offsets], ids)


def best_segmentations(texts: pa.Array, vocabulary: Vocabulary, n: int) -> tuple:
    """Return each text's best-path ids and score, and the next n - 1 paths as edits to the best."""
    data, offsets = flatten_to_bytes(vocabulary.prepare(texts))
    boundaries = np.ones(len(data) + 1, bool)
    boundaries[1:-1] = ~vocabulary.joins.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    lattice = Lattice(encoded.dictionary, vocabulary)
    segments = encoded.indices.to_numpy()

    text_offsets = np.searchsorted(boundaries, offsets)
    pieces = lattice.ids.take(segments)
    token_offsets = pieces.offsets.to_numpy()
    ids = pa.ListArray.from_arrays(token_offsets[text_offsets], pieces.values)
    scores = np.bincount(
        offsets_to_segment_ids(text_offsets), lattice.scores[segments], len(texts)
    )

    gaps = lattice.gaps[segments]
    path_cache = {}
    alternatives = []
    for score, (start, end) in zip(
        scores.tolist(), pairwise(text_offsets.tolist()), strict=True
    ):
        beam = [(0.0, [])]
        for position in (start + _n_smallest_indices(gaps[start:end], n - 1)).tolist():
            if (segment := segments.item(position)) not in path_cache:
                path_cache[segment] = list(islice(lattice.paths(segment), n))
            best_path, *other_paths = path_cache[segment]
            edit_offset = token_offsets.item(position) - token_offsets.item(start)
            candidates = [
                (
                    loss + path.loss,
                    [*edits, (edit_offset, len(best_path.ids), path.ids)],
                )
                for loss, edits in beam
                for path in other_paths
            ]
            beam = sorted(beam + candidates)[:n]
        alternatives.append([(score - loss, edits) for loss, edits in beam[1:]])
    return ids, scores.astype(np.float64), alternatives


def _n_smallest_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of the n smallest values, preferring lower indices on ties."""
    if not 0 < n < len(values):
        return np.arange(min(n, len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, n - 1)[n - 1])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:n]])
