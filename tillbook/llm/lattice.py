"""Subword segmentation lattices, with Viterbi decoding and n-best search."""

import heapq
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import flatten_to_bytes, lengths_to_offsets, concat_ranges

# Scores are fixed-point integers in this unit, so sums are exact and ties do not depend on summation order.
SCORE_UNIT = 2.0**-20
# This byte never occurs in UTF-8, so no piece can span a word boundary.
_WORD_END = 0xFF
_INT64_MAX = np.iinfo(np.int64).max


class Vocabulary:
    """Maps each piece id to its bytes and log-probability.

    ``byte_ids`` are the ids of the 256 byte-fallback pieces, which encode characters that have no
    piece of their own. Control pieces map to empty bytes.
    """

    def __init__(
        self, pieces: Sequence[bytes], scores: Sequence[float], byte_ids: Sequence[int]
    ):
        self.pieces = list(pieces)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.scores = np.round(np.array(scores) / SCORE_UNIT).astype(np.int64)

    def edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece match in ``data``, shortest first."""
        children, piece_by_node = self._trie
        is_char_start = data & 0xC0 != 0x80
        char_starts = np.flatnonzero(is_char_start).astype(np.int32)
        char_lengths = np.zeros(len(data), np.int32)
        char_lengths[char_starts] = np.diff(char_starts, append=len(data))
        needs_fallback = is_char_start & (data != _WORD_END)

        matches = []
        start = char_starts
        node = np.zeros(len(char_starts), np.intp)
        length = 0
        while len(start):
            node = children[node, data[start + length]]
            length = length + 1
            active = np.flatnonzero(node)
            start, node = start[active], node[active]
            piece = piece_by_node[node]
            match_starts = start[piece >= 0]
            needs_fallback[match_starts[char_lengths[match_starts] == length]] = False
            matches.append((match_starts, match_starts + length, piece[piece >= 0]))
        fallback_starts = concat_ranges(
            np.flatnonzero(needs_fallback), char_lengths[needs_fallback]
        ).astype(np.int32)
        return tuple(
            map(
                np.concatenate,
                zip(
                    (
                        fallback_starts,
                        fallback_starts + 1,
                        self.byte_ids[data[fallback_starts]],
                    ),
                    *matches,
                ),
            )
        )

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that cannot share a piece or a character with the preceding byte."""
        return self._apart.ravel()[np.roll(data, 1).astype(np.uint16) << 8 | data]

    def bytes_of(self, ids: np.ndarray) -> pa.Array:
        """Return the bytes for each id, or empty bytes for an unknown id."""
        return self._listed.take(
            np.where((ids >= 0) & (ids < len(self.pieces)), ids, len(self.pieces))
        )

    @cached_property
    def _apart(self) -> np.ndarray:
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for byte_pair in {pair for piece in self.pieces for pair in pairwise(piece)}:
            is_boundary[byte_pair] = False
        return is_boundary

    @cached_property
    def _listed(self) -> pa.Array:
        return pa.array([*self.pieces, b""], pa.binary())

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The trie's transition table by node and byte (0 if none), and the piece id ending at each node (-1 if none)."""
        fallback_ids = set(self.byte_ids.tolist())
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece and piece_id not in fallback_ids
        }
        prefixes = sorted(
            {b"", *(piece[:size] for piece in ids for size in range(1, len(piece) + 1))}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        for prefix in prefixes[1:]:
            children[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
        return children, np.array(
            [ids.get(prefix, -1) for prefix in prefixes], np.int32
        )


class Lattice:
    """Lattices for a batch of words after the forward Viterbi pass. Nodes are the positions between bytes.

    The best segmentation of word ``w`` is ``ids[offsets[w] : offsets[w + 1]]``, with score ``scores[w]``.
    ``regrets[w]`` is its margin over the second-best segmentation. Ties prefer the longer last piece.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, word_offsets = flatten_to_bytes(words, after=bytes([_WORD_END]))
        first = word_offsets[:-1]
        last = word_offsets[1:] - 1
        start, end, piece = vocabulary.edges(data)
        score = vocabulary.scores[piece]

        forward = np.full(len(data), -_INT64_MAX)
        forward[first] = 0
        depth = concat_ranges(np.zeros_like(first), np.diff(word_offsets))
        depth = depth.astype(np.min_scalar_type(depth.max(initial=0)))[start]
        for edges in np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))
        ):
            np.maximum.at(forward, end[edges], forward[start[edges]] + score[edges])

        slack = forward[end] - forward[start] - score
        best_edge = np.full(len(data), -1)
        margin = np.full(len(data), _INT64_MAX)
        tight_edges = np.flatnonzero(slack == 0)
        np.maximum.at(best_edge, end[tight_edges], tight_edges)
        slack[best_edge[best_edge >= 0]] = _INT64_MAX
        np.minimum.at(margin, end, slack)

        on_path, node = np.zeros(len(data), bool), last
        while len(node := node[best_edge[node] >= 0]):
            on_path[node] = True
            node = start[best_edge[node]]
        path = np.flatnonzero(on_path)
        self.ids = piece[best_edge[path]]
        self.offsets = np.searchsorted(path, word_offsets)
        self.scores = forward[last]
        self.regrets = np.minimum.reduceat(margin[path], self.offsets[:-1])

        incoming = np.argsort(end, kind="stable")
        self._incoming_offsets = memoryview(
            lengths_to_offsets(np.bincount(end, minlength=len(data)))
        )
        self._start, self._piece, self._score = (
            memoryview(array[incoming]) for array in (start, piece, score)
        )
        self._first = memoryview(first)
        self._last = memoryview(last)
        self._forward = memoryview(forward)

    def best_paths(self, words: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield segmentations of a word sequence, best first, as (score, piece ids per word).

        Runs A* search backward from the end. A node's forward score is an exact heuristic for the
        remaining path, so only nodes on the next path to be yielded are expanded.
        """
        prefix_scores = [
            0,
            *accumulate(self._forward[self._last[word]] for word in words),
        ]
        lifo_counter = count(0, -1)
        frontier = [
            (
                -prefix_scores[-1],
                next(lifo_counter),
                len(words) - 1,
                self._last[words[-1]],
                0,
                None,
            )
        ]
        while frontier:
            _, _, word_index, node, backward, backpointer = heapq.heappop(frontier)
            if node == self._first[words[word_index]]:
                if word_index == 0:
                    yield backward, _backtrack_paths(backpointer, len(words))
                    continue
                word_index -= 1
                node = self._last[words[word_index]]
            for edge in range(
                self._incoming_offsets[node], self._incoming_offsets[node + 1]
            ):
                start = self._start[edge]
                score = backward + self._score[edge]
                estimate = prefix_scores[word_index] + self._forward[start] + score
                step = (word_index, self._piece[edge], backpointer)
                heapq.heappush(
                    frontier,
                    (-estimate, next(lifo_counter), word_index, start, score, step),
                )


def _backtrack_paths(backpointer: tuple | None, words: int) -> list[list[int]]:
    segmentations = [[] for _ in range(words)]
    while backpointer:
        word_index, piece, backpointer = backpointer
        segmentations[word_index].append(piece)
    return segmentations
