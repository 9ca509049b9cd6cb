"""SentencePiece segmentation as a best-path search over a lattice in the max-plus semiring."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from deskline.llm import ragged
from deskline.llm.texts import TextBuffer, is_utf8_continuation

_LATTICE_BYTES = 1 << 17
_CACHE_BITS = 20


class MergeOrder:
    """Checks which pieces can be adjacent in a valid BPE encoding.

    A sequence of pieces is the BPE encoding of its text if and only if each piece, and each adjacent pair, is the
    encoding of its own text (Berglund and van der Merwe, 2023). A pair is checked by replaying both pieces' merges.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._scores = np.append(scores, -np.inf)
        splits = (
            (piece[:i], piece[i:], merged_id)
            for piece, merged_id in ids.items()
            for i in range(1, len(piece))
        )
        merges = {
            (ids[left], ids[right]): merged_id
            for left, right, merged_id in splits
            if left in ids and right in ids
        }
        self._merges = ragged.PairTable(merges, missing=len(scores))
        # Per piece and merge step: the leftmost and rightmost symbols, and the score of the next merge.
        shape = (len(scores), max(map(len, ids)))
        self._left, self._right = np.full((2, *shape), len(scores), np.int32)
        self._next = np.full(shape, -np.inf, np.float32)
        self.reachable = {}
        merge_scores = {
            pair: float(scores[merged_id]) for pair, merged_id in merges.items()
        }
        for piece, piece_id in ids.items():
            symbols = [ids.get(character, len(scores)) for character in piece]
            for step in range(len(piece)):
                self._left[piece_id, step], self._right[piece_id, step] = (
                    symbols[0],
                    symbols[-1],
                )
                pair_scores = [
                    merge_scores.get(pair, -np.inf) for pair in pairwise(symbols)
                ]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                self._next[piece_id, step], merge_idx = best_score, pair_scores.index(
                    best_score
                )
                symbols[merge_idx : merge_idx + 2] = [
                    merges[symbols[merge_idx], symbols[merge_idx + 1]]
                ]
            if symbols == [piece_id]:
                self.reachable[piece] = piece_id

    @cached_property
    def _recent(self) -> np.ndarray:
        return np.full(1 << _CACHE_BITS, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = ragged.pack_pair_keys(left, right)
        slots = ragged.hash_to_slots(keys, _CACHE_BITS)
        cache_entries = self._recent[slots]
        misses = np.flatnonzero(cache_entries >> 1 != keys)
        if misses.size:
            self._recent[slots[misses]] = cache_entries[misses] = (
                keys[misses] << 1
            ) | self._replay(left[misses], right[misses])
        return (cache_entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay merges by descending score, then left to right. A pair is invalid if a merge crosses its boundary."""
        is_valid = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        max_steps = self._next.shape[1]
        left, right = left * max_steps, right * max_steps
        while active_pairs.size:
            cross_score = self._scores[
                self._merges.get(self._right.take(left), self._left.take(right))
            ]
            left_score = self._next.take(left)
            right_score = self._next.take(right)
            is_merged = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[active_pairs[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            advance_left = left_score >= right_score
            active_pairs = active_pairs[is_active]
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
        return is_valid


class PieceLattice:
    """A segmentation lattice whose arcs are the pieces matching a text, with byte fallback for unknown characters.

    In a unigram model, an arc's weight is its piece's score. In a BPE model, the weight is 0 if the piece can follow
    the previous one and -inf otherwise, leaving exactly one finite path. ``none`` is the sentinel id for no piece.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        is_bpe: bool,
    ):
        self.none = len(scores)
        self._scores = np.append(np.float32(scores), 0.0)
        self._merge_order = MergeOrder(ids, self._scores) if is_bpe else None
        self._byte_ids = np.array(byte_ids, np.int32)
        self.lengths = np.zeros(self.none + 1, np.int64)
        self.lengths[self._byte_ids] = 1
        self._is_character = np.zeros(self.none + 1, bool)
        self._always_apart = np.tile(~is_utf8_continuation(np.arange(256)), 256)
        trie_edges, node_to_piece = {}, {}
        for piece, piece_id in (self._merge_order.reachable if is_bpe else ids).items():
            piece_bytes, node = piece.encode(), 0
            for byte in piece_bytes:
                node = trie_edges.setdefault((node, byte), len(trie_edges) + 1)
            (
                node_to_piece[node],
                self.lengths[piece_id],
                self._is_character[piece_id],
            ) = (piece_id, len(piece_bytes), len(piece) == 1)
            for left_byte, right_byte in pairwise(piece_bytes):
                self._always_apart[left_byte << 8 | right_byte] = False
        self._children = ragged.PairTable(trie_edges, missing=0)
        self._piece_at = np.array(
            [node_to_piece.get(node, -1) for node in range(len(trie_edges) + 1)],
            np.int32,
        )

    def seams(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of split points: positions on every path, as no piece contains the byte pair around them."""
        is_split_point = np.ones(len(data), bool)
        is_split_point[1:] = self._always_apart[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        return is_split_point

    def arcs(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and piece id of every arc."""
        text_ends = np.repeat(texts.offsets[1:], texts.lengths)
        start = np.flatnonzero(~is_utf8_continuation(texts.data))
        node, length = np.zeros(len(start), np.int32), 0
        starts, pieces = [start[:0]], [node[:0]]
        while start.size:
            node = self._children.get(node, texts.data[start + length])
            length = length + 1
            piece = self._piece_at[node]
            matches = np.flatnonzero(piece >= 0)
            starts.append(start[matches])
            pieces.append(piece[matches])
            active = np.flatnonzero((node > 0) & (start + length < text_ends[start]))
            start, node = start[active], node[active]
        start = np.concatenate(starts)
        piece = np.concatenate(pieces)
        char_arcs = np.flatnonzero(self._is_character[piece])
        needs_fallback = np.ones(len(texts.data), bool)
        needs_fallback[
            ragged.concat_ranges(start[char_arcs], self.lengths[piece[char_arcs]])
        ] = False
        return (
            np.r_[start, np.flatnonzero(needs_fallback)],
            np.r_[piece, self._byte_ids[texts.data[needs_fallback]]],
        )

    def weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._merge_order:
            return np.where(
                self._merge_order.stay_apart(prev_pieces, pieces), 0.0, -np.inf
            )
        return self._scores[pieces]

    def forward(
        self, texts: TextBuffer, prev_pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass, vectorised over all texts. ``prev_pieces`` holds the piece preceding each text.

        A text of n bytes has n + 1 nodes. Returns each text's offset into the node arrays and, for each node, the score
        and last piece of the best path to it.
        """
        start, piece = self.arcs(texts)
        text_idx = ragged.segment_ids(texts.offsets)[start]
        step = start - texts.offsets[text_idx]
        order = np.argsort(
            step.astype(np.min_scalar_type(step.max(initial=0))), kind="stable"
        )
        source = (start + text_idx)[order]
        piece = piece[order]
        target = source + self.lengths[piece]

        offsets = texts.offsets + np.arange(len(texts) + 1)
        scores = np.full(offsets[-1], -np.inf)
        last_pieces = np.full(offsets[-1], self.none, np.int32)
        scores[offsets[:-1]], last_pieces[offsets[:-1]] = 0, prev_pieces
        for begin, stop in pairwise(
            ragged.lengths_to_offsets(np.bincount(step)).tolist()
        ):
            sources = source[begin:stop]
            pieces = piece[begin:stop]
            targets = target[begin:stop]
            candidate_scores = scores[sources] + self.weights(
                last_pieces[sources], pieces
            )
            improved = np.flatnonzero(candidate_scores > scores[targets])
            targets = targets[improved]
            scores[targets], last_pieces[targets] = (
                candidate_scores[improved],
                pieces[improved],
            )
        return offsets, scores, last_pieces

    def best_paths(
        self, texts: TextBuffer, prev_pieces: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and piece ids of each text's best path, deduplicating spans between split points first."""
        spans, offsets = texts.cut(self.seams(texts.data))
        span_ids, unique_spans = spans.numbered()
        span_prev_pieces = np.full(len(unique_spans), self.none)
        if prev_pieces is not None:
            non_empty_idx = np.flatnonzero(texts.lengths)
            first_spans = spans.to_arrow().take(offsets[non_empty_idx])
            span_ids[offsets[non_empty_idx]] = len(unique_spans) + np.arange(
                len(first_spans)
            )
            unique_spans = TextBuffer.of(
                pa.concat_arrays([unique_spans.to_arrow(), first_spans])
            )
            span_prev_pieces = np.r_[span_prev_pieces, prev_pieces[non_empty_idx]]
        piece_counts = np.zeros(len(unique_spans), np.int64)
        pieces = [np.zeros(0, np.int32)]
        for span_slice in ragged.bounded_slices(unique_spans.lengths, _LATTICE_BYTES):
            piece_counts[span_slice], path = self._backtrace(
                unique_spans[span_slice], span_prev_pieces[span_slice]
            )
            pieces.append(path)
        gather_idx = ragged.concat_ranges(
            ragged.lengths_to_offsets(piece_counts)[span_ids], piece_counts[span_ids]
        )
        return (
            ragged.lengths_to_offsets(piece_counts[span_ids])[offsets],
            np.concatenate(pieces)[gather_idx],
        )

    def _backtrace(
        self, texts: TextBuffer, prev_pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets, _, last_pieces = self.forward(texts, prev_pieces)
        on_path = np.zeros(len(last_pieces), bool)
        node = offsets[1:] - 1
        start_node = offsets[:-1]
        while node.size:
            on_path[node] = True
            node = node - self.lengths[last_pieces[node]]
            node, start_node = node[node > start_node], start_node[node > start_node]
        return ragged.segment_count(on_path, offsets), last_pieces[on_path]
