"""Vectorized application of ranked byte-pair encoding (BPE) merges to independent fragments."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from tastefit.llm.batches import lengths_to_offsets

# Vectorized merging is quadratic in fragment length, so longer fragments use a heap.
MAX_VECTORIZED_LENGTH = 128


class MergeRules:
    """BPE rules ``(left, right, merged)`` over token ids, applied by rank, leftmost match first."""

    def __init__(self, rules: np.ndarray) -> None:
        left, right, merged = rules.astype(np.int32).T
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)
        self._merged = merged

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the merged tokens of each fragment ``symbols[offsets[i]:offsets[i + 1]]``.

        Fragments must be non-empty. Those of equal length are processed as one matrix. Each row
        applies its highest-priority merge and moves to the matrix that is one symbol narrower, or
        is finished if no rule applies.
        """
        lengths = np.diff(offsets)
        finished = [
            (np.array([i]), self._apply_by_heap(symbols[offsets[i] : offsets[i + 1]]))
            for i in np.flatnonzero(lengths > MAX_VECTORIZED_LENGTH)
        ]
        max_length = int(lengths[lengths <= MAX_VECTORIZED_LENGTH].max(initial=1))
        fragment_ids = np.empty(0, np.int64)
        rows = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.uint32)
        for length in range(max_length, 0, -1):
            new_ids = np.flatnonzero(lengths == length)
            new_rows = symbols[offsets[new_ids, None] + np.arange(length)]
            fragment_ids, rows = np.concatenate(
                [fragment_ids, new_ids]
            ), np.concatenate([rows, new_rows])
            ranks = np.concatenate(
                [ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])]
            )
            active = (ranks < len(self._merged)).any(axis=1)
            finished.append((fragment_ids[~active], rows[~active]))
            if length > 1:
                fragment_ids = fragment_ids[active]
                rows, ranks = self._merge_once(rows[active], ranks[active])
        sizes = np.concatenate(
            [np.full(len(tokens), tokens.shape[1]) for _, tokens in finished]
        )
        flat_tokens = np.concatenate([tokens.ravel() for _, tokens in finished])
        order = np.argsort(
            np.concatenate([fragment_ids for fragment_ids, _ in finished]),
            kind="stable",
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(sizes), flat_tokens).take(
            order
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if no rule matches."""
        rule_indices = self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return rule_indices.astype(np.uint32).reshape(left.shape)

    def _merge_once(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_rows, n_pairs = ranks.shape
        row_indices = np.arange(n_rows)
        merge_pos = ranks.argmin(axis=1)
        merged = self._merged[ranks[row_indices, merge_pos]]
        before_merge = np.arange(n_pairs) < merge_pos[:, None]
        rows = np.where(before_merge, rows[:, :-1], rows[:, 1:])
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows[row_indices, merge_pos] = merged
        for changed_pos in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((changed_pos >= 0) & (changed_pos < n_pairs - 1))
            col = changed_pos[row]
            ranks[row, col] = self._ranks(rows[row, col], rows[row, col + 1])
        return rows, ranks

    def _apply_by_heap(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long fragment using a heap and a linked list, returning a one-row matrix."""
        tokens, end = symbols.tolist(), len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = self._ranks(symbols[:-1], symbols[1:]).tolist() + [None]
        heap = [
            (rank, pos)
            for pos, rank in enumerate(ranks[:-1])
            if rank < len(self._merged)
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed] = int(self._merged[rank]), None
            ranks[pos] = ranks[removed] = None
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair) if pair in self._pairs else None
                    )
                    if ranks[left] is not None:
                        heapq.heappush(heap, (ranks[left], left))
        return np.array([[token for token in tokens if token is not None]], np.int32)
