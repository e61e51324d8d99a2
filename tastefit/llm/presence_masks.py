"""Top-k document retrieval within a shard for weighted query terms, using presence-mask grouping.

Each term has a bitmap of the documents that contain it. Together, these bitmaps give each document
a mask of its matching terms. A document's score is bounded by the sum of the maximum scores of the
terms in its mask, so distinct masks are evaluated in descending order of that upper bound, stopping
once it falls below the current k-th best score.
"""

from __future__ import annotations

import numpy as np

from tastefit.llm.batches import lengths_to_offsets, lengths_to_parent_indices

# Terms per group refinement pass. Leaves room for the group id in a 64-bit mask.
TERM_BATCH_SIZE = 40

# Maximum number of (term, document) pairs scored per batch.
CELLS_AT_ONCE = 1 << 20


class PresenceBitmaps:
    """Bitmap index of term postings in one shard. ``evaluated`` counts the documents scored so far.

    The posting list of term ``t`` is ``doc_indices[offsets[t]:offsets[t + 1]]``, which must be
    non-empty and sorted ascending. Each posting scores its ``impacts`` entry times the term weight.
    """

    def __init__(
        self,
        n_documents: int,
        offsets: np.ndarray,
        doc_indices: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self._n_documents = n_documents
        self._impacts = np.append(impacts, 0)
        self._highest = np.maximum.reduceat(impacts, offsets[:-1])
        self._bitmaps = np.zeros((len(offsets) - 1, n_documents // 64 + 1), "<u8")
        np.add.at(
            self._bitmaps,
            (lengths_to_parent_indices(np.diff(offsets)), doc_indices // 64),
            _bit_mask(doc_indices),
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._bitmaps))[:-1].reshape(
            self._bitmaps.shape
        )
        self.evaluated = 0

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and scores of the top ``k`` documents above 0; lower indices win ties."""
        group_ids, upper_bounds = self._mask_groups(
            terms, weights * self._highest[terms]
        )
        group_ranks = np.empty(len(upper_bounds), np.min_scalar_type(len(upper_bounds)))
        group_ranks[np.argsort(-upper_bounds)] = np.arange(len(upper_bounds))
        candidates = np.argsort(group_ranks[group_ids], kind="stable")

        doc_indices = scores = np.empty(0, np.int64)
        min_score = 1
        batch_size = 4 * k
        max_batch_size = max(CELLS_AT_ONCE // len(terms), 1)
        # A mask whose upper bound equals the k-th score can still win the tie-break.
        while len(
            candidates := candidates[upper_bounds[group_ids[candidates]] >= min_score]
        ):
            batch_size = min(2 * batch_size, max_batch_size)
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            doc_indices = np.append(doc_indices, batch)
            scores = np.append(scores, weights @ self._impacts_of(terms, batch))
            top_k = np.lexsort((doc_indices, -scores))[:k]
            doc_indices = doc_indices[top_k]
            scores = scores[top_k]
            min_score = max(scores[-1], 1) if len(scores) == k else 1
            self.evaluated += len(batch)
        return doc_indices[scores > 0], scores[scores > 0]

    def _mask_groups(
        self, terms: np.ndarray, max_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's mask group id and each group's score upper bound."""
        group_ids = np.zeros(self._n_documents, np.int64)
        upper_bounds = np.zeros(1, np.int64)
        for start in range(0, len(terms), TERM_BATCH_SIZE):
            term_slice = slice(start, start + TERM_BATCH_SIZE)
            bitmaps = self._bitmaps[terms[term_slice]].view(np.uint8)
            present = np.unpackbits(
                bitmaps, axis=1, count=self._n_documents, bitorder="little"
            )
            masks = group_ids.copy()
            for bits in present:
                masks <<= 1
                masks |= bits
            unique_masks, refined_ids = np.unique(masks, return_inverse=True)
            representatives = np.empty(len(unique_masks), np.int64)
            representatives[refined_ids] = np.arange(self._n_documents)
            upper_bounds = (
                upper_bounds[group_ids[representatives]]
                + max_scores[term_slice] @ present[:, representatives]
            )
            group_ids = refined_ids
        return group_ids, upper_bounds

    def _impacts_of(self, terms: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Return the term-by-document impact matrix, locating postings by prefix popcount."""
        bitmap_indices = (terms[:, None], doc_indices // 64)
        bits = _bit_mask(doc_indices)
        words = self._bitmaps[bitmap_indices]
        postings = self._before[bitmap_indices] + np.bitwise_count(words & (bits - 1))
        return np.where(words & bits, self._impacts[postings], 0)


def _bit_mask(doc_indices: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (doc_indices % 64).astype(np.uint64)
