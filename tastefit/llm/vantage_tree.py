"""Per-shard vantage-point tree for maximum inner product search (Yianilos 1993).

The inner product is not a metric, so vectors are scaled into the unit ball and lifted onto the unit
sphere with an extra coordinate, which is 0 for queries. On the sphere, the nearest neighbor has the
largest inner product (Bachrach et al. 2014) and the triangle inequality holds.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Rounding tolerances for lifted distances, and for inner products relative to their upper bound.
DISTANCE_TOLERANCE = 1e-6
INNER_PRODUCT_TOLERANCE = 1e-11

RESCORE_BATCH_SIZE = 8192


class VantageTree:
    """A complete binary tree over ``vectors``, in which each node has half of its parent's rows.

    Node ``i`` has children ``2i + 1`` (closer to its vantage point) and ``2i + 2``. ``vantages[i]``
    is the row index of that vantage point, or -1 for a leaf. ``shells[i]`` holds the minimum and
    maximum distance from the parent's vantage point to the node's rows.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        vantages: np.ndarray,
        shells: np.ndarray,
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.vantages = vantages
        self.shells = shells
        self.longest = l2_norms(vectors).max()

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
        """Build a tree, splitting nodes at the median distance from their least central row."""
        norms = l2_norms(vectors)
        extra_coord = np.sqrt(1 - (norms / norms.max()) ** 2)
        points = np.column_stack([vectors / norms.max(), extra_coord])
        num_internal_nodes = 2 ** ((len(ids) - 1) // leaf_size).bit_length() - 1
        order = np.argsort(ids)
        spans = [(0, len(ids))]
        shells = [(0.0, np.pi)]
        vantages = []
        for node in range(num_internal_nodes):
            start, end = spans[node]
            node_points, half = points[order[start:end]], (end - start) // 2
            vantage = (node_points @ node_points.mean(axis=0)).argmin()
            vantages.append(order[start + vantage])
            distances = angular_distances(node_points @ node_points[vantage])
            order[start:end] = order[start:end][np.argsort(distances, kind="stable")]
            spans += [(start, start + half), (start + half, end)]
            shells += [
                (part[0], part[-1]) for part in np.split(np.sort(distances), [half])
            ]
        vantage_rows = np.append(
            np.argsort(order)[vantages], np.full(num_internal_nodes + 1, -1)
        )
        return cls(ids[order], vectors[order], vantage_rows, np.array(shells))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        approx_factor: float,
        min_scores: np.ndarray | float = -np.inf,
    ) -> TreeSearch:
        """Find the top ``k`` rows for each query, excluding its own id; see :class:`TreeSearch`.

        Rows with an inner product below the query's minimum score may be omitted.
        """
        search = TreeSearch(self, query_ids, queries, k, min_scores)
        query_indices = np.arange(len(queries))
        search.descend(0, 0, len(self.ids), query_indices)
        # A coarse pass over the most promising leaves tightens the bounds for the final pass.
        for relaxation in (2 * approx_factor, approx_factor):
            search.backtrack(0, 0, len(self.ids), query_indices, relaxation)
        search.add_copies()
        return search

    @cached_property
    def groups(self) -> np.ndarray:
        """The group id of each row, shared by rows with identical vectors."""
        row_bytes = np.ascontiguousarray(self.vectors).view(
            f"V{self.vectors[0].nbytes}"
        )
        return np.unique(row_bytes.ravel(), return_inverse=True)[1]


class TreeSearch:
    """Traversal state and running top-k results for a batch of queries.

    ``scores`` and ``ids`` have one row per query, best match first; a score of ``-inf`` marks an
    empty slot. A node is pruned for a query if the triangle inequality shows that none of its rows
    beats the k-th best by more than ``approx_factor``. ``compared`` counts query-row comparisons.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | float,
    ) -> None:
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._largest_products = l2_norms(queries) * tree.longest
        self._floor_radii = angular_distances(min_scores / self._largest_products)
        self._scanned = np.zeros((len(tree.vantages), len(queries)), bool)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = 0

    def descend(self, node: int, start: int, end: int, active: np.ndarray) -> None:
        """Route each query to a single leaf and scan it to get an initial bound."""
        if self._tree.vantages[node] < 0:
            return self._scan(node, start, end, active)
        nearest_side = self._gaps(node, active).argmin(axis=0)
        for side, child in enumerate(_children(node, start, end)):
            self.descend(*child, active[nearest_side == side])

    def backtrack(
        self, node: int, start: int, end: int, active: np.ndarray, approx_factor: float
    ) -> None:
        """Scan the unvisited leaves that may still contain a better match."""
        if self._tree.vantages[node] < 0:
            return self._scan(node, start, end, active[~self._scanned[node, active]])
        branches = zip(self._gaps(node, active), _children(node, start, end))
        for lower_bounds, child in sorted(branches, key=lambda branch: branch[0].sum()):
            child_active = active[
                lower_bounds <= self._radius(active, approx_factor) + DISTANCE_TOLERANCE
            ]
            if len(child_active):
                self.backtrack(*child, child_active, approx_factor)

    def add_copies(self) -> None:
        """Merge in each match's lowest-id duplicates so that pruning never affects tie-breaking."""
        ids = self._tree.ids
        groups = self._tree.groups
        k = self.ids.shape[1]
        id_order = np.argsort(ids)
        sizes = np.bincount(groups)
        filled = self.scores > -np.inf
        member_ids = ids[np.lexsort((ids, groups))]
        group_offsets = np.cumsum(sizes) - sizes
        matched_groups = groups[
            id_order[np.searchsorted(ids, self.ids[filled], sorter=id_order)]
        ]
        pairs, first_indices = np.unique(
            np.nonzero(filled)[0] * len(sizes) + matched_groups, return_index=True
        )
        (query_indices, matched_groups), scores = (
            np.divmod(pairs, len(sizes)),
            self.scores[filled][first_indices],
        )
        # Check k + 1 duplicates, since one of them may be the query itself.
        for rank in range(k + 1):
            has_more = sizes[matched_groups] > max(rank, 1)
            query_indices = query_indices[has_more]
            matched_groups = matched_groups[has_more]
            scores = scores[has_more]
            duplicate_ids = member_ids[group_offsets[matched_groups] + rank]
            in_top_k = (self.ids[query_indices] == duplicate_ids[:, None]) & (
                self.scores[query_indices] > -np.inf
            )
            is_new = (duplicate_ids != self._query_ids[query_indices]) & ~in_top_k.any(
                axis=1
            )
            self._offer(query_indices[is_new], scores[is_new], duplicate_ids[is_new])

    def _radius(self, active: np.ndarray, approx_factor: float) -> np.ndarray:
        """Return the search radius implied by the minimum score and the relaxed k-th best score."""
        cosines = self.scores[active, -1] / self._largest_products[active]
        return np.fmin(
            relaxed_radius(cosines, approx_factor), self._floor_radii[active]
        )

    def _gaps(self, node: int, active: np.ndarray) -> np.ndarray:
        """Return lower bounds on the distance from each query to the rows of each child."""
        products = self._queries[active] @ self._tree.vectors[self._tree.vantages[node]]
        distances = angular_distances(products / self._largest_products[active])
        shells = self._tree.shells[2 * node + 1 : 2 * node + 3]
        return np.maximum(shells[:, :1] - distances, distances - shells[:, 1:])

    def _scan(self, leaf: int, start: int, end: int, active: np.ndarray) -> None:
        self._scanned[leaf, active], k = True, self.ids.shape[1]
        vectors = self._tree.vectors[start:end]
        ids = self._tree.ids[start:end]
        products = self._queries[active] @ vectors.T
        products[self._query_ids[active, None] == ids] = -np.inf
        self.compared += products.size
        thresholds = self.scores[active, -1]
        if len(ids) > k:
            unfilled = np.isinf(thresholds)
            thresholds[unfilled] = np.partition(products[unfilled], -k)[:, -k]
        thresholds -= INNER_PRODUCT_TOLERANCE * self._largest_products[active]
        rows, columns = np.nonzero(products > thresholds[:, None])
        for batch_start in range(0, len(rows), RESCORE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + RESCORE_BATCH_SIZE)
            query_indices = active[rows[batch]]
            candidates = columns[batch]
            # Rescore pairwise: matmul may round identical vectors differently and break their tie.
            self._offer(
                query_indices,
                (self._queries[query_indices] * vectors[candidates]).sum(axis=1),
                ids[candidates],
            )

    def _offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        affected = np.unique(query_indices)
        k = self.ids.shape[1]
        query_indices = np.append(query_indices, np.repeat(affected, k))
        scores = np.append(scores, self.scores[affected])
        ids = np.append(ids, self.ids[affected])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], affected)[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected] = scores[top_k], ids[top_k]


def relaxed_radius(cosines: np.ndarray, approx_factor: float) -> np.ndarray:
    """Return the radius needed to beat ``cosines`` by ``approx_factor`` in distance or in score.

    Relaxing by distance alone would over-prune when norms vary widely, since nearly all lifted
    points are then roughly equidistant from a query. A cosine of ``-inf`` gives an infinite radius.
    """
    product_radius = angular_distances(
        np.maximum(cosines * approx_factor, cosines / approx_factor)
    )
    return np.where(
        cosines == -np.inf,
        np.inf,
        np.maximum(angular_distances(cosines) / approx_factor, product_radius),
    )


def _children(node: int, start: int, end: int) -> tuple[tuple[int, int, int], ...]:
    middle = start + (end - start) // 2
    return (2 * node + 1, start, middle), (2 * node + 2, middle, end)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0.0)


def angular_distances(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to geodesic distances, for which the triangle inequality is tightest."""
    return np.arccos(np.clip(cosines, -1, 1))
