"""Compute each group's k-skyband: the terms that could rank in the top k by any overuse score.

A term dominates another in its group if its group count ``n`` is no lower, its language-wide count
``lang_n`` is no higher, and it sorts earlier in UTF-8 order. It then ranks higher under any score
that increases with ``n``, decreases with ``lang_n`` and breaks ties by term, regardless of rounding.
Terms with ``k`` dominators can therefore be pruned before totals are known (Papadias et al. 2005).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.llm.batches import gathered

# Maximum merge fan-in: the number of partitions from which one task merges a group's skybands.
MERGED_AT_ONCE = 64

# Number of terms finalized per block. Each block is then compared against all later terms.
FRONT = 256

SLAB_BYTES, SLAB_ROWS = 32 * 1024 * 1024, 500_000


def compute_skyband(terms: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """Return a superset of the ``(*group, term, n, lang_n)`` rows with fewer than ``k`` dominators.

    Each partition computes a local skyband, and these are merged with a second skyband pass.
    """

    def prune_partitions(df: DataFrame) -> DataFrame:
        ordered = df.select(*group, "term", "n", "lang_n").sortWithinPartitions(
            *group, "term"
        )
        return ordered.mapInArrow(
            partial(_filter_partition_skybands, group, k), ordered.schema
        )

    merge_key = F.expr(f"spark_partition_id() div {MERGED_AT_ONCE}")
    local_skybands = prune_partitions(terms).withColumn("merger", merge_key)
    return prune_partitions(local_skybands.repartition(*group, "merger"))


def skyband_indices(n: np.ndarray, lang_n: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of terms with fewer than ``k`` dominators, given one group in UTF-8 order.

    A pruned term need not be counted against later terms, because its own dominators already are.
    """
    pending = np.arange(len(n))
    n_dominators = np.zeros(len(n), np.int64)
    while len(pending):
        block, rest = pending[:FRONT], pending[FRONT:]
        dominates = (n[block, None] >= n[block]) & (
            lang_n[block, None] <= lang_n[block]
        )
        n_dominators[block] += np.triu(dominates, 1).sum(axis=0)
        n_dominators[rest] += _count_points_within_limits(
            -n[block], lang_n[block], -n[rest], lang_n[rest]
        )
        pending = rest[n_dominators[rest] < k]
    return np.flatnonzero(n_dominators < k)


def _count_points_within_limits(
    x: np.ndarray, y: np.ndarray, x_limit: np.ndarray, y_limit: np.ndarray
) -> np.ndarray:
    """Count the points with ``x <= x_limit`` and ``y <= y_limit`` for each pair of limits."""
    (xs, rows), (ys, columns) = (
        np.unique(values, return_inverse=True) for values in (x, y)
    )
    grid = np.zeros((len(xs) + 1, len(ys) + 1), np.int64)
    np.add.at(grid, (rows + 1, columns + 1), 1)
    prefix_sums = grid.cumsum(axis=0).cumsum(axis=1)
    return prefix_sums[
        np.searchsorted(xs, x_limit, "right"), np.searchsorted(ys, y_limit, "right")
    ]


def _filter_partition_skybands(
    group: Sequence[str], k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter sorted rows to each group's skyband, carrying only the last skyband across batches."""
    carryover = []
    for batch in gathered(batches, SLAB_BYTES, SLAB_ROWS):
        rows = pa.concat_batches([*carryover, batch])
        n, lang_n = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
        key_changes = [
            np.asarray(pc.not_equal(rows[name][1:], rows[name][:-1])) for name in group
        ]
        group_indices = np.split(
            np.arange(len(rows)), np.flatnonzero(np.any(key_changes, axis=0)) + 1
        )
        *finished, last = (
            idx[skyband_indices(n[idx], lang_n[idx], k)] for idx in group_indices
        )
        if finished:
            yield rows.take(np.concatenate(finished))
        carryover = [rows.take(last)]
    yield from carryover
