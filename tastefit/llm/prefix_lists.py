"""Posting lists of prefix shingles, with positional filtering to skip entries within blocks.

The later the first shared shingle appears in either of two sets, the smaller their maximum overlap.
An entry's position therefore determines its ``reach``: the size of the largest set it can still
match. A posting list has one block per set size, sorted by position, so reach decreases within a
block. A probe skips the rest of a block at the first entry whose reach is below the probe's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.llm.batches import concat_ranges
from tastefit.operators.joins import lookup
from tastefit.session import get_shuffle_partitions
from tastefit.sources.scratch import materialize

# Approximate number of entry pairs generated per batch.
PAIRS_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class JaccardThreshold:
    """Integer bounds derived from a minimum Jaccard similarity in ``percent``."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the least similarity must be from 1 to 100 percent")

    def prefix_length(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return one plus the maximum number of a set's shingles that a matching set can lack."""
        return size * (100 - self.percent) // 100 + 1

    def reach(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set that lacks the first ``position`` shingles."""
        return (size - position) * (100 + self.percent) // self.percent - size

    def links(self, total_size: np.ndarray, diff_size: np.ndarray) -> np.ndarray:
        """Return whether two sets match, given their summed sizes and symmetric difference size."""
        return (100 - self.percent) * total_size >= (100 + self.percent) * diff_size


def candidate_pairs(families: DataFrame, list_entries: int) -> DataFrame:
    """Return distinct pairs ``(a, b)`` of different families or cliques whose sets may match.

    A clique has one entry per posting list, so its families are never paired with each other. A
    list with more than ``list_entries`` entries is split into buckets, and each pair of buckets is
    compared in its own task.
    """
    postings = families.selectExpr(
        "clique", "family", "inline(arrays_zip(shingle, size, reach))"
    )
    agg_exprs = (
        "IF(count(*) = 1, min(family), clique) family",
        "min(size) size",
        "max(reach) reach",
    )
    clique_entries = (
        postings.filter("clique < 0")
        .groupBy("clique", "shingle")
        .agg(*map(F.expr, agg_exprs))
    )
    entries = (
        postings.filter("clique IS NULL").unionByName(clique_entries).drop("clique")
    )
    n_buckets = F.ceil(F.count("*") / list_entries).alias("pieces")
    long_lists = materialize(
        entries.groupBy("shingle").agg(n_buckets).filter("pieces > 1")
    )
    return (
        lookup(entries, long_lists, "shingle")
        .fillna(1, "pieces")
        .selectExpr(
            "*",
            "pmod(xxhash64(family), pieces) AS own",
            "explode(sequence(0L, pieces - 1)) AS met",
        )
        .selectExpr(
            "xxhash64(shingle, least(own, met), greatest(own, met)) AS list",
            *("family", "size", "reach"),
        )
        .repartition(get_shuffle_partitions(families.sparkSession), "list")
        .sortWithinPartitions("list", "size", F.desc("reach"))
        .mapInArrow(_probe_posting_lists, "a bigint, b bigint")
        .filter("a != b")
        .distinct()
    )


def find_size_compatible_pairs(
    lists: np.ndarray, sizes: np.ndarray, reaches: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of entries in the same list where each reach covers the other's size.

    Entries must be sorted by list, size and descending reach. Each entry probes the preceding ones
    without scanning those that are incompatible.
    """
    is_list_start = np.append(True, lists[1:] != lists[:-1])
    is_block_start = is_list_start | np.append(True, sizes[1:] != sizes[:-1])
    list_ids = is_list_start.cumsum() - 1
    block_ids = is_block_start.cumsum() - 1
    block_starts = is_block_start.nonzero()[0]
    stride = max(sizes.max(), reaches.max()) + 1
    size_keys = (list_ids * stride + sizes)[block_starts]
    reach_keys = block_ids * stride - reaches

    # Within its list, a probe scans from the first block whose reach covers the probe's size to the
    # last block whose size is within the probe's reach.
    running_max_reach = np.maximum.accumulate(
        (list_ids * stride + reaches)[block_starts]
    )
    first_block = np.searchsorted(running_max_reach, list_ids * stride + sizes)
    end_block = np.searchsorted(
        size_keys, list_ids * stride + np.minimum(sizes, reaches), "right"
    )

    active_probes = np.flatnonzero(first_block < end_block)
    batch_ids = (
        np.cumsum(active_probes - block_starts[first_block[active_probes]] + 1)
        // PAIRS_AT_ONCE
    )
    for batch in np.split(active_probes, np.flatnonzero(np.diff(batch_ids)) + 1):
        n_blocks = end_block[batch] - first_block[batch]
        probes = np.repeat(batch, n_blocks)
        blocks = concat_ranges(first_block[batch], n_blocks)
        scan_ends = np.searchsorted(
            reach_keys, blocks * stride - sizes[probes], "right"
        )
        n_entries = np.minimum(scan_ends, probes) - block_starts[blocks]
        yield np.repeat(probes, n_entries), concat_ranges(
            block_starts[blocks], n_entries
        )


def _probe_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries in _rebatch_by_posting_list(batches):
        lists, families, sizes, reaches = (
            column.to_numpy() for column in entries.columns
        )
        for probes, candidates in find_size_compatible_pairs(lists, sizes, reaches):
            a, b = families[probes], families[candidates]
            yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _rebatch_by_posting_list(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted entries so that no posting list spans more than one batch."""
    pending = []
    for batch in batches:
        entries = pa.concat_batches([*pending, batch])
        lists = entries["list"].to_numpy()
        if last_list_start := np.searchsorted(lists, lists[-1]):
            yield entries[:last_list_start]
        pending = [entries[last_list_start:]]
    yield from pending
