"""Group near-duplicate sets into families that are delta-encoded against a pivot set.

A family stores its pivot's shingles and each member's symmetric difference from the pivot
(``changes``). Comparing two families requires a full comparison of their pivots only; all other
distances are derived from the pivot distance and the deltas. Results are exact for any grouping,
which affects only performance. Pairs of individual sets are never emitted from a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.llm.batches import (
    map_batches,
    to_single_row_batch,
    lengths_to_parent_indices,
    concat_ranges,
)
from tastefit.llm.prefix_lists import JaccardThreshold
from tastefit.llm.set_cliques import (
    expand_to_family_pairs,
    build_clique_links,
    with_cliques,
)
from tastefit.operators.components import find_local_components
from tastefit.operators.joins import lookup
from tastefit.session import get_shuffle_partitions
from tastefit.sources.scratch import materialize

# Chunk size for matching the delta shingles shared by two families.
SHARED_AT_ONCE = 2048


class Family(NamedTuple):
    """Sets encoded against a pivot: member ``i`` has ``n_changes[i]`` consecutive ``changes``."""

    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    n_changes: np.ndarray
    changes: np.ndarray

    def having(self, shingles: np.ndarray) -> np.ndarray:
        """Return an indicator matrix of members by sorted ``shingles``, marking each member's delta."""
        columns = np.searchsorted(shingles, self.changes) % len(shingles)
        is_match = shingles[columns] == self.changes
        matrix = np.zeros((len(self.sizes), len(shingles)), np.float32)
        matrix[
            lengths_to_parent_indices(self.n_changes)[is_match], columns[is_match]
        ] = 1
        return matrix


# For each prefix shingle: the minimum size and maximum reach of the members whose prefix has it.
INDEX_ENTRIES = ("shingle", "size", "reach")
FAMILIES = ", ".join(
    f"{name} array<bigint>" for name in (*Family._fields, *INDEX_ENTRIES)
)


def build_families(
    sets: DataFrame, threshold: JaccardThreshold, family_sets: int, family_shingles: int
) -> DataFrame:
    """Group materialized ``sets`` with prefixes into one row per ``family``, keyed by pivot id.

    A set's ``anchor`` is the first shingle in its prefix that is over half as frequent as the last.
    This skips the set's own edits, so nearly all versions of a text share an anchor. Sets whose
    anchor occurs too late for them to match each other on it are grouped separately, so the index
    can prune them together. An anchor group with too many sets or shingles (a ``crowd``) is split
    into several families, and the families of its closely matching sets share a ``clique``.
    """
    is_frequent_sql = "transform(frequencies, n -> 2 * n > element_at(frequencies, -1))"
    n_unshared_sql = f"size * {100 - threshold.percent} div 100 + 1 - size(prefix)"
    anchored_sets = (
        sets.withColumn("size", F.array_size("shingles").cast("bigint"))
        .withColumn("at", F.expr(f"int(array_position({is_frequent_sql}, true)) - 1"))
        .selectExpr("*", "prefix[at] AS anchor", f"{n_unshared_sql} + at AS edits")
        .withColumn("late", ~threshold.links(F.col("size"), F.col("edits")))
    )
    load_factor = F.greatest(
        F.count("*") / family_sets, F.sum("size") / family_shingles
    )
    n_parts = F.ceil(load_factor).alias("parts")
    family_keys = ("anchor", "late", "clique", "part")
    hot_keys = anchored_sets.groupBy("anchor", "late").agg(
        F.expr("-1 - min(set_id) AS crowd"), F.expr("count(*) AS crowd_sets"), n_parts
    )
    hot_keys = materialize(hot_keys.filter("parts > 1").drop("parts"))
    assigned_sets = anchored_sets.selectExpr(
        "*", "bigint(NULL) AS clique", "1L AS parts"
    )
    if n_hot_keys := hot_keys.count():
        skewed_sets = lookup(
            anchored_sets, hot_keys, ["anchor", "late"], "inner", rows=n_hot_keys
        )
        skewed_sets = materialize(with_cliques(skewed_sets, threshold))
        # Count a hot key's few non-clique sets separately so they form few families to compare.
        skewed_sets = skewed_sets.withColumn("loose", F.isnull("clique"))
        part_counts = materialize(skewed_sets.groupBy("crowd", "loose").agg(n_parts))
        skewed_sets = lookup(
            skewed_sets, part_counts, ["crowd", "loose"], rows=2 * n_hot_keys
        )
        assigned_sets = lookup(
            assigned_sets, hot_keys, ["anchor", "late"], "left_anti", rows=n_hot_keys
        )
        assigned_sets = assigned_sets.union(skewed_sets.select(*assigned_sets.columns))
    return (
        assigned_sets.withColumn("part", F.expr("pmod(xxhash64(set_id), parts)"))
        .select(*family_keys, "edits", "set_id", "copies", "shingles", "prefix")
        .repartition(get_shuffle_partitions(sets.sparkSession), *family_keys)
        .groupBy(*family_keys)
        .applyInArrow(
            lambda members: _build_family(threshold, members),
            f"{FAMILIES}, clique bigint",
        )
        .withColumn("family", F.col("set_ids")[0])
    )


def verify_family_links(
    families: DataFrame, pairs: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Verify matches within families and across candidate ``pairs``: ``(set_id, root, partners)``.

    A set gets a row from each family comparison in which it has a match. ``root`` is a set in the
    same local connected component, and ``partners`` is the total ``copies`` of the sets it matches.
    One additional row covers all matches within its clique.
    """
    self_join_families = families.filter("size(set_ids) > 1 AND clique IS NULL")
    pairs = materialize(
        pairs.union(self_join_families.selectExpr("family AS a", "family AS b"))
    )
    if (cliques := families.filter("clique < 0")).isEmpty():
        return _meetings(families, pairs, threshold)
    verified_links = _meetings(
        families, expand_to_family_pairs(pairs, cliques), threshold
    )
    return verified_links.union(build_clique_links(cliques))


def _meetings(
    families: DataFrame, pairs: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    # Repartition explicitly: Spark cannot tell that each small row will gain two whole families.
    family_pairs = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "a", "b"
    )
    for side in "ab":
        fields = (F.col(name).alias(f"{side}_{name}") for name in Family._fields)
        family_data = families.select(F.col("family").alias(side), *fields)
        family_pairs = lookup(
            family_pairs, family_data, side, "inner", probe=pairs, may_broadcast=False
        )
    schema = "set_id bigint, root bigint, partners bigint"
    return map_batches(family_pairs, partial(_verify_family_pairs, threshold), schema)


def pairwise_set_distances(a: Family, b: Family) -> np.ndarray:
    """Return the symmetric difference size between each member of ``a`` and each member of ``b``.

    Each delta shingle adds 1 to the pivot distance, or subtracts 1 if the pivots differ on that
    shingle. A shingle in both members' deltas cancels out.
    """
    pivot_diff = np.setxor1d(a.pivot, b.pivot, assume_unique=True)

    def get_signs(deltas: np.ndarray) -> np.ndarray:
        return np.where(np.isin(deltas, pivot_diff), np.float32(-1), np.float32(1))

    adjustments_a, adjustments_b = (
        np.bincount(
            lengths_to_parent_indices(family.n_changes),
            get_signs(family.changes),
            len(family.sizes),
        )
        for family in (a, b)
    )
    distances_to_pivot_a = float(len(pivot_diff)) + adjustments_b
    distances = distances_to_pivot_a + adjustments_a[:, None]
    if a is b:
        # Skip shingles in only one member's delta, since they would only correct the diagonal.
        shared_shingles, member_counts = np.unique(a.changes, return_counts=True)
        shared_shingles = shared_shingles[member_counts > 1]
    else:
        shared_shingles = np.intersect1d(a.changes, b.changes)
    for start in range(0, len(shared_shingles), SHARED_AT_ONCE):
        chunk = shared_shingles[start : start + SHARED_AT_ONCE]
        distances -= (a.having(chunk) * (2 * get_signs(chunk))) @ b.having(chunk).T
    if a is b:
        np.fill_diagonal(distances, 0)
    return distances.astype(np.int64)


def find_bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-isolated vertices (rows, then columns) and the lowest vertex each can reach.

    In a dense matrix, each vertex's first edge is enough to connect most of the graph, so other
    edges are kept only if they still join two different components.
    """
    n_rows = len(adjacency)
    if np.count_nonzero(adjacency) > 4 * sum(adjacency.shape):
        first_edges = np.zeros_like(adjacency)
        component_ids = np.zeros(sum(adjacency.shape), np.int64)
        for axis in (0, 1):
            np.put_along_axis(
                first_edges, adjacency.argmax(axis, keepdims=True), True, axis
            )
        vertices, roots = find_bipartite_components(adjacency & first_edges)
        component_ids[vertices] = roots
        adjacency = adjacency & (
            first_edges | (component_ids[:n_rows, None] != component_ids[n_rows:])
        )
    rows, columns = np.nonzero(adjacency)
    return find_local_components(rows, n_rows + columns)


def _build_family(threshold: JaccardThreshold, members: pa.Table) -> pa.Table:
    """Build a family row. The member with the fewest edits is the pivot, as it is likely central."""
    members = members.sort_by([("edits", "ascending"), ("set_id", "ascending")])
    sets = members["shingles"].to_numpy()
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    deltas = [
        np.setxor1d(sets[0], shingle_set, assume_unique=True) for shingle_set in sets
    ]

    prefixes = members["prefix"].combine_chunks()
    lengths = prefixes.value_lengths().to_numpy()
    positions = concat_ranges(threshold.prefix_length(sizes) - lengths, lengths)
    shingles, shingle_indices = np.unique(prefixes.flatten(), return_inverse=True)
    min_size = np.full(len(shingles), sizes.max())
    max_reach = np.zeros(len(shingles), np.int64)
    np.minimum.at(min_size, shingle_indices, np.repeat(sizes, lengths))
    np.maximum.at(
        max_reach,
        shingle_indices,
        threshold.reach(np.repeat(sizes, lengths), positions),
    )

    family = Family(
        set_ids=members["set_id"].to_numpy(),
        copies=members["copies"].to_numpy(),
        sizes=sizes,
        pivot=sets[0],
        n_changes=np.array([len(shingle_set) for shingle_set in deltas]),
        changes=np.concatenate(deltas),
    )
    row = to_single_row_batch(
        **family._asdict(), shingle=shingles, size=min_size, reach=max_reach
    )
    return pa.table(row).append_column("clique", members["clique"][:1])


def _verify_family_pairs(
    threshold: JaccardThreshold, meetings: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    def iter_families(side: str) -> Iterator[Family]:
        columns = (meetings[f"{side}_{name}"] for name in Family._fields)
        return map(
            Family, *(column.to_numpy(zero_copy_only=False) for column in columns)
        )

    links = [
        _find_member_links(threshold, a, b)
        for a, b in zip(iter_families("a"), iter_families("b"))
    ]
    yield pa.record_batch(list(np.hstack(links)), ["set_id", "root", "partners"])


def _find_member_links(threshold: JaccardThreshold, a: Family, b: Family) -> np.ndarray:
    """Return a 3-row array of set id, root id and partner count, with a column per matched member."""
    is_self_pair = a.set_ids[0] == b.set_ids[0]
    adjacency = threshold.links(
        a.sizes[:, None] + b.sizes, pairwise_set_distances(a, a if is_self_pair else b)
    )
    if is_self_pair:
        adjacency = np.triu(adjacency, 1)
    vertices, roots = find_bipartite_components(adjacency)
    set_ids = np.append(a.set_ids, b.set_ids)
    partner_counts = np.append(adjacency @ b.copies, a.copies @ adjacency)
    return np.stack([set_ids[vertices], set_ids[roots], partner_counts[vertices]])
