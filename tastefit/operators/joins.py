"""Skew-aware joins that balance hot keys across the cluster."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tastefit.operators.partitioning import SPLITS_PER_TASK, SALT, HotKeys, cluster_by
from tastefit.session import (
    get_broadcast_threshold,
    get_rows_per_task,
    get_shuffle_partitions,
)
from tastefit.sources.scratch import materialize

WORD_BYTES = 8


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    rows: int | None = None,
    probe: DataFrame | None = None,
    clustered_by: str | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with one row per join key, handling key skew.

    The table is broadcast only if its measured size is within the broadcast threshold. Otherwise
    both sides are shuffled, and keys that exceed the per-task row target are salted across
    several tasks, each of which receives a copy of the lookup row.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        rows: An upper bound on the table's row count, which avoids measuring a fixed-width table.
            A table that has to be measured is read twice and should be materialized.
        probe: A DataFrame with the same hot keys as ``facts`` that is cheaper to sample.
        clustered_by: The clustering column of ``facts``. Clustering is restored after a shuffle.
        may_broadcast: False for a table that should never pass through the driver, however small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    probe = facts if probe is None else probe
    if may_broadcast and _is_broadcastable(table, rows):
        joined = facts.join(F.broadcast(table), join_keys, how)
    else:
        joined = _shuffle_join(facts, table, join_keys, how, HotKeys(probe, join_keys))
        joined = cluster_by(joined, clustered_by, probe) if clustered_by else joined
    return joined.select(
        *facts.columns, *(c for c in joined.columns if c not in facts.columns)
    )


class SkewedLookupTable(NamedTuple):
    """A left-join lookup table with a broadcast ``head`` of popular keys and a shuffled ``tail``.

    When facts will be shuffled by another key, call :meth:`start` before that shuffle and
    :meth:`finish` after it, so that only tail rows carry lookup values through the shuffle.
    """

    on: str
    head: DataFrame | None
    tail: DataFrame | None

    @classmethod
    def of(
        cls, table: DataFrame, on: str, rows: int | None = None
    ) -> SkewedLookupTable:
        """Split a materialized table by its ``popularity`` column, which must be positive.

        See :func:`lookup` for ``rows``.
        """
        values = table.drop("popularity")
        if _is_broadcastable(values, rows):
            return cls(on, values, None)
        min_bucket = None
        n_head = 0
        extra_bytes = 0
        bucket = F.floor(F.log2("popularity"))
        stats = table.groupBy(bucket).agg(
            F.count("*"), *map(F.sum, _variable_width_sizes(values))
        )
        for bucket_id, n_rows, *sizes in sorted(stats.collect())[::-1]:
            n_head = n_head + n_rows
            extra_bytes = extra_bytes + sum(filter(None, sizes))
            if fits_broadcast(
                table.sparkSession, n_head, len(values.columns), extra_bytes
            ):
                min_bucket = bucket_id
        if min_bucket is None:
            return cls(on, None, values)
        parts = table.filter(bucket >= min_bucket), table.filter(bucket < min_bucket)
        return cls(on, *(part.drop("popularity") for part in parts))

    def start(self, facts: DataFrame, probe: DataFrame | None = None) -> DataFrame:
        """Join the tail to facts with no match in the head. See :func:`lookup` for ``probe``."""
        if self.tail is None:
            return facts
        if self.head is None:
            return lookup(facts, self.tail, self.on, probe=probe, may_broadcast=False)
        keys = F.broadcast(self.head.select(self.on))
        tail_facts = facts.join(keys, self.on, "left_anti").select(*facts.columns)
        probe = tail_facts if probe is None else probe.join(keys, self.on, "left_anti")
        joined = lookup(
            tail_facts, self.tail, self.on, probe=probe, may_broadcast=False
        )
        return joined.unionByName(
            facts.join(keys, self.on, "left_semi"), allowMissingColumns=True
        )

    def finish(self, facts: DataFrame) -> DataFrame:
        """Broadcast join the head to the output of :meth:`start`, without a shuffle."""
        if self.head is None:
            return facts
        aliases = {name: f"_head_{name}" for name in self.head.drop(self.on).columns}
        joined = facts.join(
            F.broadcast(self.head.withColumnsRenamed(aliases)), self.on, "left"
        )
        lookup_cols = {
            name: F.col(alias) if self.tail is None else F.coalesce(alias, name)
            for name, alias in aliases.items()
        }
        return joined.withColumns(lookup_cols).select(
            *dict.fromkeys([*facts.columns, *aliases])
        )


def skew_aware_lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str,
    rows: int,
    clustered_by: str | None = None,
) -> DataFrame:
    """Run a left :func:`lookup` on a fixed-width table with key frequencies in ``popularity``.

    If the whole table is too large to broadcast, the most popular keys that fit are broadcast and
    only the long-tail facts are shuffled.
    """
    split_table = SkewedLookupTable.of(table, on, rows)
    values = table.drop("popularity")
    if split_table.head is None or split_table.tail is None:
        return lookup(facts, values, on, rows=rows, clustered_by=clustered_by)
    head = F.broadcast(split_table.head)
    tail_facts = facts.join(head, on, "left_anti").select(*facts.columns)
    joined_tail = lookup(tail_facts, values, on, rows=rows, clustered_by=clustered_by)
    return joined_tail.unionByName(facts.join(head, on))


def lookup_for_top_k(top_rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Left join a top-k result to ``table``, filtering the table by key instead of shuffling it.

    Both broadcasts are bounded by the row count of ``top_rows``, which the caller must limit.
    """
    matches = table.join(F.broadcast(top_rows.select(on)), on, "left_semi")
    joined = top_rows.join(F.broadcast(matches), on, "left")
    return joined.select(
        *top_rows.columns, *(column for column in table.columns if column != on)
    )


def match_many(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join of two deduplicated tables that may both be skewed.

    A key whose join output exceeds the per-task row target is salted over a grid with one cell per
    task-sized chunk. Each left row is replicated across one grid row and each right row across one
    grid column, so every pair matches exactly once. Both inputs are read twice and should be
    materialized.
    """
    spark, keys = left.sparkSession, list(on)
    capacity = get_rows_per_task(spark)
    max_cells = SPLITS_PER_TASK * get_shuffle_partitions(spark)
    left_counts = left.groupBy(*keys).agg(F.count("*").cast("double").alias("n_left"))
    salt_grids = materialize(
        left_counts.join(right.groupBy(*keys).agg(F.count("*").alias("n_right")), keys)
        .withColumn(
            "cells", F.expr(f"least(n_left * n_right / {capacity}, {max_cells})")
        )
        .filter("cells > 1")
        .withColumn(
            "_rows", F.expr("ceil(least(sqrt(cells * n_left / n_right), cells))")
        )
        .selectExpr(*keys, "_rows", "ceil(cells / _rows) AS _columns")
    )
    if not (n_hot_keys := salt_grids.count()):
        return left.join(right, keys)

    def add_salts(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        with_grid = lookup(df, salt_grids, keys, rows=n_hot_keys).fillna(
            1, ["_rows", "_columns"]
        )
        hash_salt = F.pmod(F.xxhash64(*df.columns), f"{hash_axis}s").alias(hash_axis)
        replica_salt = F.expr(
            f"explode(sequence(0, {replica_axis}s - 1)) AS {replica_axis}"
        )
        return with_grid.select(*df.columns, hash_salt, replica_salt)

    salt_cols = ["_row", "_column"]
    # Fix the partition count because a cell's input size understates its join output.
    left, right = (
        side.repartition(get_shuffle_partitions(spark), *keys, *salt_cols)
        for side in (
            add_salts(left, *salt_cols),
            add_salts(right, *reversed(salt_cols)),
        )
    )
    return left.join(right.hint("merge"), keys + salt_cols).drop(*salt_cols)


def fits_broadcast(
    spark: SparkSession, rows: int, columns: int, extra_bytes: int = 0
) -> bool:
    """Return whether a table of this shape fits within the broadcast threshold.

    ``extra_bytes`` is the total size of its strings and arrays.
    """
    return rows * (columns + 1) * WORD_BYTES + extra_bytes <= get_broadcast_threshold(
        spark
    )


def _variable_width_sizes(table: DataFrame) -> list[Column]:
    size_exprs = []
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(F.octet_length(field.name) + WORD_BYTES)
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append((F.array_size(field.name) + 2) * WORD_BYTES)
    return size_exprs


def _is_broadcastable(table: DataFrame, rows: int | None) -> bool:
    size_exprs = _variable_width_sizes(table)
    sizes = []
    if rows is None or size_exprs:
        rows, *sizes = table.agg(F.count("*"), *map(F.sum, size_exprs)).first()
    return fits_broadcast(
        table.sparkSession, rows, len(table.columns), sum(filter(None, sizes))
    )


def _shuffle_join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    # Without the hint, Spark could still broadcast the table based on its file size.
    if not hot_keys:
        return facts.join(table.hint("merge"), keys, how)
    # Align the key types: hot keys are identified by hash, which depends on the data type.
    aligned = table.withColumns(
        {key: F.col(key).cast(facts.schema[key].dataType) for key in keys}
    )
    replicated = hot_keys.repeated(aligned).hint("merge")
    return hot_keys.dealt_out(facts).join(replicated, [*keys, SALT], how).drop(SALT)
