"""Skew-aware partitioning and salting. These affect data distribution only, never query results."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastefit.session import get_rows_per_task, get_shuffle_partitions
from tastefit.sources.scratch import materialize
from tastefit.sources.tables import create_local_dataframe

SALT = "_salt"
SAMPLED_COLUMN = "_sampled"
SAMPLED_ROWS_PER_TASK = 48

# Splits are hash-partitioned, so several small ones balance better than one that fills a task.
SPLITS_PER_TASK = 4

# Target size of a task holding many unsalted keys, as a multiple of the per-key row limit.
KEYS_PER_TASK = 10

# Rows batched into arrays are cheaper, so a batch uses this larger multiple.
KEYS_PER_BATCH = 20


class HotKeys:
    """Keys that exceed the per-task row target, with the number of salt values for each.

    Hot keys are detected by sampling, which affects only partitioning and never the result. At most
    one is tracked per shuffle partition, since any other key is smaller than an average partition.
    ``n_rows`` is the estimated total row count, or 0 if it does not exceed the hot key threshold.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Sample ``rows``, unless they already hold a sample from :func:`count_and_sample`."""
        self.keys = keys
        n_partitions = get_shuffle_partitions(rows.sparkSession)
        threshold, fraction = _get_sampling_params(rows.sparkSession)
        if SAMPLED_COLUMN not in rows.columns:
            rows = (
                rows.select(*keys)
                .sample(fraction, seed=0)
                .withColumn(SAMPLED_COLUMN, F.lit(1))
            )
        counts = dict(
            rows.select(F.xxhash64(*keys).alias("_key"), SAMPLED_COLUMN)
            .rollup("_key")
            .agg(F.sum(SAMPLED_COLUMN).alias("count"))
            .filter(f"count > {threshold}")
            .orderBy(F.desc("count"))
            .take(n_partitions + 1)
        )
        self.n_rows = round(counts.pop(None, 0) / fraction)
        hot_counts = counts.items()
        self.pieces = {
            key: math.ceil(SPLITS_PER_TASK * min(n_partitions, n / threshold))
            for key, n in hot_counts
        }

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def is_hot(self) -> Column:
        hashes = ", ".join(f"{key}L" for key in self.pieces)
        return (
            F.expr(f"xxhash64({', '.join(self.keys)}) IN ({hashes})")
            if self
            else F.lit(False)
        )

    def gathered(self, rows: DataFrame, growth: float = 1) -> DataFrame:
        """Filter out hot keys and shuffle the remaining rows with :func:`repartition_by_size`.

        ``growth`` is the number of rows the next step produces per input row.
        """
        return repartition_by_size(
            rows.filter(~self.is_hot), self.keys, self.n_rows * growth
        )

    def dealt_out(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT``, assigning salt values round-robin to rows with hot keys.

        Unlike hashing, round-robin also separates exact duplicates. Hot rows are sorted first so
        that a retried task assigns the same salts as the failed attempt.
        """
        sort_key = F.when(
            F.col("_pieces") > 1, F.xxhash64(*rows.columns)
        ).asc_nulls_last()
        salt = F.monotonically_increasing_id() % F.col("_pieces")
        sorted_rows = self._with_pieces(rows).sortWithinPartitions(sort_key)
        return sorted_rows.withColumn(SALT, salt).drop("_pieces")

    def repeated(self, table: DataFrame) -> DataFrame:
        """Add ``SALT``, replicating each hot key's row once per salt value."""
        salt = F.expr("explode(sequence(0L, _pieces - 1))")
        return self._with_pieces(table).withColumn(SALT, salt).drop("_pieces")

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        salt_counts = create_local_dataframe(
            rows.sparkSession, self.pieces.items(), "_key bigint, _pieces bigint"
        )
        keyed = rows.withColumn("_key", F.xxhash64(*self.keys))
        return (
            keyed.join(F.broadcast(salt_counts), "_key", "left")
            .fillna(1, "_pieces")
            .drop("_key")
        )


class KeyPartitionedRows(NamedTuple):
    """Rows split for aggregation: ``whole`` is partitioned by key and ``hot`` is left unshuffled.

    Spark runs a partial aggregation before shuffling. With nearly as many groups as rows, that
    wastes task memory, and with many aggregates it makes the shuffle larger than the input rows.
    """

    keys: Sequence[str]
    whole: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        probe: DataFrame | None = None,
        growth: float = 1,
    ) -> KeyPartitionedRows:
        """Split off the rows with hot keys and repartition the rest by ``keys``.

        ``probe`` is an optional DataFrame with the same keys that is cheaper to sample.
        """
        hot = HotKeys(rows if probe is None else probe, keys)
        return cls(
            keys, hot.gathered(rows, growth), rows.filter(hot.is_hot) if hot else None
        )

    def with_totals(self, **aggregates: Column) -> KeyPartitionedRows:
        """Add the named per-key ``aggregates`` to every row, broadcasting those of hot keys."""
        window = Window.partitionBy(*self.keys)
        key = F.struct(*self.keys).alias("_key")
        cold = self.whole.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        if self.hot is None:
            return self._replace(whole=cold)
        totals = self.hot.groupBy(key).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        hot = self.hot.select("*", key).join(F.broadcast(totals), "_key").drop("_key")
        return self._replace(whole=cold, hot=hot)

    def apply(self, func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``func`` to both parts and union the results. It must not mix rows across keys."""
        return (
            func(self.whole)
            if self.hot is None
            else func(self.whole).union(func(self.hot))
        )


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], n_rows: float
) -> DataFrame:
    """Repartition by ``keys``, exceeding the session's partition count if ``n_rows`` needs it."""
    spark = rows.sparkSession
    n_partitions = math.ceil(n_rows / (KEYS_PER_TASK * get_rows_per_task(spark)))
    if n_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(max(n_partitions, get_shuffle_partitions(spark)), *keys)


def estimate_batch_count(spark: SparkSession, n_rows: float) -> int:
    """Estimate how many array batches ``n_rows`` needs to bound batch size and use all cores."""
    n_tasks = n_rows / get_rows_per_task(spark)
    parallelism = min(n_tasks, spark.sparkContext.defaultParallelism)
    return math.ceil(max(n_tasks / KEYS_PER_BATCH, parallelism, 1))


def count_and_sample(rows: DataFrame, group_col: str, key: str) -> DataFrame:
    """Count rows by ``group_col`` and sample ``key`` in a single scan.

    Summing ``n`` by ``group_col`` gives exact counts. The result is a small materialized table that
    can be used as the ``probe`` for hot key detection.
    """
    is_sampled = F.rand(seed=0) < _get_sampling_params(rows.sparkSession)[1]
    tagged = rows.select(group_col, F.when(is_sampled, F.struct(key)).alias("drawn"))
    counts = F.count("*").alias("n"), F.count("drawn").alias(SAMPLED_COLUMN)
    groups = tagged.groupBy(group_col, "drawn").agg(*counts)
    return materialize(groups.select(group_col, "n", "drawn.*", SAMPLED_COLUMN))


def cluster_by(rows: DataFrame, key: str, probe: DataFrame | None = None) -> DataFrame:
    """Repartition and sort within partitions by ``key``, salting hot keys across tasks.

    A later aggregation by that key shuffles about one row per key instead of nearly one per input
    row. ``probe`` is an optional DataFrame with the same hot keys that is cheaper to sample.
    """
    hot_keys = HotKeys(rows if probe is None else probe, [key])
    salted, keys = (
        (hot_keys.dealt_out(rows), [key, SALT]) if hot_keys else (rows, [key])
    )
    return (
        repartition_by_size(salted, keys, hot_keys.n_rows)
        .drop(SALT)
        .sortWithinPartitions(key)
    )


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``copy``, a 1-based row number within each group of identical rows."""
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    return repeat_rows(materialize(counts), "_copies")


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based ``copy`` number.

    Counts must be positive. Large counts are expanded in chunks on separate tasks. ``rows`` should
    be materialized.
    """
    chunk_size = get_rows_per_task(rows.sparkSession)
    columns = rows.drop(count_col).columns
    groups = rows.withColumnRenamed(count_col, "_copies")
    small_groups = groups.filter(f"_copies <= {chunk_size}").selectExpr(
        "*", "1L AS _first"
    )
    large_groups = (
        groups.filter(f"_copies > {chunk_size}")
        .selectExpr("*", f"explode(sequence(1L, _copies, {chunk_size})) AS _first")
        .repartition(get_shuffle_partitions(rows.sparkSession))
    )
    return small_groups.unionByName(large_groups).selectExpr(
        *columns,
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, _copies))) AS copy",
    )


def _get_sampling_params(spark: SparkSession) -> tuple[int, float]:
    """Return the sample size for one task's worth of rows and the matching sampling fraction."""
    sample_size = min(SAMPLED_ROWS_PER_TASK, get_rows_per_task(spark))
    return sample_size, sample_size / get_rows_per_task(spark)
