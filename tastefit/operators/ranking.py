"""Top-k queries, global ranks and running totals that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastefit.operators.joins import lookup
from tastefit.sources.scratch import materialize
from tastefit.sources.tables import create_local_dataframe

SortOrder = Sequence[Column | str]


def top_k(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows in ascending ``order``, with a 1-based rank in ``place``.

    Negate a sort column for descending order.
    """
    entry = F.struct(
        F.struct(*order).alias("key"), F.struct(*rows.columns).alias("row")
    )
    return (
        rows.orderBy(*order)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries.row"))
        .selectExpr("pos + 1 AS place", "col.*")
    )


def top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a task sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def top_k_with_ties(counts: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows by ``n`` in each group, including ties, which share a ``place``.

    Any number of rows may tie, so ranks are computed on the distinct counts and then joined back.
    """
    counts = materialize(counts)
    if not by:
        top_counts = [row.n for row in counts.select("n").orderBy(F.desc("n")).take(k)]
        rank = F.array_position(
            F.lit(top_counts).cast("array<bigint>"), F.col("n")
        ).cast("int")
        return counts.filter(F.col("n") >= min(top_counts, default=0)).withColumn(
            "place", rank
        )
    running_count = F.sum("count").over(Window.partitionBy(*by).orderBy(F.desc("n")))
    ranks = (
        counts.groupBy(*by, "n")
        .count()
        .withColumn("place", running_count - F.col("count") + 1)
        .filter(F.col("place") <= k)
        .select(*by, "n", F.col("place").cast("int"))
    )
    return lookup(counts, materialize(ranks), [*by, "n"], "inner")


def running_totals(rows: DataFrame, order: SortOrder, **measures: Column) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer measure.

    ``running_totals(rows, order, place=F.lit(1))`` numbers the rows. Rows are range-partitioned
    into one range per shuffle partition. Each range is summed independently and offset by the
    totals of the preceding ranges. Rows that tie in ``order`` may fall into different ranges.
    """
    ranges = sorted_ranges(rows, order)
    offsets, cumulative = [], [0] * len(measures)
    range_totals = ranges.groupBy("_range").agg(*map(F.sum, measures.values()))
    for range_id, *sums in sorted(range_totals.collect()):
        offsets.append((range_id, cumulative))
        cumulative = [offset + total for offset, total in zip(cumulative, sums)]
    offsets_df = create_local_dataframe(
        rows.sparkSession, offsets, "_range int, _before array<bigint>"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_cols = (
        (F.get("_before", index) + F.sum(measure).over(window)).alias(name)
        for index, (name, measure) in enumerate(measures.items())
    )
    return ranges.join(F.broadcast(offsets_df), "_range").select(
        *rows.columns, *total_cols
    )


def running_totals_by(
    rows: DataFrame, key: str, order: SortOrder, *measures: str
) -> DataFrame:
    """Replace each of ``measures`` with its cumulative sum per ``key``, including the current row.

    Unlike a window partitioned by ``key``, this splits a hot key across several range partitions.
    Only the totals of each range's last key carry forward. ``rows`` is read twice and should be
    materialized.
    """
    ranges = sorted_ranges(rows, [key, *order])
    per_key = ranges.groupBy("_range", key).agg(
        F.array(*map(F.sum, measures)).alias("sums")
    )
    last_keys = per_key.groupBy("_range").agg(F.max(F.struct(key, "sums")))
    offsets, prev_key, cumulative = [], None, [0] * len(measures)
    for range_id, (last_key, sums) in sorted(last_keys.collect()):
        offsets.append((range_id, prev_key, cumulative))
        cumulative = (
            [a + b for a, b in zip(cumulative, sums)] if last_key == prev_key else sums
        )
        prev_key = last_key
    schema = "_into int, _key bigint, _before array<double>"
    offsets_df = F.broadcast(create_local_dataframe(rows.sparkSession, offsets, schema))
    window = Window.partitionBy("_range", key).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    total_cols = {
        name: F.zeroifnull(F.get("_before", index)).cast(rows.schema[name].dataType)
        + F.sum(name).over(window)
        for index, name in enumerate(measures)
    }
    condition = (F.col("_range") == F.col("_into")) & F.col(key).eqNullSafe(
        F.col("_key")
    )
    return (
        ranges.join(offsets_df, condition, "left")
        .withColumns(total_cols)
        .select(*rows.columns)
    )


def with_position(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``position``, a 0-based global row number."""
    numbered = running_totals(rows, order, position=F.lit(1))
    return numbered.withColumn("position", F.col("position") - 1)


def sorted_ranges(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_range``.

    The result is materialized because range boundaries come from a random sample.
    """
    return materialize(
        rows.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order, "_source")
        .select(*rows.columns, F.spark_partition_id().alias("_range"))
    )
