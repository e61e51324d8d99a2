"""Ordered per-key operations: lag/lead, sessionization and as-of joins.

Regular keys need one shuffle and a window. Hot keys are split into sorted ranges instead, each
with its own window partition. State is carried across ranges through a boundary table, which has
fewer than two rows per shuffle partition and is therefore broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastefit.operators.partitioning import HotKeys
from tastefit.operators.ranking import sorted_ranges


def with_neighbours(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Add each row's 1-based ``position`` in its key and its ``previous`` and ``following`` rows.

    The adjacent rows are structs of all non-key columns, and null at either end. Rows are sorted
    ascending by ``order`` and then by the remaining columns, nulls first. Null keys are grouped
    like any other key. With ``distinct``, rows are deduplicated without an extra shuffle.
    """
    sort_cols = [
        *order,
        *(name for name in rows.columns if name not in (*keys, *order)),
    ]
    row_struct = F.struct(*sort_cols)
    hot_keys = HotKeys(rows, keys)

    def maybe_deduplicate(df: DataFrame) -> DataFrame:
        return df.distinct() if distinct else df

    def add_window_columns(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return df.withColumns(
            {
                "position": F.row_number().over(window).cast("bigint"),
                "previous": F.lag(row_struct).over(window),
                "following": F.lead(row_struct).over(window),
            }
        )

    regular_df = add_window_columns(
        maybe_deduplicate(rows.filter(~hot_keys.is_hot).repartition(*keys)), *keys
    )
    if not hot_keys:
        return regular_df
    ranges = sorted_ranges(
        maybe_deduplicate(rows.filter(hot_keys.is_hot)), [*keys, *sort_cols]
    )
    range_window = Window.partitionBy(*keys).orderBy("_range")
    boundaries = ranges.groupBy(*keys, "_range").agg(
        (F.sum(F.count("*")).over(range_window) - F.count("*")).alias("_earlier"),
        F.lag(F.max(row_struct)).over(range_window).alias("_last_before"),
        F.lead(F.min(row_struct)).over(range_window).alias("_first_after"),
    )
    hot_df = _join_boundaries(
        add_window_columns(ranges, *keys, "_range"), boundaries, keys
    ).select(
        *rows.columns,
        F.col("_earlier") + F.col("position"),
        F.coalesce("previous", "_last_before"),
        F.coalesce("following", "_first_after"),
    )
    return regular_df.union(hot_df)


def sessions(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    *aggregates: Column,
    until: str | None = None,
) -> DataFrame:
    """Sessionize ``rows``, returning one row per key and session.

    Each row has a 1-based ``session_no``, ``started``, ``ended`` and the ``aggregates``. A session
    ends when the integer ``time_col`` advances by more than ``gap`` and has no maximum length.
    Rows with a null time are dropped. Null keys are grouped like any other key.

    With ``until``, each row is an interval from ``time_col`` to that column, if it is later. This
    lets existing sessions be merged with each other and with new rows, without their source rows.
    """
    if gap < 0:
        raise ValueError(f"the gap cannot be negative: {gap}")
    rows = rows.filter(F.isnotnull(time_col))
    hot_keys = HotKeys(rows, keys)
    start = F.col(time_col)
    end = F.greatest(start, until) if until else start

    def assign_sessions(
        df: DataFrame, initial_end: Column, *partition_cols: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(time_col)
        previous_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_checks = (
            F.try_subtract(start, "_reached") > gap,
            start > F.col("_reached"),
            F.lit(True),
        )
        session_no = F.sum(F.coalesce(*gap_checks).cast("bigint")).over(window)
        with_previous_end = df.withColumn(
            "_reached", F.greatest(previous_end, initial_end)
        )
        return with_previous_end.withColumn("session_no", session_no)

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        bounds = F.min(start).alias("started"), F.max(end).alias("ended")
        return df.groupBy(*keys, "session_no").agg(*bounds, *aggregates)

    regular_df = aggregate_sessions(
        assign_sessions(hot_keys.gathered(rows), F.lit(None), *keys)
    )
    if not hot_keys:
        return regular_df
    ranges = sorted_ranges(rows.filter(hot_keys.is_hot), [*keys, time_col])
    # Rows that continue a session from an earlier range get session number 0 within their range.
    ranges = _with_prefix_aggregate(ranges, keys, F.max(F.max(end)), "_reached")
    ranges = assign_sessions(ranges, F.col("_reached"), *keys, "_range")
    ranges = _with_prefix_aggregate(
        ranges, keys, F.sum(F.max("session_no")), "_earlier"
    )
    hot_df = ranges.withColumn(
        "session_no", F.expr("coalesce(_earlier, 0) + session_no")
    )
    return regular_df.union(aggregate_sessions(hot_df))


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    name: str,
    *,
    forward: bool = False,
    strict: bool = False,
    tolerance: int | None = None,
) -> DataFrame:
    """Join each row to its key's latest event at or before ``time_col``, as the struct ``name``.

    The struct holds the event's non-key columns, ``time_col`` first, and is null if no event
    matches. Events with the same time are sorted ascending by their other columns, nulls first. As
    in any join, a null key or time never matches; such rows are kept and never shuffled. Only the
    returned row-event pairs are generated. Both inputs should be materialized.

    Args:
        forward: Match the earliest event at or after the row's time instead.
        strict: Exclude events at exactly the row's time.
        tolerance: Maximum time difference between the row and the event. Requires integer times.
    """
    if tolerance is not None and tolerance < 0:
        raise ValueError(f"the tolerance cannot be negative: {tolerance}")
    is_joinable = reduce(and_, map(F.isnotnull, (*keys, time_col)))
    event_struct = F.struct(time_col, *events.drop(*keys, time_col).columns).alias(
        "_event"
    )
    left_df = rows.filter(is_joinable).withColumn("_turn", F.lit(-1 if strict else 1))
    right_df = events.filter(is_joinable).select(
        *keys, time_col, event_struct, F.lit(0).alias("_turn")
    )
    timeline = left_df.unionByName(right_df, allowMissingColumns=True)
    order = [F.desc(time_col) if forward else F.asc(time_col), "_turn"]
    agg_fn, merge_fn = (F.min, F.least) if forward else (F.max, F.greatest)

    def match_events(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        nearest_event = agg_fn("_event").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn(name, nearest_event).filter("_turn != 0")

    hot_keys = HotKeys(timeline, keys)
    output_cols = [*rows.columns, name]
    matched = match_events(timeline.filter(~hot_keys.is_hot), *keys).select(
        *output_cols
    )
    if hot_keys:
        ranges = sorted_ranges(timeline.filter(hot_keys.is_hot), [*keys, *order])
        ranges = _with_prefix_aggregate(
            ranges, keys, agg_fn(agg_fn("_event")), "_earlier"
        )
        # Events with the same time can span ranges, so the best match may be in an earlier range.
        hot_df = match_events(ranges, *keys, "_range").withColumn(
            name, merge_fn(name, "_earlier")
        )
        matched = matched.union(hot_df.select(*output_cols))
    if tolerance is not None:
        in_tolerance = F.try_subtract(time_col, F.col(name)[time_col]).between(
            -tolerance, tolerance
        )
        matched = matched.withColumn(name, F.when(in_tolerance, F.col(name)))
    return matched.unionByName(rows.filter(~is_joinable), allowMissingColumns=True)


def _with_prefix_aggregate(
    ranges: DataFrame, keys: Sequence[str], summary: Column, name: str
) -> DataFrame:
    """Add ``summary``, an aggregate of per-range aggregates, over each key's preceding ranges."""
    range_window = Window.partitionBy(*keys).orderBy("_range")
    prefix_agg = summary.over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    ).alias(name)
    return _join_boundaries(
        ranges, ranges.groupBy(*keys, "_range").agg(prefix_agg), keys
    )


def _join_boundaries(
    ranges: DataFrame, boundaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join the range boundaries, using a struct join key for null-safe equality."""
    join_key = F.struct(*keys, "_range")
    keyed_boundaries = boundaries.withColumn("_stretch", join_key).drop(*keys, "_range")
    return ranges.withColumn("_stretch", join_key).join(
        F.broadcast(keyed_boundaries), "_stretch"
    )
