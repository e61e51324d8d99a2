"""Sliding-window aggregates that run in linear time and use no subtraction.

Time is split into periods of the frame's length, so each frame is a suffix of one period plus a
prefix of the next and needs only two running aggregates (van Herk 1992). Spark's built-in range
frame recomputes every frame from scratch. Subtracting running totals does not support min or max,
and would let one huge value destroy the precision of all later frames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastefit.functions.dates import period_index
from tastefit.operators.partitioning import (
    KeyPartitionedRows,
    HotKeys,
    repartition_by_size,
)
from tastefit.session import get_rows_per_task

# A row's role in a period, in sort order at equal offsets: a row from the previous period that
# has just left the frame, a row from the current period, or a marker for the end of a frame.
ROLES = EXPIRING, OWN, END = range(3)

# Number of consecutive periods of a key (an era) that share a task. Only rows near an era boundary
# are replicated to a second task.
PERIODS_PER_ERA = 16

# Together with the keys, these columns determine which task computes a frame.
PARTITION_KEYS = ("_era", "_slice")


class Measure(NamedTuple):
    """A ``value``, its ``aggregate`` and the ``merge`` that combines two partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> Measure:
    """Return a sum measure, which is 0 for a frame without values."""
    return Measure(value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b))


def lowest(value: Column | str) -> Measure:
    """Return a minimum measure, which is null for a frame without values."""
    return Measure(value, F.min, F.least)


def highest(value: Column | str) -> Measure:
    """Return a maximum measure, which is null for a frame without values."""
    return Measure(value, F.max, F.greatest)


def compute_trailing_sums(
    rows: DataFrame, keys: Sequence[str], time_col: str, span: int, **values: Column
) -> DataFrame:
    """Sum each value over a trailing window of ``span`` time units, per key and distinct time."""
    measures = {name: total(value) for name, value in values.items()}
    return aggregate_sliding_windows(rows, keys, time_col, span, [0], **measures).drop(
        "lead"
    )


def aggregate_sliding_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: int,
    leads: Sequence[int],
    with_place: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Aggregate the measures over a sliding window per key, distinct time and ``lead``.

    Each frame covers the ``span`` time units ending at time + lead. A lead of 0 gives the trailing
    frame, -1 the frame just before the time, ``span // 2`` the centred frame and ``span - 1`` the
    frame starting at that time. All ``leads`` share one shuffle.

    Times are integers, and rows with a null time are dropped. Null values are skipped, and a null
    key is treated like any other key. A task processes one era of a key or, for a hot key, the same
    slice of each period in that era. Rows are expanded into their roles only after the shuffle.

    ``with_place`` adds the ``PARTITION_KEYS`` columns. Frames for the same time share these values
    if their leads differ by a multiple of ``span``, and can then be grouped without another shuffle.
    """
    if span < 1:
        raise ValueError(f"the span must be positive: {span}")
    values = (
        F.col(m.value) if isinstance(m.value, str) else m.value
        for m in measures.values()
    )
    rows = rows.filter(F.isnotnull(time_col)).select(
        *keys, time_col, *map(Column.alias, values, measures)
    )
    hot_keys = HotKeys(rows, keys)
    role = F.col("_role")
    min_lead = min(leads, default=0)
    roles = [(EXPIRING, None), (OWN, 0 if 0 in leads else None)]
    roles += [(END, lead) for lead in sorted({*leads} - {0})]
    role_structs = [
        F.struct(
            F.lit(role_id).alias("_role"), F.lit(lead).cast("bigint").alias("lead")
        )
        for role_id, lead in roles
    ]
    aggregates = [m.aggregate(F.col(name)).alias(name) for name, m in measures.items()]

    def shift_time(lead: Column | int) -> Column:
        return F.col(time_col) + F.lit(lead).cast("bigint")

    def get_era(time: Column, period_offset: int = 0) -> Column:
        return period_index(period_index(time, span) + period_offset, PERIODS_PER_ERA)

    def get_slice(time: Column) -> Column:
        slice_index = period_index(
            F.pmod(time, F.lit(span)), get_rows_per_task(rows.sparkSession)
        )
        return F.when(hot_keys.is_hot, slice_index).otherwise(0)

    # All frames for a given time are computed in the era where the earliest one ends.
    output_era = get_era(shift_time(min_lead))

    def assign_partitions(df: DataFrame) -> DataFrame:
        """Replicate each row to every partition that computes its frames or needs its values."""
        period_offsets = {
            n
            for lead in leads
            for n in ((min_lead - lead) // span, 1 - (lead - min_lead) // span)
        }
        eras = F.array(
            output_era,
            *(get_era(shift_time(0), offset) for offset in sorted(period_offsets)),
        )
        slices = F.array(*(get_slice(shift_time(lead)) for lead in sorted({0, *leads})))
        with_eras = df.withColumn("_era", F.explode(F.array_distinct(eras)))
        with_slices = with_eras.withColumn(
            "_slice", F.explode(F.array_distinct(slices))
        )
        return with_slices.withColumn("_period", F.lit(None).cast("bigint"))

    def explode_roles(df: DataFrame) -> DataFrame:
        """Expand each row into its roles and assign their period and sort key.

        A row with a null time holds the aggregate of the period's other slices and sorts first.
        """
        time = shift_time(F.zeroifnull("lead"))
        in_partition = (get_slice(time) == F.col("_slice")) & (
            (role != END) | (output_era == F.col("_era"))
        )
        period = period_index(time, span) + (role == EXPIRING).cast("int")
        sort_key = len(ROLES) * F.pmod(time, F.lit(span)) + role
        window_cols = {
            "_period": F.coalesce(period, "_period"),
            "_turn": F.coalesce(sort_key, F.lit(-1)),
        }
        exploded = df.select("*", F.inline(F.array(*role_structs)))
        return exploded.filter(
            F.when(F.isnull(time_col), role == OWN).otherwise(in_partition)
        ).withColumns(window_cols)

    def aggregate_frame(name: str, order_col: str, *partition_cols: str) -> Column:
        """Merge the current period's values before this row with the expiring values after it."""
        measure = measures[name]
        orderings = ((OWN, F.asc(order_col)), (EXPIRING, F.desc(order_col)))
        window = Window.partitionBy(*partition_cols).rangeBetween(
            Window.unboundedPreceding, -1
        )
        prefix, suffix = (
            measure.aggregate(F.when(role == role_id, F.col(name))).over(
                window.orderBy(order)
            )
            for role_id, order in orderings
        )
        return measure.merge(prefix, suffix)

    preaggregated = KeyPartitionedRows.of(rows, [*keys, time_col]).apply(
        lambda df: df.groupBy(*keys, time_col).agg(*aggregates)
    )
    replicated = assign_partitions(preaggregated)
    period_keys = [*keys, "_era", "_period"]
    if hot_keys:
        other_slice_aggs = (
            aggregate_frame(name, "_slice", *period_keys).alias(name)
            for name in measures
        )
        other_slices = (
            explode_roles(assign_partitions(rows.filter(hot_keys.is_hot)))
            .groupBy(*period_keys, "_slice", "_role")
            .agg(*aggregates)
            .select(*period_keys, "_slice", *other_slice_aggs)
            .dropDuplicates([*period_keys, "_slice"])
        )
        replicated = replicated.unionByName(other_slices, allowMissingColumns=True)
    # Weight the row count: each task sorts its rows twice, and more measures make rows wider.
    weight = len(roles) * (2 + len(measures)) / 4
    slice_keys = [*period_keys, "_slice"]
    windowed = explode_roles(
        repartition_by_size(
            replicated, [*keys, *PARTITION_KEYS], hot_keys.n_rows * weight
        )
    ).withColumns(
        {
            name: m.merge(
                F.when(role == OWN, F.col(name)),
                aggregate_frame(name, "_turn", *slice_keys),
            )
            for name, m in measures.items()
        }
    )
    result = windowed.filter(F.isnotnull("lead") & (output_era == F.col("_era")))
    return result.select(
        *keys, time_col, "lead", *measures, *(PARTITION_KEYS if with_place else ())
    )
