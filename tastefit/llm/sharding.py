"""Histogram sort: range-partition rows by a sort key into shards of nearly equal size.

No sampling is used. Each pass computes the exact size between candidate boundaries and adds probes
only to cells where a splitter is still out of tolerance (Kale and Krishnan 1993). Full rows are
shuffled once, at the end, and are processed only with DataFrame operations.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastefit.operators.partitioning import SALT, HotKeys
from tastefit.session import get_shuffle_partitions
from tastefit.sources.scratch import advance, release_materialized, materialize
from tastefit.sources.tables import create_local_dataframe

LOWEST_KEY = -(2**63)

# Each pass counts cells up to the per-pass or the per-splitter budget, whichever gives more. Only
# these counts are ever collected or broadcast, regardless of the number of rows.
PROBES_PER_PASS = 4096
PROBES_PER_SPLITTER = 16

# Schema of one pass's cells. In the next pass, a cell's rows move to the child cell with
# ``digit = key[part] >> shift``. If ``part`` is null, they stay in the same cell.
CELLS = "cell bigint, digit bigint, child bigint, part int, shift int"


@dataclass
class HistogramCell:
    """Statistics for the rows between adjacent probes: count, sizes and min/max per key part."""

    number: int
    parent: int
    digit: int
    rows: int
    size: int
    largest_row: int
    lowest: list[int]
    highest: list[int]
    part: int | None = None
    shift: int | None = None

    def refine(self, n_probes: int) -> None:
        """Space about ``n_probes`` probes evenly over the first non-constant key part."""
        spans = [high - low for low, high in zip(self.lowest, self.highest)]
        self.part = next(part for part, span in enumerate(spans) if span)
        self.shift = (spans[self.part] // n_probes).bit_length()


@dataclass(frozen=True)
class BalanceTolerance:
    """Allowed boundary error, as a fraction of the mean shard size; see :func:`histogram_sort`."""

    shards: int
    tolerance: float
    group_tolerance: float | None

    def places(self, cells: list[HistogramCell]) -> Iterator[tuple[int, bool]]:
        """Yield each cell's shard and whether the cell must be split to meet the tolerance.

        A cell is assigned by its midpoint, or by its group's midpoint if the group is not split.
        """
        total, offset = max(sum(cell.size for cell in cells), 1), 0
        shard_size = total / self.shards
        largest_row = max((cell.largest_row for cell in cells), default=0)
        group_slack = max((self.group_tolerance or 0) * shard_size, largest_row / 2)

        def assign_shard(size: int, slack: float) -> tuple[int, bool]:
            boundary = (math.floor((offset + slack) / shard_size) + 1) * shard_size
            shard = min(
                (2 * offset + size) * self.shards // (2 * total), self.shards - 1
            )
            return shard, boundary < offset + size - slack

        for _, (*group,) in groupby(cells, lambda cell: cell.lowest[:1]):
            shard, must_split = assign_shard(
                sum(cell.size for cell in group), group_slack
            )
            is_one_group = group[0].lowest[:1] == group[-1].highest[:1]
            keep_together = (
                self.group_tolerance is not None and is_one_group and not must_split
            )
            for cell in group:
                yield (
                    (shard, False)
                    if keep_together
                    else assign_shard(cell.size, self.tolerance * shard_size)
                )
                offset += cell.size


def histogram_sort(
    rows: DataFrame,
    key: Sequence[Column | str],
    size: Column,
    shards: int,
    tolerance: float = 0.001,
    group_tolerance: float | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, a gapless row index per shard in ``key`` order.

    Each boundary is within ``tolerance`` times the mean shard size of its ideal position, or else
    at the nearest key change. Rows that share a key prefix are split only when this requires it.
    Rows with identical keys, including duplicates, are ordered arbitrarily and stay together unless
    there are too many for one task. Null key parts sort first, null or negative sizes count as 0,
    and empty input gives empty output. All columns are preserved, except that existing ``shard``
    or ``slot`` columns are replaced.

    Each shard is sorted as several ranges, about one per shuffle partition, so no task processes a
    whole shard. The output partitions are these ranges, in order.

    Args:
        key: Deterministic integer expressions to sort by.
        size: An integer expression for a row's size.
        group_tolerance: If set, rows with the same first key part form a group. A boundary inside
            a group moves to its nearer edge, unless the distance exceeds both this fraction of the
            mean shard size and half the size of the largest row.
    """
    if shards < 1 or not key:
        raise ValueError("a key and at least one shard are needed")
    spark = rows.sparkSession
    n_ranges = max(get_shuffle_partitions(spark), shards)
    keyed = rows.select(
        F.array(*(F.coalesce(part, F.lit(LOWEST_KEY)) for part in key)).alias("key"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.struct("*").alias("row"),
    )
    keys = materialize(keyed.drop("row"))
    n_key_parts = len(key)
    if hot_keys := HotKeys(keys, ["key"]):
        # Materialize, because re-reading the input could assign different salts to tied rows.
        salted = hot_keys.dealt_out(keyed).withColumn(
            "key", F.array_append("key", F.col(SALT))
        )
        keyed = advance(keys, salted.drop(SALT))
        keys = keyed.drop("row")
        n_key_parts = n_key_parts + 1
    balance = BalanceTolerance(shards, tolerance, group_tolerance)
    passes, cells = _find_splitters(keys, n_key_parts, balance, n_ranges)
    release_materialized(keys)

    assignments = list(_assign_cells_to_shards(cells, balance, n_ranges))
    cell_lookup = create_local_dataframe(
        spark, assignments, "cell bigint, shard int, range int, first_slot bigint"
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy("key"))
        - 1
    )
    data_cols = [name for name in rows.columns if name.lower() not in ("shard", "slot")]
    return (
        _assign_cells(keyed, passes)
        .join(F.broadcast(cell_lookup), "cell")
        .repartitionById(
            len({assignment[2] for assignment in assignments}) or 1, "range"
        )
        .select(
            *(F.col("row")[name].alias(name) for name in data_cols),
            "shard",
            slot.alias("slot"),
        )
    )


def shard_documents(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.001,
    group_tolerance: float = 0.02,
) -> DataFrame:
    """Shard by :func:`document_size`, sorting by text hash to mix sources and co-locate duplicates.

    Duplicate texts stay in one shard unless that would move a boundary by more than
    ``group_tolerance``, in which case they are split by ``doc_id``. A single text is never split,
    so one larger than the mean shard leaves adjacent shards small or empty. Null texts form one
    group. Ties, duplicate rows and other columns are handled as in :func:`histogram_sort`.
    """
    key = [F.xxhash64("text"), "doc_id"]
    return histogram_sort(
        docs, key, document_size(), shards, tolerance, group_tolerance
    )


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for a separator."""
    return F.zeroifnull(F.octet_length("text")).cast("bigint") + 1


def _find_splitters(
    keys: DataFrame, n_key_parts: int, balance: BalanceTolerance, n_ranges: int
) -> tuple[list[DataFrame], list[HistogramCell]]:
    """Refine the histogram until all splitters converge; return per-pass and final cells."""
    cell_ids = count(1)
    passes, cells = [], [HistogramCell(0, 0, 0, 0, 0, 0, [], [])]
    while True:
        children = defaultdict(list)
        for stats in _count_cells(keys, passes, n_key_parts):
            children[stats.cell].append(HistogramCell(next(cell_ids), *stats))
        cells = [child for cell in cells for child in children.get(cell.number, [cell])]
        to_refine = list(_find_cells_to_refine(cells, balance, n_ranges))
        total_splitters = sum(n_splitters for _, n_splitters in to_refine)
        for cell, n_splitters in to_refine:
            cell.refine(
                n_splitters
                * max(PROBES_PER_SPLITTER, PROBES_PER_PASS // total_splitters)
            )
        new_cells = [
            (c.parent, c.digit, c.number, c.part, c.shift)
            for g in children.values()
            for c in g
        ]
        passes.append(create_local_dataframe(keys.sparkSession, new_cells, CELLS))
        if not to_refine:
            return passes, [cell for cell in cells if cell.rows]


def _count_cells(keys: DataFrame, passes: list[DataFrame], n_key_parts: int) -> list:
    parts = [F.col("key")[part] for part in range(n_key_parts)]
    key_bounds = F.array(*map(F.min, parts)), F.array(*map(F.max, parts))
    size_aggs = F.count("*"), F.sum("size"), F.max("size")
    pending = _assign_cells(keys, passes).filter("digit IS NOT NULL")
    return sorted(
        pending.groupBy("cell", "digit").agg(*size_aggs, *key_bounds).collect()
    )


def _assign_cells(keyed: DataFrame, passes: list[DataFrame]) -> DataFrame:
    """Add each row's current leaf ``cell`` and, if that cell is being refined, its ``digit``."""
    # The initial probes span the full 64-bit range.
    first_shift = (2**64 // PROBES_PER_PASS - 1).bit_length()
    assigned = keyed.selectExpr(
        "*", "0L AS cell", f"shiftright(key[0], {first_shift}) AS digit"
    )
    for cells in passes:
        assigned = assigned.join(
            F.broadcast(cells), ["cell", "digit"], "left"
        ).selectExpr(
            *keyed.columns,
            "coalesce(child, cell) AS cell",
            "shiftright(key[coalesce(part, 0)], shift) AS digit",
        )
    return assigned


def _find_cells_to_refine(
    cells: list[HistogramCell], balance: BalanceTolerance, n_ranges: int
) -> Iterator[tuple[HistogramCell, int]]:
    """Yield each cell that needs more probes, with the number of splitters it may contain."""
    for cell, (_, must_split), cost in zip(
        cells, balance.places(cells), _estimate_sort_costs(cells, n_ranges)
    ):
        if cell.lowest != cell.highest and (must_split or cost > 0.5):
            yield cell, math.ceil(cost)


def _assign_cells_to_shards(
    cells: list[HistogramCell], balance: BalanceTolerance, n_ranges: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each cell's ID, shard and range, and the first slot of that range."""
    cumulative_cost = 0.0
    shard_rows = [0] * balance.shards
    ranges = {}
    for cell, (shard, _), cost in zip(
        cells, balance.places(cells), _estimate_sort_costs(cells, n_ranges)
    ):
        cell_range = ranges.setdefault(
            (shard, int(cumulative_cost)), (len(ranges), shard_rows[shard])
        )
        yield cell.number, shard, *cell_range
        cumulative_cost += cost
        shard_rows[shard] += cell.rows


def _estimate_sort_costs(cells: list[HistogramCell], n_ranges: int) -> list[float]:
    """Estimate each cell's sort cost in ranges. Row count is included because rows can be tiny."""
    total_size = sum(cell.size for cell in cells) or 1
    total_rows = sum(cell.rows for cell in cells) or 1
    return [
        n_ranges * (cell.size / total_size + cell.rows / total_rows) / 2
        for cell in cells
    ]
