"""Range and overlap joins that need neither an equi-join key nor a nested loop join.

Values are binned at several scales, each eight times as wide as the previous one. An interval uses
the scale at which it spans at most five bins, and a point is assigned to its bin at every scale in
use. An interval is therefore compared only with points within twice its own length of it, and a few
long or open-ended intervals do not widen the bins of the others. Skewed bins are spread over a grid
of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.functions.dates import period_index
from tastefit.operators.joins import match_many

# Names of the columns holding an interval's inclusive integer start and end.
Bounds = tuple[str, str]

BIN = ("_side", "_scale", "_bin")
SCALE_BITS = 3
LONGEST = 2**63 - 1


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    point_col: str,
    bounds: Bounds,
    width: int = 1,
) -> DataFrame:
    """Join each point to every interval that contains its integer ``point_col``, once per pair.

    Null points match nothing, nor do intervals that have a null bound or end before they start.
    Both inputs should be materialized and must not share column names. Duplicate rows each produce
    their own pairs but land in the same tasks, so aggregate heavily duplicated rows to counts first.

    Args:
        width: Width of the narrowest bins. It does not affect the result; a larger value skips
            the finer scales.
    """
    bins = _IntervalBins(intervals, bounds, width)
    binned_points = _explode_bins(
        points.filter(F.isnotnull(point_col)), bins.holding(point_col)
    )
    candidates = match_many(
        binned_points, _explode_bins(bins.intervals, bins.touched()), BIN
    )
    return candidates.filter(F.col(point_col).between(*map(F.col, bounds))).drop(*BIN)


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_bounds: Bounds,
    right_bounds: Bounds,
    width: int = 1,
) -> DataFrame:
    """Join overlapping intervals once per pair, adding ``overlap_first`` and ``overlap_last``.

    Two intervals overlap if one starts inside the other, so this is a :func:`range_join` in both
    directions at once, and the same rules apply.
    """
    left_bins = _IntervalBins(left, left_bounds, width, side=0)
    right_bins = _IntervalBins(right, right_bounds, width, side=1)
    binned_sides = (
        _explode_bins(
            bins.intervals, F.concat(bins.touched(), other_bins.holding(bins.first))
        )
        for bins, other_bins in ((left_bins, right_bins), (right_bins, left_bins))
    )
    overlap = {
        "overlap_first": F.greatest(left_bins.first, right_bins.first),
        "overlap_last": F.least(left_bins.last, right_bins.last),
    }
    earlier_side = F.when(
        F.col(left_bins.first) <= F.col(right_bins.first), left_bins.side
    ).otherwise(right_bins.side)
    return (
        match_many(*binned_sides, BIN)
        .filter(F.col("_side") == earlier_side)
        .withColumns(overlap)
        .filter("overlap_first <= overlap_last")
        .select(*left.columns, *right.columns, *overlap)
    )


class _IntervalBins:
    """Bins for one table's valid intervals, limited to the scales in use out of the 22 possible."""

    def __init__(
        self, rows: DataFrame, bounds: Bounds, width: int, side: int = 0
    ) -> None:
        if width < 1:
            raise ValueError(f"the width must be positive: {width}")
        (self.first, self.last), self.width, self.side = bounds, width, side
        self.intervals = rows.filter(F.col(self.first) <= F.col(self.last))
        length = F.try_subtract(self._narrowest(self.last), self._narrowest(self.first))
        bits = F.length(F.bin(F.coalesce(length, F.lit(LONGEST))))
        self.scale = bits - bits % SCALE_BITS
        self.scales = [
            scale for (scale,) in self.intervals.select(self.scale).distinct().collect()
        ]

    def touched(self) -> Column:
        """Return the bins that an interval spans at its own scale."""
        bin_bounds = (
            self._number(bound, self.scale) for bound in (self.first, self.last)
        )
        return F.transform(
            F.sequence(*bin_bounds), lambda index: self._bin(self.scale, index)
        )

    def holding(self, point_col: str) -> Column:
        """Return the bin that contains a point at each scale in use."""
        scales = F.lit(self.scales).cast("array<int>")
        return F.transform(
            scales, lambda scale: self._bin(scale, self._number(point_col, scale))
        )

    def _narrowest(self, column: str) -> Column:
        return period_index(F.col(column).cast("bigint"), self.width)

    def _number(self, column: str, scale: Column) -> Column:
        return F.call_function("shiftright", self._narrowest(column), scale)

    def _bin(self, scale: Column, index: Column) -> Column:
        values = F.lit(self.side), scale, index
        return F.struct(*(value.alias(name) for name, value in zip(BIN, values)))


def _explode_bins(rows: DataFrame, bins: Column) -> DataFrame:
    return rows.select("*", F.inline(bins))
