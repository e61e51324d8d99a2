"""Exact stratified sampling by rating quartile, without a global sort.

Every row has a random key, ``lot``: a pseudo-random number below ``LOTS``. Taking the first rows
of a stratum in key order is equivalent to taking those below a cutoff, and the cutoff can be found
from counts. Sampling is then a per-row comparison.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tastefit.functions.hashing import DEFAULT_SEED
from tastefit.operators.partitioning import number_duplicates
from tastefit.operators.ranking import SortOrder, top_k, running_totals
from tastefit.session import run_concurrently, get_rows_per_task
from tastefit.sources.scratch import materialize

LOT_DIGITS = 7
LOTS = 16**LOT_DIGITS
QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

# Caps the counts collected per stratum and pass. Two passes narrow the full key range to one key.
BUCKETS = 2**14


class Strata(NamedTuple):
    """The boundaries (``cuts``) between rating strata and the row count of each stratum.

    Boundaries are the distinct, linearly interpolated quartiles above the minimum rating. A rating
    equal to a boundary belongs to the lower stratum.
    """

    cuts: list[float]
    sizes: list[int]

    @classmethod
    def of(cls, rows: DataFrame) -> Strata:
        return cls.from_counts(rows.selectExpr("rating", "1L AS n"))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> Strata:
        """Build strata from pre-aggregated row counts, summing ``n`` per ``rating``."""
        cumulative = _cumulative_counts(
            counts.groupBy("rating").agg(F.expr("sum(n) n")).filter("n > 0")
        )
        if not cumulative:
            return cls([], [])
        values, cum_counts = zip(*cumulative)
        cum_count_by_cut = {}
        for quartile in QUARTILES:
            position = 1 + (cum_counts[-1] - 1) * quartile
            low_index = bisect_left(cum_counts, math.floor(position))
            low = values[low_index]
            high = values[bisect_left(cum_counts, math.ceil(position))]
            exact_cut = Fraction(low) + (position % 1) * (
                Fraction(high) - Fraction(low)
            )
            if exact_cut > values[0]:
                # Conversion to float must not round a boundary up to the next rating.
                cum_count_by_cut[min(float(exact_cut), math.nextafter(high, low))] = (
                    cum_counts[low_index]
                )
        offsets = [0, *cum_count_by_cut.values(), cum_counts[-1]]
        return cls(
            list(cum_count_by_cut), [end - start for start, end in pairwise(offsets)]
        )

    def quotas(self, share: float) -> list[int]:
        """Return the sample size for each stratum: ``share`` of its row count, rounded up."""
        if not 0 < share <= 1:
            raise ValueError(f"share must be above 0 and at most 1, not {share}")
        return [math.ceil(Fraction(str(share)) * size) for size in self.sizes]

    def pick(self, values: dict[int, int]) -> str:
        """Build a SQL expression that maps a row's stratum to its value, defaulting to 0."""
        *lower, last = (values.get(stratum, 0) for stratum in range(len(self.cuts) + 1))
        cases = (
            f"WHEN rating <= {cut}D THEN {value}"
            for cut, value in zip(self.cuts, lower)
        )
        return f"CASE {' '.join(cases)} ELSE {last} END" if self.cuts else str(last)


class Cutoff(NamedTuple):
    """Sampling threshold: keys below ``lot``, plus the first ``extra`` of ``tied`` rows at it."""

    lot: int
    extra: int = 0
    tied: int = 0


def stratified_split(
    ratings: DataFrame, share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``stratum`` and the holdout flag ``held``. Exact duplicates are sampled individually."""
    numbered, strata = run_concurrently(
        lambda: number_duplicates(ratings), lambda: Strata.of(ratings)
    )
    row_hash = F.xxhash64(F.lit(seed), *numbered.columns)
    rows = numbered.withColumn("lot", F.pmod(row_hash, F.lit(LOTS)))
    split_df = split_by_random_key(rows, strata, share, [row_hash, *numbered.columns])
    return split_df.select(*ratings.columns, "stratum", "held")


def split_by_random_key(
    rows: DataFrame, strata: Strata, share: float, tiebreakers: SortOrder
) -> DataFrame:
    """Replace ``lot`` with ``stratum`` and ``held``, holding out exactly each stratum's quota.

    ``tiebreakers`` orders rows with the same random key. ``rows`` is scanned several times.
    """
    rows = rows.withColumn(
        "stratum", F.expr(strata.pick({s: s for s in range(len(strata.sizes))}))
    )
    cutoffs = _find_cutoffs(rows, strata, share)
    cutoff_sql = strata.pick({s: cutoff.lot for s, cutoff in cutoffs.items()})
    split_df = rows.withColumn("held", F.expr(f"lot < {cutoff_sql}"))

    # Break ties at the cutoff by ranking the tied rows consecutively across strata.
    max_ranks, tied_count = {}, 0
    for stratum, cutoff in sorted(cutoffs.items()):
        if cutoff.tied:
            max_ranks[stratum], tied_count = (
                tied_count + cutoff.extra,
                tied_count + cutoff.tied,
            )
    if max_ranks:
        is_tied = F.col("stratum").isin(*max_ranks) & F.expr(f"lot = {cutoff_sql}")
        ranked = _numbered(rows.filter(is_tied), tied_count, ["stratum", *tiebreakers])
        resolved_ties = ranked.withColumn(
            "held", F.expr(f"_place <= {strata.pick(max_ranks)}")
        )
        split_df = split_df.filter(~is_tied).unionByName(
            materialize(resolved_ties.drop("_place"))
        )
    return split_df.drop("lot")


def _numbered(rows: DataFrame, count: int, order: SortOrder) -> DataFrame:
    """Add the row number ``_place``. ``count`` is usually tiny but can be most of the table."""
    if count > get_rows_per_task(rows.sparkSession):
        return running_totals(materialize(rows), order, _place=F.lit(1))
    return top_k(rows, order, count).withColumnRenamed("place", "_place")


def _cumulative_counts(counts: DataFrame) -> list[tuple[float, int]]:
    """Return ascending ``(rating, cumulative count)`` pairs covering the min, max and quartiles."""
    lowest = counts.orderBy("rating").take(BUCKETS + 1)
    if len(lowest) <= BUCKETS:
        return list(
            zip((row.rating for row in lowest), accumulate(row.n for row in lowest))
        )
    # Continuous ratings: compute running totals on the cluster and collect only the required ranks.
    total = counts.agg(F.sum("n")).first()[0]
    positions = [1 + (total - 1) * quantile for quantile in (0, *QUARTILES, 1)]
    ranks = [round_fn(p) for p in positions for round_fn in (math.floor, math.ceil)]
    first_rank = F.col("reached") - F.col("n") + 1
    quantile_rows = running_totals(counts, ["rating"], reached=F.col("n")).filter(
        F.exists(F.lit(ranks), lambda rank: rank.between(first_rank, F.col("reached")))
    )
    return sorted(quantile_rows.select("rating", "reached").collect())


def _find_cutoffs(rows: DataFrame, strata: Strata, share: float) -> dict[int, Cutoff]:
    """Find the random key at which each stratum reaches its quota.

    Keys are uniformly distributed, so the first pass searches a narrow range around ``share`` and
    is almost always enough. If a very large group of equal keys shifts the cutoff, two more passes
    find it.
    """
    quotas = strata.quotas(share)
    search_ranges = {}
    cutoffs = {}
    for stratum, size in enumerate(strata.sizes):
        if size:
            margin = 5 * math.sqrt(share * (1 - share) / size) + 1 / size
            search_ranges[stratum] = math.floor((share - margin) * LOTS), math.ceil(
                (share + margin) * LOTS
            )
    while search_ranges:
        for stratum, buckets in groupby(
            _bucket_random_keys(rows, strata, search_ranges), lambda row: row.stratum
        ):
            remaining = quotas[stratum]
            for bucket in buckets:
                if remaining <= bucket.n:
                    break
                remaining -= bucket.n
            del search_ranges[stratum]
            if remaining == bucket.n:
                cutoffs[stratum] = Cutoff(bucket.high + 1)
            elif bucket.low == bucket.high:
                cutoffs[stratum] = Cutoff(bucket.low, remaining, bucket.n)
            else:
                search_ranges[stratum] = bucket.low, bucket.high + 1
    return cutoffs


def _bucket_random_keys(
    rows: DataFrame, strata: Strata, search_ranges: dict[int, tuple[int, int]]
) -> list[Row]:
    """Return a sorted histogram of each stratum's range, with underflow and overflow buckets."""
    start, end = (
        strata.pick({s: bounds[side] for s, bounds in search_ranges.items()})
        for side in (0, 1)
    )
    pending_sql = strata.pick(dict.fromkeys(search_ranges, 1))
    return sorted(
        rows.filter(f"{pending_sql} = 1")
        .groupBy("stratum", F.expr(f"width_bucket(lot, {start}, {end}, {BUCKETS})"))
        .agg(*map(F.expr, ("count(*) AS n", "min(lot) AS low", "max(lot) AS high")))
        .collect()
    )
