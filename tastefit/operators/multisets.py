"""Multiset operations on DataFrames, preserving duplicates and using null-safe equality.

A checksum consists of the row count and sums over 126 bits of each row's hashes. It is additive and
order-independent, so two tables can be compared bucket by bucket without shuffling their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.operators.joins import lookup
from tastefit.operators.partitioning import KeyPartitionedRows, repeat_rows
from tastefit.sources.scratch import advance, materialize

# Hashes are summed in chunks of this many bits, so that trillions of rows cannot overflow a sum.
HASH_CHUNK_BITS = 21

BUCKETS = 1 << 16


def checksum(rows: DataFrame) -> str:
    """Return an order-independent checksum of the rows, including duplicates."""
    sums = rows.agg(
        *(F.zeroifnull(F.sum(term)) for term in _checksum_terms(rows.columns))
    )
    return "-".join(f"{total:x}" for total in sums.first())


def find_mismatched_buckets(
    left: DataFrame, right: DataFrame, buckets: int = BUCKETS
) -> DataFrame:
    """Return each hash ``_bucket`` whose checksum differs between the two tables."""
    mismatches = (
        F.sum(F.col("surplus") * term) != 0 for term in _checksum_terms(left.columns)
    )
    by_bucket = _union_with_signs(left, right, buckets).groupBy("_bucket")
    return (
        by_bucket.agg(F.greatest(*mismatches).alias("differs"))
        .filter("differs")
        .drop("differs")
    )


def difference(left: DataFrame, right: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Return a materialized table of the distinct rows whose counts differ between the inputs.

    ``surplus`` is the left count minus the right count. Only rows in mismatched buckets are
    shuffled, and heavily duplicated rows are pre-aggregated. Both inputs should be materialized.
    """
    mismatched = materialize(find_mismatched_buckets(left, right, buckets))
    signed = _union_with_signs(left, right, buckets)
    candidates = lookup(signed, mismatched, "_bucket", "left_semi", rows=buckets)
    # Partition by the full BUCKETS count, even if the comparison used fewer buckets.
    fine_bucket = {"_bucket": _bucket(left.columns, BUCKETS)}
    partitioned = KeyPartitionedRows.of(
        candidates.withColumns(fine_bucket),
        ["_bucket"],
        probe=signed.withColumns(fine_bucket),
    )
    surplus = F.sum("surplus").alias("surplus")
    count_diffs = partitioned.apply(
        lambda df: df.groupBy("_bucket", *left.columns).agg(surplus)
    )
    return advance(mismatched, count_diffs.filter("surplus != 0").drop("_bucket"))


def intersection(
    left: DataFrame, right: DataFrame, buckets: int = BUCKETS
) -> DataFrame:
    """Return the rows common to both tables, preserving duplicates like ``intersectAll``.

    Rows in matching buckets are taken from the left without a shuffle. The rest are pre-aggregated
    into counts and then shuffled. Both inputs should be materialized.
    """
    mismatched = materialize(find_mismatched_buckets(left, right, buckets))
    signed = _union_with_signs(left, right, buckets)
    is_left = F.col("surplus") > 0
    matched = lookup(
        signed.filter(is_left), mismatched, "_bucket", "left_anti", rows=buckets
    )
    candidates = lookup(signed, mismatched, "_bucket", "left_semi", rows=buckets)
    min_count = F.least(F.count_if(is_left), F.count_if(~is_left)).alias("_both")
    common = materialize(
        candidates.groupBy(*left.columns).agg(min_count).filter("_both > 0")
    )
    return matched.select(*left.columns).union(
        repeat_rows(common, "_both").drop("copy")
    )


def split_differences(differences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a :func:`difference` result into left-only and right-only rows, with duplicates."""
    sides = (
        differences.withColumn("surplus", F.col("surplus") * sign) for sign in (1, -1)
    )
    left, right = (
        repeat_rows(side.filter("surplus > 0"), "surplus").drop("copy")
        for side in sides
    )
    return left, right


def _union_with_signs(left: DataFrame, right: DataFrame, buckets: int) -> DataFrame:
    df = left.withColumn("surplus", F.lit(1)).unionByName(
        right.withColumn("surplus", F.lit(-1))
    )
    return df.withColumn("_bucket", _bucket(left.columns, buckets))


def _bucket(columns: list[str], buckets: int) -> Column:
    return F.pmod(_row_hash(columns, 0), F.lit(buckets))


def _checksum_terms(columns: list[str]) -> list[Column]:
    hash_chunks = (
        F.shiftright(_row_hash(columns, seed), index * HASH_CHUNK_BITS).bitwiseAND(
            2**HASH_CHUNK_BITS - 1
        )
        for seed in (1, 2)
        for index in range(64 // HASH_CHUNK_BITS)
    )
    return [F.lit(1), *hash_chunks]


def _row_hash(columns: list[str], seed: int) -> Column:
    """Hash the columns together with their null flags, since Spark's hash skips nulls."""
    return F.xxhash64(F.lit(seed), *map(F.isnull, columns), *columns)
