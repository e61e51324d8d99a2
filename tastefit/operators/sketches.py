"""Approximate aggregates from bounded-size sketches, for when exact results are too expensive.

Input ratings must be valid.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.functions.dates import epoch_seconds_to_date
from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.operators.entities import aggregate_by_entity

# 2**14 HyperLogLog registers: about 8 KiB per sketch, for a standard error of 0.8%.
HLL_BITS = 14
SKETCH_NAMES = ("users", "movies", "pairs")
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# Sketches are merged in two stages, so that no task receives one from every input split.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return F.spark_partition_id() % MERGE_GROUPS


def build_yearly_sketches(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` and HyperLogLog sketches of users, movies and pairs per ``period``.

    ``period`` is a UTC year or ``unknown``.
    """
    period = F.coalesce(
        F.year(epoch_seconds_to_date("rated_at")).cast("string"), F.lit("unknown")
    )
    sketch_inputs = zip(SKETCH_NAMES, (*PAIR_KEYS, F.xxhash64(*PAIR_KEYS)))
    partial_sketches = (
        ratings.withColumns({"period": period, "merge_group": _merge_group()})
        .groupBy("period", "merge_group")
        .agg(
            F.count("*").alias("n_ratings"),
            *(
                F.hll_sketch_agg(column, HLL_BITS).alias(name)
                for name, column in sketch_inputs
            ),
        )
    )
    return partial_sketches.groupBy("period").agg(*_merged_sketches())


def _merged_sketches() -> list[Column]:
    unions = (F.hll_union_agg(name).alias(name) for name in SKETCH_NAMES)
    return [F.zeroifnull(F.sum("n_ratings")).alias("n_ratings"), *unions]


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users, movies and pairs from sketches, per period and overall (``all``)."""
    overall = sketches.agg(F.lit("all").alias("period"), *_merged_sketches())
    estimates = {name: F.hll_sketch_estimate(name) for name in SKETCH_NAMES}
    return sketches.unionByName(overall).withColumns(estimates)


def estimate_activity_quantiles(
    ratings: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of the per-user and per-movie rating counts and mean ratings.

    Each ``estimate`` is one of the ``n`` values, and within ``rank_error * n`` of the exact rank.
    """
    entity_stats = aggregate_by_entity(
        ratings, F.count("*").alias("count"), F.avg("rating").alias("mean")
    )
    probs = [percentile / 100 for percentile in percentiles]

    def build_measure(name: str, column: str) -> Column:
        estimates = F.percentile_approx(
            F.col(column).cast("double"), probs, round(1 / rank_error)
        )
        return F.struct(
            F.format_string(name, "kind").alias("measure"), estimates.alias("estimate")
        )

    measures = F.array(
        build_measure("ratings_per_%s", "count"), build_measure("%s_mean", "mean")
    )
    return (
        entity_stats.groupBy("kind")
        .agg(F.count("*").alias("n"), measures.alias("measures"))
        .select("n", F.lit(list(percentiles)).alias("pct"), F.inline("measures"))
        .select("measure", "n", F.inline(F.arrays_zip("pct", "estimate")))
        .select("measure", "pct", "n", "estimate")
    )


def find_frequent_movies(
    ratings: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return ``(movie_id, estimate, n_total)`` for movies with at least ``min_support`` of ratings.

    Uses a frequent-items sketch instead of exact counts. No movie below ``min_support -
    tolerance`` is reported, and estimates are off by at most ``tolerance / 2`` of ``n_total``.
    """
    threshold = min_support - tolerance / 2
    # A sketch with m counters has an error of at most 3.5 / m of the total.
    n_counters = math.ceil(3.5 / (tolerance / 2))
    max_items = math.ceil(1 / (min_support - tolerance)) + 1
    # Spark fails to combine a partition with no sketch, so move the partial sketches (at most
    # MERGE_GROUPS) to one partition. A null sentinel row, never reported, guarantees at least one.
    sentinel = ratings.sparkSession.sql("SELECT bigint(NULL) AS movie_id")
    return (
        ratings.select("movie_id")
        .union(sentinel)
        .withColumn("merge_group", _merge_group())
        .groupBy("merge_group")
        .agg(
            F.count("movie_id").alias("n"),
            F.expr(f"approx_top_k_accumulate(movie_id, {n_counters}) AS sketch"),
        )
        .repartition(1)
        .selectExpr(
            "sum(n) AS n_total", f"approx_top_k_combine(sketch, {n_counters}) AS sketch"
        )
        .filter("n_total > 0")
        .selectExpr("n_total", f"inline(approx_top_k_estimate(sketch, {max_items}))")
        .filter(F.isnotnull("item") & (F.col("count") >= threshold * F.col("n_total")))
        .selectExpr("item AS movie_id", "count AS estimate", "n_total")
    )
