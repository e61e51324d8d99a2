"""Validation, deduplication and data quality checks for ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.functions.numbers import is_finite

PAIR_KEYS = ("user_id", "movie_id")
RATING_COLUMNS = (*PAIR_KEYS, "rating", "rated_at")

# Star rating scale: 0.5 to 5 in steps of 0.5.
RATING_SCALE = tuple(step / 2 for step in range(1, 11))


def is_valid_rating() -> Column:
    return F.expr("user_id IS NOT NULL AND movie_id IS NOT NULL") & is_finite("rating")


def filter_valid_ratings(rows: DataFrame) -> DataFrame:
    """Keep rows with both ids and a finite rating, including duplicates and off-scale values."""
    return rows.filter(is_valid_rating())


def deduplicate_valid_events(events: DataFrame) -> DataFrame:
    """Return the valid events of an at-least-once feed, deduplicated by ``event_id``."""
    return filter_valid_ratings(events).dropDuplicates(["event_id"])


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows and pairs that would break or bias a model, as ``(check_name, n)``.

    A single scan is rolled up from distinct rows to pairs to movies, so every level is aggregated
    before its shuffle and the join with ``movies`` sees one row per movie.
    """
    finite_rating = F.when(is_finite("rating"), F.col("rating"))
    row_count = F.col("count")
    row_checks = {
        "rows": row_count,
        "null_user": F.when(F.isnull("user_id"), row_count),
        "null_movie": F.when(F.isnull("movie_id"), row_count),
        "null_time": F.when(F.isnull("rated_at"), row_count),
        "no_rating": F.when(finite_rating.isNull(), row_count),
        "off_scale": F.when(~finite_rating.isin(*RATING_SCALE), row_count),
        "extra_copies": row_count - 1,
    }
    has_both_ids = F.isnotnull("user_id") & F.isnotnull("movie_id")
    conflict = (
        (has_both_ids & (F.min(finite_rating) < F.max(finite_rating)))
        .cast("long")
        .alias("conflicting_pairs")
    )
    per_pair = (
        ratings.groupBy(*RATING_COLUMNS)
        .count()
        .groupBy(*PAIR_KEYS)
        .agg(
            conflict,
            *(F.sum(count).alias(check) for check, count in row_checks.items()),
        )
    )
    checks = [*row_checks, "conflicting_pairs"]
    per_movie = (
        per_pair.groupBy("movie_id")
        .agg(*(F.sum(check).alias(check) for check in checks))
        .join(
            movies.select("movie_id", F.lit(True).alias("listed")), "movie_id", "left"
        )
        .withColumn("unlisted_movie", F.expr("IF(listed OR movie_id IS NULL, 0, rows)"))
    )
    checks.append("unlisted_movie")
    totals = per_movie.agg(
        *(F.zeroifnull(F.sum(check)).alias(check) for check in checks)
    )
    return totals.unpivot([], checks, "check_name", "n")
