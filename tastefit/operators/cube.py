"""Cubes, rollups and chosen grouping sets of a table, with exact distinct counts.

A plain cube with distinct counts shuffles each row once per subtotal and counted column. But where
an id decides a dimension, as a movie does its genres, its distinct counts add up along that one.
Only the other dimensions need an id's rows, and those are expanded after the shuffle, not before.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.functions.dates import epoch_seconds_to_date
from tastefit.operators.activity import rating_counts
from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.operators.genre_codes import GenreCodes
from tastefit.operators.partitioning import KeyPartitionedRows, HotKeys
from tastefit.session import run_concurrently
from tastefit.sources.scratch import materialize

GROUPING_ID_COLUMN = "subtotal_code"
RATING_DIMENSIONS = ("genres", "rating_year", "activity_band")


def cube_by_id(
    rows: DataFrame,
    dimensions: Sequence[str],
    id_col: str,
    dependent_dims: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    sets: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Compute the distinct ``id_col`` count, ``n_ids``, and sums for each subset of ``dimensions``.

    A rolled-up dimension is null and sets its bit in ``subtotal_code`` (the last dimension is the
    lowest bit), which distinguishes real nulls from subtotals. Rows with a null id are summed but
    not counted. Empty input gives an empty result. ``rows`` should be materialized.

    Args:
        dependent_dims: Dimensions that are constant across all rows of an id.
        sets: Grouping sets to compute, such as a :func:`rollup`. Duplicates are ignored, and an
            id's rows are expanded only for these sets.
    """
    sets = list(_subsets(dimensions)) if sets is None else sets
    if not sets or not set(dimensions).issuperset(chain(*sets)):
        raise ValueError(
            f"the grouping sets must be one or more subsets of {dimensions}: {sets}"
        )
    bits = {name: 1 << position for position, name in enumerate(reversed(dimensions))}
    independent_dims = [name for name in dimensions if name not in dependent_dims]
    sums = [F.sum(name).alias(name) for name in sum_cols]

    def get_grouping_ids(names: Sequence[str]) -> list[int]:
        return sorted(
            {sum(bits[name] for name in names if name not in dims) for dims in sets}
        )

    def aggregate_per_id(df: DataFrame) -> DataFrame:
        masked_dims = {
            name: F.expr(f"IF({GROUPING_ID_COLUMN} & {bits[name]} = 0, {name}, NULL)")
            for name in independent_dims
        }
        expanded = df.withColumn(
            GROUPING_ID_COLUMN, F.explode(F.lit(get_grouping_ids(independent_dims)))
        ).withColumns(masked_dims)
        return expanded.groupBy(id_col, GROUPING_ID_COLUMN, *dimensions).agg(
            F.count("*"), *sums
        )

    # Pre-aggregate hot ids map-side so that no single task receives all of their rows.
    hot_keys = HotKeys(rows, [id_col])
    id_totals = aggregate_per_id(
        hot_keys.gathered(rows, len(get_grouping_ids(independent_dims)) / 2)
    ).union(aggregate_per_id(rows.filter(hot_keys.is_hot)))
    additive_sets = {
        tuple(name for name in dependent_dims if name in dims) for dims in sets
    }
    grouping_sets = [
        [GROUPING_ID_COLUMN, *independent_dims, *dims] for dims in sorted(additive_sets)
    ]
    return (
        id_totals.groupingSets(grouping_sets, GROUPING_ID_COLUMN, *dimensions)
        .agg(F.grouping_id().alias("_rolled_up"), F.count(id_col).alias("n_ids"), *sums)
        .selectExpr(
            f"int({GROUPING_ID_COLUMN} + _rolled_up) AS {GROUPING_ID_COLUMN}",
            *dimensions,
            "n_ids",
            *sum_cols,
        )
        .filter(F.col(GROUPING_ID_COLUMN).isin(get_grouping_ids(dimensions)))
    )


def rollup(dimensions: Sequence[str]) -> list[Sequence[str]]:
    """The grouping sets of a hierarchy, from the grand total down to all its ``dimensions``."""
    return [dimensions[:depth] for depth in range(len(dimensions) + 1)]


def rating_cube(
    ratings: DataFrame, movies: DataFrame, sets: Sequence[Sequence[str]] | None = None
) -> DataFrame:
    """Cube the rating, user and movie counts and the mean rating by genres, UTC year and activity.

    ``genres`` is the movie's full genres string, or null if it is unlisted. ``activity_band`` is
    the user's rating count rounded down to a power of ten. ``sets`` restricts the result to the
    given grouping sets.
    """
    genre_codes = GenreCodes.of(rating_counts(ratings, "movie_id"), movies)
    year = F.year(epoch_seconds_to_date("rated_at")).alias("rating_year")
    partial_lookup = genre_codes.movies.start(
        ratings.select(*PAIR_KEYS, "rating", year)
    )
    rows_by_user = KeyPartitionedRows.of(partial_lookup, ["user_id"], probe=ratings)
    enriched = rows_by_user.with_totals(n=F.count("*")).apply(genre_codes.movies.finish)
    activity_band = "bigint(rpad('1', length(string(n)), '0')) AS activity_band"
    facts = materialize(enriched.selectExpr("* EXCEPT (n)", activity_band))

    def build_movie_cube() -> DataFrame:
        totals = facts.groupBy("movie_id", *RATING_DIMENSIONS).agg(
            F.count("*").alias("n_ratings"), F.sum("rating").alias("total")
        )
        materialized = materialize(totals)
        sum_cols = ["n_ratings", "total"]
        cube = cube_by_id(
            materialized, RATING_DIMENSIONS, "movie_id", ["genres"], sum_cols, sets
        )
        return cube.withColumnRenamed("n_ids", "n_movies")

    def build_user_cube() -> DataFrame:
        cube = cube_by_id(
            facts, RATING_DIMENSIONS, "user_id", ["activity_band"], sets=sets
        )
        return cube.withColumnRenamed("n_ids", "n_users")

    counts = (F.sum(name).alias(name) for name in ("n_ratings", "n_users", "n_movies"))
    return genre_codes.named(
        DataFrame.unionByName(
            *run_concurrently(build_movie_cube, build_user_cube),
            allowMissingColumns=True,
        )
        .groupBy(GROUPING_ID_COLUMN, *RATING_DIMENSIONS)
        .agg(*counts, F.expr("sum(total) / sum(n_ratings) AS mean_rating"))
    )


def _subsets(names: Sequence[str]) -> Iterator[tuple[str, ...]]:
    for size in range(len(names) + 1):
        yield from combinations(names, size)
