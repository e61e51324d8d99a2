"""Test sketch estimates against exact values, and pivot behaviour that SQL cannot express."""

from __future__ import annotations

import pandas as pd
import pytest

from tastefit.operators import matrix_views
from tastefit.operators.activity import get_most_rated_movies
from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.operators.sketches import find_frequent_movies
from tastefit.queries import exploration, inputs
from tastefit.sources.snapshots import get_latest_snapshot
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    get_physical_plan,
    settings,
    read_wide_table_cells,
)


@pytest.fixture(scope="module")
def exact(spark, medium_dir):
    return inputs.ratings(spark, medium_dir).toArrow().to_pandas()


def test_distinct_estimates_are_within_three_percent(spark, medium_dir, exact):
    years = pd.to_datetime(exact.rated_at, unit="s").dt.strftime("%Y").fillna("unknown")
    ratings_by_period = {**dict(list(exact.groupby(years))), "all": exact}
    estimates = exploration.approx_distinct_counts(spark, medium_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(ratings_by_period)
    for row in estimates:
        ratings = ratings_by_period[row.period]
        n_pairs = ratings.groupby(["user_id", "movie_id"]).ngroups
        exact_counts = ratings.user_id.nunique(), ratings.movie_id.nunique(), n_pairs
        assert row.n_ratings == len(ratings)
        assert (row.users, row.movies, row.pairs) == pytest.approx(
            exact_counts, rel=0.03, abs=2
        )


def test_quantile_estimates_are_observed_values_within_rank_tolerance(
    spark, medium_dir, exact
):
    measures = {}
    for entity_type in ("user", "movie"):
        groups = exact.groupby(f"{entity_type}_id").rating
        measures |= {
            f"ratings_per_{entity_type}": groups.size(),
            f"{entity_type}_mean": groups.mean(),
        }
    estimates = exploration.approx_activity_quantiles(spark, medium_dir).collect()
    assert len(estimates) == 28
    for measure, percentile, n, estimate in estimates:
        values = measures[measure]
        assert n == len(values) and (values - estimate).abs().min() < 1e-9
        assert (values < estimate - 1e-9).sum() <= n * (percentile + 0.1) / 100 + 1
        assert (values <= estimate + 1e-9).sum() >= n * (percentile - 0.1) / 100 - 1


def test_finds_frequent_movies_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    movie_id_expr = "IF(id % 2 = 0, id + 1000, bigint(200 * pow(id / 200000, 2)))"
    ratings = (
        spark.range(200_000)
        .selectExpr("id", movie_id_expr, "3D")
        .toDF(*PAIR_KEYS, "rating")
    )
    ratings.write.parquet(f"{tmp_path}/ratings.parquet")
    counts = ratings.toArrow().to_pandas().movie_id.value_counts()
    estimates = exploration.approx_most_rated(spark, str(tmp_path)).collect()
    frequent_ids = {row.movie_id for row in estimates}
    assert (
        set()
        < set(counts[counts >= 1000].index)
        <= frequent_ids
        <= set(counts[counts >= 800].index)
    )
    for movie_id, estimate, n_total in estimates:
        assert n_total == 200_000 and abs(estimate - counts[movie_id]) <= 100


def test_find_frequent_movies_handles_empty_partitions(spark, ratings_of):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = find_frequent_movies(
            ratings_of([(1, 7, 3.0), (2, 7, 3.0), (1, 8, 3.0)])
        )
        assert_same_rows(actual, [(7, 2, 3), (8, 1, 3)])


def test_wide_pivot_has_one_column_per_movie_regardless_of_title(ratings_of, movies_of):
    ratings = ratings_of(
        [(1, 1, 4.0), (1, 2, 3.0), (2, 3, 2.0), (2, 4, 1.0), (3, 4, 5.0)]
    )
    movies = movies_of([(1, "A `b`. C"), (2, "Twin"), (3, "Twin")])
    cells = matrix_views.build_pivot_cells(
        ratings, get_most_rated_movies(ratings), movies, [1, 2, 9], strict=True
    )
    wide_df = matrix_views.pivot_to_wide(cells)["wide"]
    assert wide_df.columns == [
        "user_id",
        "untitled [4]",
        "A `b`. C [1]",
        "Twin [2]",
        "Twin [3]",
    ]
    assert_same_rows(wide_df, [(1, None, 4.0, 3.0, None), (2, 1.0, None, None, 2.0)])


def test_pivot_is_stored_in_blocks_when_ties_exceed_pivot_max_values(spark, tmp_path):
    rows = [
        (34 + movie_id % 2, movie_id, 1.0 + movie_id % 5, 0) for movie_id in range(25)
    ]
    append_parquet_file(tmp_path, "ratings", rows)
    append_parquet_file(tmp_path, "movies", [])
    with settings(spark, {"spark.sql.pivotMaxValues": "10"}):
        cells = exploration.rating_pivot(spark, str(tmp_path), out=f"{tmp_path}/out")
    snapshot = get_latest_snapshot(spark, f"{tmp_path}/out")
    assert (
        list(snapshot.schemas) == ["wide", "wide_2", "wide_3"] and cells.count() == 50
    )
    assert_same_rows(
        read_wide_table_cells(snapshot, "wide"), cells.select(*PAIR_KEYS, "rating")
    )


def test_user_filter_is_pushed_down_to_scan(spark, tmp_path):
    matching_rows = [(34, 1, 3.0, None), (34, 1, 3.0, None), (38, 2, 10.0, 5)]
    excluded_rows = [
        (33, 1, 3.0, 5),
        (39, 1, 3.0, 5),
        (None, 1, 3.0, 5),
        (35, None, 3.0, 5),
    ]
    append_parquet_file(tmp_path, "ratings", matching_rows + excluded_rows)
    actual = exploration.filter_users(spark, str(tmp_path))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "In(user_id, [34,35,36,37,38])" in get_physical_plan(actual)
    assert_same_rows(actual, matching_rows)
    assert_same_rows(
        exploration.filter_users(spark, str(tmp_path), [39, 39, 7]), excluded_rows[1:2]
    )
    assert exploration.filter_users(spark, str(tmp_path), []).isEmpty()


def test_strict_pivot_rejects_multiple_ratings_per_cell(ratings_of, movies_of):
    ratings = ratings_of([(34, 1, 4.0), (34, 1, 3.0)])
    with pytest.raises(
        matrix_views.RepeatedRatingError, match="user 34 rated movie 1 2 times"
    ):
        matrix_views.build_pivot_cells(
            ratings, get_most_rated_movies(ratings), movies_of([]), strict=True
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(exploration.ratings_per_movie(spark, small_dir))
    assert "PushedFilters: [IsNotNull" in plan
    assert "rated_at" not in plan and "genres" not in plan
