"""Test closed-form model evaluations against reference implementations that refit every model."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, datetime
from hashlib import md5
from itertools import product
from operator import itemgetter
from statistics import fmean, stdev

from tastefit.models.backtest import yearly_backtest
from tastefit.models.context import context_effect_errors
from tastefit.models.tuning import (
    cross_validated_errors,
    compute_error_curves,
    compute_error_grid,
)
from tastefit.operators.holdout import union_with_holdout_flag
from tests.samples import random_ratings
from tests.support import assert_same_rows

ROWS = random_ratings(900, users=150, movies=60)
TRAIN, HELD = ROWS[:700], ROWS[700:]
LAMBDA_GRID = (0.0, 2.0, 7.5)
USER, MOVIE = itemgetter(0), itemgetter(1)


def fit(rows, *steps):
    """Fit the global mean plus sequential effects and return a prediction function.

    Each ``(key_fn, lam)`` step fits a regularized effect to the residuals of the previous steps.
    """
    mu, effects = fmean(row[2] for row in rows), []

    def predict(row):
        return mu + sum(effect.get(key_fn(row), 0) for key_fn, effect in effects)

    for key_fn, lam in steps:
        residuals = defaultdict(list)
        for row in rows:
            residuals[key_fn(row)].append(row[2] - predict(row))
        effects.append(
            (
                key_fn,
                {
                    key: sum(values) / (len(values) + lam)
                    for key, values in residuals.items()
                },
            )
        )
    return predict


def warm(rows, train_rows):
    users = set(map(USER, train_rows))
    movies = set(map(MOVIE, train_rows))
    return [row for row in rows if USER(row) in users and MOVIE(row) in movies]


def error(rows, train_rows, *steps):
    predict = fit(train_rows, *steps) if rows else None
    return fmean((row[2] - predict(row)) ** 2 for row in rows) ** 0.5 if rows else None


def get_rating_datetime(row):
    return datetime.fromtimestamp(row[3], UTC)


def flag_lowest_error(points, error_index):
    return [
        (*point, point == min(points, key=itemgetter(error_index))) for point in points
    ]


def test_cross_validation(ratings_of):
    def assign_fold(row):
        return int(md5(f"1:fold:{row[0]}:{row[1]}".encode()).hexdigest()[:8], 16) % 5

    train_sets = [[row for row in ROWS if assign_fold(row) != k] for k in range(5)]
    splits = [
        (
            warm([row for row in ROWS if assign_fold(row) == k], train_sets[k]),
            train_sets[k],
        )
        for k in range(5)
    ]
    n_scored = sum(len(holdout_rows) for holdout_rows, _ in splits)
    points = []
    for lam in LAMBDA_GRID:
        errors = [error(*split, (MOVIE, lam), (USER, lam)) for split in splits]
        points.append((lam, n_scored, fmean(errors), stdev(errors)))
    assert_same_rows(
        cross_validated_errors(ratings_of(ROWS), lambdas=LAMBDA_GRID),
        flag_lowest_error(points, 2),
    )


def test_error_grid_over_movie_and_user_lambdas(ratings_of):
    eval_rows = warm(HELD, TRAIN)
    points = [
        (lam_i, lam_u, error(eval_rows, TRAIN, (MOVIE, lam_i), (USER, lam_u)))
        for lam_i, lam_u in product(LAMBDA_GRID, LAMBDA_GRID)
    ]
    flagged_ratings = union_with_holdout_flag(ratings_of(TRAIN), ratings_of(HELD))
    assert_same_rows(
        compute_error_grid(flagged_ratings, LAMBDA_GRID), flag_lowest_error(points, 2)
    )


def test_error_curves_with_fallback_score_cold_start_rows(ratings_of):
    holdout_rows = [*HELD, (999, 1, 5.0), (1, 999, 1.0), (998, 998, 2.0)]
    expected = [
        (lam, len(holdout_rows), error(holdout_rows, TRAIN, (MOVIE, lam), (USER, lam)))
        for lam in LAMBDA_GRID
    ]
    curves = compute_error_curves(
        union_with_holdout_flag(ratings_of(TRAIN), ratings_of(holdout_rows)),
        LAMBDA_GRID,
        fallback=True,
    )
    assert_same_rows(curves.select("lam", "n_scored", "rmse"), expected)


def test_yearly_backtest(ratings_of):
    expected = []
    for year in {get_rating_datetime(row).year for row in ROWS}:
        train_rows = [row for row in ROWS if get_rating_datetime(row).year < year]
        year_rows = [row for row in ROWS if get_rating_datetime(row).year == year]
        eval_rows = warm(year_rows, train_rows)
        errors = error(eval_rows, train_rows, (MOVIE, 3), (USER, 3)), error(
            eval_rows, train_rows
        )
        expected.append(
            (year, len(train_rows), len(year_rows), len(eval_rows), *errors)
        )
    assert_same_rows(yearly_backtest(ratings_of(ROWS)), expected)


def test_genre_and_month_effects(ratings_of, movies_of):
    genres_by_movie = {
        movie_id: ["A", "A|B", "", None][movie_id % 4] for movie_id in range(50)
    }
    key_fns = {
        "movie": MOVIE,
        "user": USER,
        "genres": lambda row: genres_by_movie.get(MOVIE(row)),
        "month": lambda row: f"{get_rating_datetime(row):%Y-%m}",
    }
    steps = [(key_fn, 3) for key_fn in key_fns.values()]
    eval_rows = warm(HELD, TRAIN)
    expected = [
        (k, name, error(eval_rows, TRAIN, *steps[:k]))
        for k, name in enumerate(key_fns, 1)
    ]
    movies = movies_of(
        [(movie_id, "Film", genres) for movie_id, genres in genres_by_movie.items()]
    )
    flagged_ratings = union_with_holdout_flag(ratings_of(TRAIN), ratings_of(HELD))
    assert_same_rows(context_effect_errors(flagged_ratings, movies), expected)
