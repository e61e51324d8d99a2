"""Test reports on edge-case tables against Python references that are independent of their SQL."""

from __future__ import annotations

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

import pytest

from tastefit.queries import get_queries_by_name
from tests.by_hand import (
    error,
    fit,
    group_rows,
    split,
    deduplicate_usable_events,
    filter_usable_rows,
)
from tests.samples import (
    make_edge_case_feed,
    make_edge_case_movies,
    make_edge_case_ratings,
    make_edge_case_requests,
    make_edge_case_tables,
)
from tests.support import append_parquet_file, assert_same_rows

RATINGS = filter_usable_rows(make_edge_case_ratings())
EVENTS = [event[1:] for event in deduplicate_usable_events(make_edge_case_feed())]
TITLES, GENRES = (
    {movie[0]: movie[column] for movie in make_edge_case_movies()} for column in (1, 2)
)
SPLITS = split(RATINGS)
OF_ALL = fit(RATINGS, 3)
OF_TRAIN = fit(SPLITS["train"], 3)


def rating_quality_audit():
    rows = make_edge_case_ratings()
    finite_ratings = [
        row[2] for row in rows if row[2] is not None and math.isfinite(row[2])
    ]
    yield "rows", len(rows)
    for name, column in (("null_user", 0), ("null_movie", 1), ("null_time", 3)):
        yield name, sum(row[column] is None for row in rows)
    yield "no_rating", len(rows) - len(finite_ratings)
    yield "off_scale", sum(2 * rating not in range(1, 11) for rating in finite_ratings)
    yield "unlisted_movie", sum(row[1] not in (None, *TITLES) for row in rows)
    yield "extra_copies", len(rows) - len(set(map(repr, rows)))
    ratings_by_pair = group_rows({row[:3] for row in RATINGS}, lambda row: row[:2])
    yield "conflicting_pairs", sum(
        len(pair_rows) > 1 for pair_rows in ratings_by_pair.values()
    )


def genre_summary():
    for genres, genre_rows in group_rows(
        RATINGS, lambda row: GENRES.get(row[1])
    ).items():
        users, movies, ratings, _ = zip(*genre_rows)
        yield genres, len(genre_rows), len(set(movies)), len(set(users)), fmean(ratings)


def genre_leaderboards():
    rank_by_genre = Counter()
    for movie, b_i in sorted(
        OF_ALL.b_i.items(), key=lambda item: (-round(item[1], 9), item[0])
    ):
        for genre in {
            name.strip(" ") for name in (GENRES.get(movie) or "").split("|")
        } - {""}:
            rank_by_genre[genre] += 1
            if rank_by_genre[genre] <= 10:
                yield genre, rank_by_genre[genre], movie, TITLES[
                    movie
                ], b_i, OF_ALL.n_i[movie]


def split_balance():
    overall_counts = Counter(row[2] for row in RATINGS)
    for subset, rows in SPLITS.items():
        for rating, n in Counter(row[2] for row in rows).items():
            yield subset, rating, n, n / len(rows), overall_counts[rating] / len(
                RATINGS
            )


def prediction_calibration():
    predict = OF_TRAIN.predict
    for bin_start, bin_rows in group_rows(
        SPLITS["test"], lambda row: round(predict(row), 9) // 0.5 / 2
    ).items():
        means = fmean(map(predict, bin_rows)), fmean(row[2] for row in bin_rows)
        clipped_rmse = error(bin_rows, lambda row: min(max(predict(row), 0.5), 5))
        yield bin_start, len(bin_rows), *means, error(bin_rows, predict), clipped_rmse


def largest_errors():
    def sort_key(row):
        return -round(abs(row[2] - OF_TRAIN.predict(row)), 9), row[:3]

    for rank, (user, movie, rating, _) in enumerate(
        sorted(SPLITS["test"], key=sort_key)[:100], 1
    ):
        pred = OF_TRAIN.predict((user, movie))
        support = (OF_TRAIN.n_i[movie], OF_TRAIN.n_u[user])
        yield rank, user, movie, TITLES.get(
            movie
        ), rating, pred, rating - pred, *support


def rmse_by_movie_support():
    unregularized = fit(SPLITS["train"], 0)
    for bit_length, bin_rows in group_rows(
        SPLITS["test"], lambda row: OF_TRAIN.n_i[row[1]].bit_length()
    ).items():
        rmse_values = error(bin_rows, unregularized.predict), error(
            bin_rows, OF_TRAIN.predict
        )
        yield 2 ** (bit_length - 1), len({row[1] for row in bin_rows}), len(
            bin_rows
        ), *rmse_values


def feed_rmse():
    warm_events = [
        row for row in EVENTS if row[0] in OF_ALL.b_u and row[1] in OF_ALL.b_i
    ]
    yield "strict", len(EVENTS), len(EVENTS) - len(warm_events), None
    yield "warm", len(warm_events), 0, error(warm_events, OF_ALL.predict)
    yield "fallback", len(EVENTS), 0, error(EVENTS, OF_ALL.predict)


def point_in_time_scores():
    for request, user, movie, requested_at in make_edge_case_requests():
        stored_ratings = [row for row in RATINGS if row[0] == user]
        prior_events = [
            row for row in EVENTS if row[0] == user and row[4] < requested_at
        ]
        residuals = [
            row[2] - OF_ALL.predict((None, row[1]))
            for row in stored_ratings + prior_events
        ]
        pred = OF_ALL.predict((None, movie)) + sum(residuals) / (len(residuals) + 3)
        yield request, user, movie, len(stored_ratings), len(prior_events), pred


def compare_analysis_runs():
    half_step_grid = [i / 2 for i in range(21)]
    full_model_name = "Regularized Movie + User Effect Model"
    runs = (
        (half_step_grid, [1]),
        (half_step_grid, [755]),
        ([5.0, 10.0, 20.0, 40.0], [2, "0.2", "0.25"]),
    )
    for run, (lambda_grid, split_args) in enumerate(runs, 1):
        splits = split(RATINGS, *split_args)
        train, test = splits["train"], splits["test"]
        unregularized, regularized = fit(train, 0), fit(train, 3)
        untuned_models = [
            ("Just the average", None, lambda row: unregularized.mu),
            (
                "MovieEffectModel",
                0.0,
                lambda row: unregularized.mu + unregularized.b_i[row[1]],
            ),
            ("Movie + User Effects Model", 0.0, unregularized.predict),
            (
                "Regularized Movie Effect Model",
                3.0,
                lambda row: unregularized.mu + regularized.b_i[row[1]],
            ),
        ]
        for step, (method, lam, predict) in enumerate(untuned_models, 1):
            yield run, step, method, "test", lam, len(test), error(test, predict)
        dev = train + test + splits["dropped"]
        for step, fit_rows, eval_split in ((5, train, "test"), (6, dev, "validation")):
            rmse_by_lambda = {
                lam: error(splits[eval_split], fit(fit_rows, lam).predict)
                for lam in lambda_grid
            }
            best_lambda = min(
                lambda_grid, key=lambda lam: round(rmse_by_lambda[lam], 9)
            )
            yield run, step, full_model_name, eval_split, best_lambda, len(
                splits[eval_split]
            ), rmse_by_lambda[best_lambda]


REPORTS = {
    report.__name__: report
    for report in (
        compare_analysis_runs,
        feed_rmse,
        genre_leaderboards,
        genre_summary,
        largest_errors,
        point_in_time_scores,
        prediction_calibration,
        rating_quality_audit,
        rmse_by_movie_support,
        split_balance,
    )
}


@pytest.fixture(scope="module")
def running(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    for table, rows in make_edge_case_tables().items():
        append_parquet_file(data_dir, table, rows)

    def run_report(name):
        return get_queries_by_name()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_report, name) for name in REPORTS}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_python_reference(running, name):
    assert_same_rows(running[name].result(), REPORTS[name]())
