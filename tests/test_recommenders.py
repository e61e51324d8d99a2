"""Test recommendations and neighbours against brute force, and models by holdout accuracy."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from tastefit.models.content import predict_movie_effects
from tastefit.models.effects import EffectsModel, MovieSums
from tastefit.queries import effects, inputs
from tests.samples import random_ratings
from tests.support import to_sorted_rows


def collect_vectors_by_id(table):
    return {row[0]: np.array(row[1:]) for row in table.collect()}


def brute_force_neighbours(residuals, k, min_common_users):
    residuals_by_movie = defaultdict(dict)
    neighbours = defaultdict(list)
    for user, movie, residual in residuals:
        residuals_by_movie[movie][user] = residual
    for movie, other_movie in permutations(residuals_by_movie, 2):
        common_users = (
            residuals_by_movie[movie].keys() & residuals_by_movie[other_movie].keys()
        )
        x, y = (
            np.array([residuals_by_movie[m][user] for user in common_users])
            for m in (movie, other_movie)
        )
        if len(common_users) >= min_common_users and x.any() and y.any():
            neighbours[movie].append(
                (other_movie, len(common_users), x @ y / np.sqrt((x @ x) * (y @ y)))
            )
    return [
        (movie, rank, *neighbour)
        for movie, candidates in neighbours.items()
        for rank, neighbour in enumerate(
            sorted(candidates, key=lambda n: (-round(n[2], 9), n[0]))[:k], 1
        )
    ]


def test_genres_and_year_explain_part_of_unseen_movie_effects(spark, medium_dir):
    movies_pdf = effects.new_movie_effect_model(spark, medium_dir).toArrow().to_pandas()
    assert len(movies_pdf) == inputs.movies(spark, medium_dir).count()
    assert (
        np.isfinite(movies_pdf.pred_effect).all()
        and (movies_pdf.b_i.isna() == (movies_pdf.n == 0)).all()
    )
    frequently_rated_pdf = movies_pdf[movies_pdf.n >= 10]
    assert (
        np.sqrt(
            ((frequently_rated_pdf.pred_effect - frequently_rated_pdf.b_i) ** 2).mean()
        )
        < 0.95 * frequently_rated_pdf.b_i.std()
    )


def test_own_ratings_do_not_leak_into_predicted_movie_effect(ratings_of, movies_of):
    catalogue = [
        (m, f"Film ({1950 + m})", ["A", "A|B", None][m % 3]) for m in range(25)
    ]
    movies_df = movies_of(
        [*catalogue, (50, "Film (1960)", "A"), (51, None, None), (52, "(9999)", "")]
    )

    def predict_effects(rating):
        # A movie outside the catalogue offsets the change to keep the global mean constant.
        ratings_df = ratings_of(
            random_ratings(300) + [(1, 50, rating), (1, 77, 6 - rating)] * 20
        )
        predictions_df = predict_movie_effects(MovieSums.of(ratings_df), movies_df)
        return {row[0]: row[3] for row in to_sorted_rows(predictions_df)}

    low_rating_effects = predict_effects(1.0)
    high_rating_effects = predict_effects(5.0)
    assert low_rating_effects[50] == pytest.approx(high_rating_effects[50], abs=1e-9)
    assert low_rating_effects != pytest.approx(high_rating_effects, abs=1e-3)
