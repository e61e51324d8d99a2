"""Predict movie effects from genres and release year, for cold-start movies with no ratings.

The model is a ridge regression on hashed features. It is cross-fitted: each fold of movies is
predicted by a model trained on the other folds, so comparing predicted and observed effects
measures out-of-sample error. The normal equations of every fold are aggregated in a single pass,
then summed across folds to get the equations for each training set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.functions.arrays import list_entries
from tastefit.functions.catalogue import parse_genres, extract_release_year
from tastefit.functions.hashing import DEFAULT_SEED
from tastefit.models.effects import DEFAULT_LAMBDA, MovieSums
from tastefit.session import register_module_by_value
from tastefit.sources.scratch import materialize

register_module_by_value(__name__)

# Feature hashing bounds the size of the normal equations. The intercept and target come last.
NUM_HASH_FEATURES = 1024
INTERCEPT = NUM_HASH_FEATURES
TARGET = NUM_HASH_FEATURES + 1

# Each threshold defines a binary feature: "released in or after this year".
YEAR_STEPS = range(1900, 2051, 10)


def predict_movie_effects(
    sums: MovieSums,
    movies: DataFrame,
    n_folds: int = 5,
    penalty: float = 5.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each catalogue movie's rating count ``n``, observed ``b_i`` and ``pred_effect``.

    Movies with fewer ratings get a lower sample weight in training.
    """
    if n_folds < 2 or penalty <= 0:
        raise ValueError(
            "cross-fitting needs at least two folds and a positive penalty"
        )
    fold = F.expr(f"int(pmod(xxhash64({seed}, movie_id), {n_folds})) AS fold")
    examples = materialize(
        movies.select("movie_id", _hashed_feature_indices().alias("slots"), fold)
        .join(
            sums.effects().selectExpr("movie_id", "n_i AS n", "b_i"), "movie_id", "left"
        )
        .fillna(0, "n")
    )
    moments = (
        examples.filter("n > 0")
        .selectExpr("fold", "slots", "b_i", f"n / (n + {DEFAULT_LAMBDA}D) AS weight")
        .mapInArrow(_compute_moments, "fold int, row int, column int, value double")
        .groupBy("fold", "row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    moments_by_split = (
        moments.filter(pc.field("fold") != test_fold) for test_fold in range(n_folds)
    )
    coefficients = np.array(
        [_solve_ridge(train_moments, penalty) for train_moments in moments_by_split]
    )

    @F.arrow_udf("double")
    def predict_effect(fold_ids: pa.Array, features: pa.Array) -> pa.Array:
        movie_indices, feature_indices = list_entries(features)
        terms = coefficients[fold_ids.to_numpy()[movie_indices], feature_indices]
        return pa.array(np.bincount(movie_indices, terms, len(fold_ids)))

    return examples.select(
        "movie_id", "n", "b_i", predict_effect("fold", "slots").alias("pred_effect")
    )


def _hashed_feature_indices() -> Column:
    genres = parse_genres(F.lower(F.coalesce("genres", F.lit(""))))
    n_decades = (
        F.floor((extract_release_year("title") - YEAR_STEPS.start) / YEAR_STEPS.step)
        + 1
    )
    # Genre names never contain a pipe, so the prefix keeps these tokens distinct from them.
    decade_tokens = F.lit([f"|{year}" for year in YEAR_STEPS])
    features = F.concat(
        genres, F.slice(decade_tokens, 1, F.greatest(n_decades, F.lit(0)).cast("int"))
    )
    indices = F.transform(
        features, lambda feature: F.pmod(F.hash(feature), F.lit(NUM_HASH_FEATURES))
    )
    return F.array_append(F.array_distinct(indices), INTERCEPT)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-zero weighted products of features, intercept and target per batch and fold."""
    for batch in batches:
        for fold in np.unique(batch["fold"]):
            examples = batch.filter(pc.equal(batch["fold"], fold))
            movie_indices, feature_indices = list_entries(examples["slots"])
            active_indices = np.append(np.unique(feature_indices), TARGET).astype(
                np.int32
            )
            design_matrix = np.zeros((len(examples), len(active_indices)))
            design_matrix[
                movie_indices, np.searchsorted(active_indices, feature_indices)
            ] = 1
            design_matrix[:, -1] = examples["b_i"]
            products = (design_matrix.T * examples["weight"].to_numpy()) @ design_matrix
            row, column = np.nonzero(products)
            arrays = [
                np.full(len(row), fold),
                active_indices[row],
                active_indices[column],
                products[row, column],
            ]
            yield pa.record_batch(arrays, ["fold", "row", "column", "value"])


def _solve_ridge(moments: pa.Table, penalty: float) -> np.ndarray:
    """Return the ridge coefficients by feature index, with zero for features unseen in training."""
    products = np.zeros((TARGET + 1, TARGET + 1))
    row, column, value = (
        moments[name].to_numpy() for name in ("row", "column", "value")
    )
    np.add.at(products, (row, column), value)
    active_indices = np.flatnonzero(products.diagonal()[:TARGET])
    gram = products[np.ix_(active_indices, active_indices)] + penalty * np.diag(
        active_indices != INTERCEPT
    )
    coefficients = np.zeros(TARGET)
    # Use eigendecomposition: OpenBLAS's threaded LU can hang after a fork to start the JVM.
    coefficients[active_indices] = (
        np.linalg.pinv(gram, hermitian=True) @ products[active_indices, TARGET]
    )
    return coefficients
