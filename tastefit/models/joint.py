"""Fit movie and user effects jointly by penalized least squares.

Given the movie effects ``x``, every user effect has a closed form. Substituting it leaves a
positive definite system ``S x = c`` over the movies alone, where

    (S x)_i = (n_i + lam) * x_i - sum over the movie's ratings of (user's sum of x) / (n_u + lam)

It is solved by the conjugate gradient method, preconditioned with ``weight = n_i + lam``. Unlike
alternating updates, this does not stall on densely rated subsets of the data. Each iteration is one
pass over :mod:`tastefit.models.user_blocks`; the vectors are columns of a table with one row per
movie, and only inner products are collected to the driver.

``S`` is strictly diagonally dominant with row sums ``margin = S 1``, so the error in any effect is
at most ``max(|c - S x| / margin)``. This guaranteed bound is the stopping criterion.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.functions.numbers import double_literal
from tastefit.models.effects import DEFAULT_LAMBDA, MovieSums
from tastefit.models.user_blocks import HalfStep, UserBlocks
from tastefit.session import run_concurrently, register_module_by_value
from tastefit.sources.scratch import advance, materialize
from tastefit.sources.snapshots import Snapshot, publish_snapshot

register_module_by_value(__name__)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JointFit:
    """Fitted ``effects`` as ``(kind, entity_id, n, mu, effect)``, accurate to ``error_bound``."""

    effects: DataFrame
    converged: bool
    iterations: int
    error_bound: float

    def save(self, path: str) -> Snapshot:
        """Save the effects and convergence metadata as a snapshot."""
        return publish_snapshot(
            path,
            {"effects": self.effects},
            converged=self.converged,
            iterations=self.iterations,
            error_bound=self.error_bound,
        )


def fit_joint_effects(
    ratings: DataFrame,
    lam: float = DEFAULT_LAMBDA,
    tolerance: float = 0.0015,
    max_iterations: int | None = None,
) -> JointFit:
    """Minimize the squared error plus ``lam`` times the squared effects, with the mean fixed.

    Iterates until every effect is guaranteed to be within ``tolerance`` of the solution. If
    ``max_iterations`` is set and reached first, the result has ``converged=False``.
    """
    if lam <= 0:
        raise ValueError(
            "the joint fit needs a positive shrinkage to have a unique solution"
        )
    system = _MovieSystem(ratings, lam)
    checkpoint = state = materialize(system.start().withColumn("direction", F.lit(0.0)))
    iterations, previous_norm = 0, None
    while True:
        error_bound, norm = state.selectExpr(
            "coalesce(max(abs(residual) / margin), 0)",
            "sum(residual * residual / weight)",
        ).first()
        if error_bound <= tolerance or iterations == max_iterations:
            break
        momentum = (norm / previous_norm if previous_norm else 0.0) * F.col("direction")
        state = state.withColumn("direction", F.expr("residual / weight") + momentum)
        checkpoint = advance(checkpoint, system.with_product(state))
        step_size = norm / checkpoint.selectExpr("sum(direction * product)").first()[0]
        state = checkpoint.withColumns(
            {
                "x": F.col("x") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("product"),
            }
        )
        iterations, previous_norm = iterations + 1, norm

    fit = JointFit(
        system.effects(state), error_bound <= tolerance, iterations, error_bound
    )
    log.log(
        logging.INFO if fit.converged else logging.WARNING,
        "joint fit %s after %d iterations; every effect is within %.2g of the solution",
        "converged" if fit.converged else "did not converge",
        iterations,
        error_bound,
    )
    return fit


class _MovieSystem:
    """The linear system ``S x = c``, in which movies are coupled through shared users."""

    def __init__(self, ratings: DataFrame, lam: float) -> None:
        self.lam = float(lam)
        self.blocks, self.sums = run_concurrently(
            lambda: UserBlocks.of(ratings, "rating", n_sums=2),
            lambda: MovieSums.of(ratings),
        )
        mu = self.sums.mu
        self.user_effects = HalfStep(
            lambda movie_values, rating_values: (
                np.ones(len(rating_values)),
                rating_values - mu - movie_values[0],
            ),
            lambda sums: (sums[0], sums[1] / (sums[0] + lam)),
            ["n_u", "b_u"],
        )

    def start(self) -> DataFrame:
        """Initialize ``x`` to the one-pass movie effects and ``residual`` to ``c - S x``."""
        lam = self.lam
        movies = self.sums.effects(lam).selectExpr("movie_id", "n_i", "b_i AS x")
        residual_step = HalfStep(
            lambda user_values, _: (lam / (user_values[0] + lam), user_values[1]),
            lambda sums: (lam + sums[0], -sums[1]),
            ["margin", "residual"],
        )
        residuals = self.blocks.to_movies(
            movies.drop("n_i"), self.user_effects, residual_step
        )
        return movies.withColumn("weight", F.col("n_i") + lam).join(
            residuals, "movie_id"
        )

    def with_product(self, state: DataFrame) -> DataFrame:
        """Set ``product`` to ``S`` times the column ``direction``."""
        lam = self.lam
        direction = state.select("movie_id", "direction")
        user_step = HalfStep(
            lambda movie_values, _: (np.ones(len(movie_values[0])), movie_values[0]),
            lambda sums: [sums[1] / (sums[0] + lam)],
            ["share"],
        )
        movie_step = HalfStep(lambda user_values, _: user_values, list, ["shares"])
        coupling_terms = self.blocks.without_values().to_movies(
            direction, user_step, movie_step
        )
        product = F.expr("weight * direction - shares")
        return (
            state.join(coupling_terms, "movie_id")
            .withColumn("product", product)
            .drop("shares")
        )

    def effects(self, state: DataFrame) -> DataFrame:
        """Return the movie effects ``x`` and the user effects derived from them."""
        mu = double_literal(self.sums.mu)
        users = self.blocks.to_users(state.select("movie_id", "x"), self.user_effects)
        users = users.select(
            F.lit("user"), "user_id", F.col("n_u").cast("bigint"), mu, "b_u"
        )
        movies = state.select(F.lit("movie"), "movie_id", "n_i", mu, "x")
        return movies.union(users).toDF("kind", "entity_id", "n", "mu", "effect")
