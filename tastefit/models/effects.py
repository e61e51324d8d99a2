"""The effects model: ``rating = mu + b_i + b_u``, fitted in one pass, movie effects first.

::

    mu  = mean rating
    b_i = sum over the movie's ratings of (rating - mu)       / (n_i + lam)
    b_u = sum over the user's ratings of  (rating - mu - b_i) / (n_u + lam)

The regularization parameter ``lam`` shrinks effects based on few ratings towards zero; at 0 they
are plain means. Predictions are never clipped to the rating scale. Input ratings must be valid.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastefit.functions.numbers import double_literal
from tastefit.operators.joins import (
    SkewedLookupTable,
    fits_broadcast,
    lookup,
    skew_aware_lookup,
)
from tastefit.sources.scratch import materialize
from tastefit.sources.snapshots import SnapshotWriter, Snapshot, get_latest_snapshot

# Regularization strength used when no tuned value is available.
DEFAULT_LAMBDA = 3.0


def regularized_mean(total: Column, count: Column, lam: float) -> Column:
    """Return the mean shrunk towards zero by ``lam`` zero-valued pseudo-observations."""
    if lam < 0:
        raise ValueError(f"shrinkage cannot be negative: {lam}")
    return total / (count + float(lam))


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Return each movie's rating count ``n_i`` and rating sum ``total``."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_i"), F.sum("rating").alias("total")
    )


@dataclass(frozen=True)
class MovieSums:
    """The global mean and per-movie totals, sufficient to compute ``b_i`` for any ``lam``."""

    mu: float | None
    n_movies: int
    totals: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> MovieSums:
        return cls.from_totals(materialize(movie_totals(ratings)))

    @classmethod
    def from_totals(cls, totals: DataFrame) -> MovieSums:
        """Wrap a materialized table with the schema of :func:`movie_totals`."""
        mu, n_movies = totals.selectExpr("sum(total) / sum(n_i)", "count(*)").first()
        return cls(mu, n_movies, totals)

    def effects(self, lam: float = 0.0) -> DataFrame:
        """Return the totals with ``mu``, the residual sum ``s`` and the effect ``b_i``."""
        residual_sum = F.col("n_i") * (F.expr("total / n_i") - double_literal(self.mu))
        return self.totals.withColumns(
            {
                "s": residual_sum,
                "b_i": regularized_mean(residual_sum, F.col("n_i"), lam),
                "mu": double_literal(self.mu),
            }
        )

    def attach(
        self,
        rows: DataFrame,
        *columns: str,
        lam: float = 0.0,
        clustered_by: str | None = None,
    ) -> DataFrame:
        """Add ``mu`` and join the given :meth:`effects` columns, which are null for unseen movies."""
        movie_effects = self.effects(lam).selectExpr(
            "movie_id", *columns, "n_i AS popularity"
        )
        joined = skew_aware_lookup(
            rows, movie_effects, "movie_id", self.n_movies, clustered_by
        )
        return joined.withColumn("mu", double_literal(self.mu))


def user_effects(ratings: DataFrame, sums: MovieSums, lam: float = 0.0) -> DataFrame:
    """Return each user's count ``n_u`` and effect ``b_u``, fitted on ``rating - mu - b_i``."""
    return (
        sums.attach(ratings.select("user_id", "movie_id", "rating"), "b_i", lam=lam)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_u"),
            regularized_mean(F.expr("sum(rating - mu - b_i)"), F.count("*"), lam).alias(
                "b_u"
            ),
        )
    )


@dataclass(frozen=True)
class EffectsModel:
    """A fitted movie and user effects model. Prediction does not need the training ratings."""

    lam: float
    sums: MovieSums
    users: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        lam: float = DEFAULT_LAMBDA,
        sums: MovieSums | None = None,
    ) -> EffectsModel:
        """Fit both effects, reusing precomputed ``sums`` for these ratings if provided."""
        sums = sums or MovieSums.of(ratings)
        return cls(float(lam), sums, materialize(user_effects(ratings, sums, lam)))

    @property
    def mu(self) -> float | None:
        return self.sums.mu

    @cached_property
    def n_users(self) -> int:
        return self.users.count()

    @property
    def movies(self) -> DataFrame:
        return self.sums.effects(self.lam).select("movie_id", "n_i", "total", "b_i")

    def predict(self, rows: DataFrame, probe: DataFrame | None = None) -> DataFrame:
        """Add ``pred`` and its components to user-movie pairs.

        ``pred`` is null if the user or movie is unseen; ``fallback_pred`` treats a missing effect
        as zero instead. ``probe`` is an optional, cheaper-to-sample DataFrame with the same ids.
        """
        probe = rows if probe is None else probe
        movie_effects = self.movies.selectExpr(
            "movie_id", "n_i", "b_i", "n_i AS popularity"
        )
        movie_lookup = SkewedLookupTable.of(
            movie_effects, "movie_id", self.sums.n_movies
        )
        prepared_rows = movie_lookup.start(rows, probe)
        with_user_effects = lookup(
            prepared_rows, self.users, "user_id", rows=self.n_users, probe=probe
        )
        with_effects = movie_lookup.finish(with_user_effects).withColumn(
            "mu", double_literal(self.mu)
        )
        columns = dict.fromkeys(
            [*rows.columns, "n_i", "b_i", "mu", *self.users.columns]
        )
        return _with_predictions(with_effects.select(*columns))

    def predict_warm(
        self, rows: DataFrame, probe: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`predict`, but drop rows with an unseen user or movie."""
        return self.predict(rows, probe).filter("pred IS NOT NULL")

    def predict_batch(self, batch: DataFrame) -> DataFrame:
        """Like :meth:`predict`, for a cached batch that may be much smaller than the model.

        For a small batch, a model too large to broadcast is filtered by id to avoid shuffling it.
        """
        can_broadcast = partial(
            fits_broadcast, batch.sparkSession, columns=len(self.users.columns)
        )
        if can_broadcast(max(self.n_users, self.sums.n_movies)) or not can_broadcast(
            n_rows := batch.count()
        ):
            return self.predict(batch)
        totals, users = (
            table.join(F.broadcast(batch.select(join_key)), join_key, "left_semi")
            for table, join_key in (
                (self.sums.totals, "movie_id"),
                (self.users, "user_id"),
            )
        )
        with_movie_effects = MovieSums(self.mu, n_rows, totals).attach(
            batch, "n_i", "b_i", lam=self.lam
        )
        return _with_predictions(
            lookup(with_movie_effects, users, "user_id", rows=n_rows)
        )

    def predict_stream(self, stream: DataFrame) -> DataFrame:
        """Like :meth:`predict`, for a streaming DataFrame, which cannot be sampled for hot keys."""
        lookups = (self.users, "user_id", self.n_users), (
            self.movies,
            "movie_id",
            self.sums.n_movies,
        )
        for table, join_key, n_rows in lookups:
            can_broadcast = fits_broadcast(
                stream.sparkSession, n_rows, len(self.users.columns)
            )
            effects = table.drop("total").hint(
                "broadcast" if can_broadcast else "merge"
            )
            stream = stream.join(effects, join_key, "left")
        return _with_predictions(stream.withColumn("mu", double_literal(self.mu)))

    def entities(self) -> DataFrame:
        """Return the union of movie and user effects as ``(kind, entity_id, n, effect)``."""
        movies = self.movies.selectExpr("'movie'", "movie_id", "n_i", "b_i")
        users = self.users.selectExpr("'user'", "user_id", "n_u", "b_u")
        return movies.union(users).toDF("kind", "entity_id", "n", "effect")

    def save(
        self, path: str, facts: Mapping | None = None, **extra_tables: DataFrame
    ) -> Snapshot:
        """Save the model as one atomic snapshot, so readers never see a mix of two versions."""
        writer = SnapshotWriter(self.users.sparkSession, path)
        self.add_to(writer, facts, **extra_tables)
        return writer.commit()

    def add_to(
        self,
        writer: SnapshotWriter,
        facts: Mapping | None = None,
        **extra_tables: DataFrame,
    ) -> Snapshot:
        """Write the model to a snapshot without committing, so more tables can be added."""
        tables = {"movies": self.movies, "users": self.users, **extra_tables}
        model_metadata = {
            "mu": self.mu,
            "lam": self.lam,
            "n_movies": self.sums.n_movies,
        }
        return writer.add(tables, **model_metadata, **(facts or {}))

    @classmethod
    def stored_in(cls, snapshot: Snapshot) -> EffectsModel:
        metadata = snapshot.facts
        sums = MovieSums(
            metadata["mu"], metadata["n_movies"], snapshot["movies"].drop("b_i")
        )
        return cls(metadata["lam"], sums, snapshot["users"])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EffectsModel:
        """Load the model from the latest snapshot under ``path``."""
        return cls.stored_in(get_latest_snapshot(spark, path))


def _with_predictions(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*",
        "mu + b_i + b_u AS pred",
        "mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS fallback_pred",
    )


def fit_and_store(
    ratings: DataFrame,
    path: str,
    lam: float = DEFAULT_LAMBDA,
    sums: MovieSums | None = None,
    facts: Mapping | None = None,
    **extra_tables: DataFrame,
) -> EffectsModel:
    """Fit a model, write it directly to ``path`` and return the saved copy."""
    sums = sums or MovieSums.of(ratings)
    model = EffectsModel(float(lam), sums, user_effects(ratings, sums, lam))
    return EffectsModel.stored_in(model.save(path, facts, **extra_tables))
