"""Streaming jobs that monitor the effects model's movie effects and daily error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastefit.functions.dates import rating_day
from tastefit.functions.numbers import root_mean_square
from tastefit.models.effects import DEFAULT_LAMBDA, EffectsModel, MovieSums
from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.sources.increments import make_sum_combiner
from tastefit.sources.scratch import materialize
from tastefit.streaming.delivery import StreamingJob, deduplicate_events


class LiveMovieEffects(StreamingJob):
    """Maintain the global mean and regularized movie effects over historical and streamed ratings.

    Every event changes the mean and therefore every effect, so only counts and sums are stored
    for the movies in each batch, and effects are computed on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, {"totals": make_sum_combiner("movie_id")})

    def start(
        self, feed: DataFrame, history: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming ``feed``, backfilling the valid ratings in ``history`` on first start."""
        if not self.store.exists():
            self.store.add(self._increment(history, streamed=False))
        return self.follow(deduplicate_events(feed), self._increment, every)

    def read(self, lam: float = DEFAULT_LAMBDA) -> DataFrame:
        """Return ``(movie_id, n_i, n_streamed, b_i, mu)`` as of the last committed batch."""
        sums = MovieSums.from_totals(materialize(self.store.read()["totals"]))
        return sums.effects(lam).select("movie_id", "n_i", "n_streamed", "b_i", "mu")

    @staticmethod
    def _increment(ratings: DataFrame, streamed: bool = True) -> dict[str, DataFrame]:
        metric_exprs = "1L AS n_i", f"{int(streamed)}L AS n_streamed", "rating AS total"
        return {"totals": ratings.selectExpr("movie_id", *metric_exprs)}


class DailyErrors(StreamingJob):
    """Track a fixed model's RMSE and the number of ratings it cannot score, per rating date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, {"days": make_sum_combiner("rating_day")})

    def start(
        self, feed: DataFrame, model: EffectsModel, every: str | None = None
    ) -> StreamingQuery:
        model = self.fixed_model(model.save)
        events = deduplicate_events(feed).select(*PAIR_KEYS, "rating", rating_day())

        def build_increment(batch: DataFrame) -> dict[str, DataFrame]:
            scored = model.predict_batch(batch).selectExpr(
                "rating_day",
                "1L AS n_events",
                "bigint(pred IS NOT NULL) AS n_scored",
                "pow(rating - pred, 2) AS squares",
            )
            return {"days": scored}

        return self.follow(events, build_increment, every)

    def read(self) -> DataFrame:
        """Return ``(rating_day, n_events, n_scored, rmse)``, including each day's late events."""
        rmse = root_mean_square(F.col("squares"), F.col("n_scored"))
        return self.store.read()["days"].withColumn("rmse", rmse).drop("squares")
