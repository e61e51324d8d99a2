"""Join prediction requests to the ratings that follow them, regardless of arrival order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastefit.functions.dates import MICROS_PER_HOUR, period_index
from tastefit.models.effects import EffectsModel
from tastefit.operators.cleaning import PAIR_KEYS, filter_valid_ratings
from tastefit.operators.joins import lookup, match_many
from tastefit.sources.increments import appended
from tastefit.sources.scratch import materialize
from tastefit.streaming.delivery import StreamingJob

JOIN_KEYS = (*PAIR_KEYS, "period")


class RequestOutcomes(StreamingJob):
    """Join each prediction request to its user's ratings of the movie within the next ``hours``.

    Both sides must be retained indefinitely, so this job does not use the state store. Each request
    and event is stored once, in tables partitioned by ``period``, a time bucket of ``hours``. A
    batch is joined only to stored rows for its user-movie pairs in the same or adjacent periods.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 168) -> None:
        """The stored tables depend on ``hours``, so it must not change across restarts."""
        self.horizon = hours * MICROS_PER_HOUR
        combiners = {
            "requests": _repartition_by_period,
            "events": _repartition_by_period,
            "outcomes": appended,
        }
        super().__init__(spark, folder, combiners, partitioned_by="period")

    def start(
        self,
        feed: DataFrame,
        requests: DataFrame,
        model: EffectsModel,
        every: str | None = None,
    ) -> StreamingQuery:
        model = self.fixed_model(model.save)
        request_stream = requests.selectExpr(
            *PAIR_KEYS, "request_id", "unix_micros(requested_at) AS asked"
        )
        logged = F.unix_micros("logged_at").alias("logged")
        rating_stream = filter_valid_ratings(feed).select(
            *PAIR_KEYS, "event_id", "rating", logged
        )
        combined_stream = (
            request_stream.dropna(subset=PAIR_KEYS)
            .unionByName(rating_stream, allowMissingColumns=True)
            .withColumn(
                "period", period_index(F.coalesce("asked", "logged"), self.horizon)
            )
            .filter("period IS NOT NULL")
        )
        return self.follow(
            combined_stream, lambda batch: self._increment(batch, model), every
        )

    def read(self) -> DataFrame:
        return self.store.read()["outcomes"]

    def _increment(self, batch: DataFrame, model: EffectsModel) -> dict[str, DataFrame]:
        requests = batch.filter("asked IS NOT NULL").select(
            "request_id", "asked", *JOIN_KEYS
        )
        events = batch.filter("asked IS NULL").select(
            "event_id", "rating", "logged", *JOIN_KEYS
        )
        events = events.distinct()
        if self.store.exists():
            stored_requests, stored_events = self._stored_near(batch)
            events = materialize(events.join(stored_events, "event_id", "left_anti"))
            join_inputs = [
                (requests, events.unionByName(stored_events)),
                (stored_requests, events),
            ]
        else:
            events = materialize(events)
            join_inputs = [(requests, events)]
        matches = materialize(
            reduce(
                DataFrame.unionByName, (self._match(*sides) for sides in join_inputs)
            )
        )
        scored = model.predict_batch(matches)
        outcomes = scored.select("request_id", "event_id", *PAIR_KEYS, "pred", "rating")
        return {"requests": requests, "events": events, "outcomes": outcomes}

    def _stored_near(self, batch: DataFrame) -> list[DataFrame]:
        """Read stored requests and events for the batch's pairs in the same or adjacent periods."""
        periods = [row.period for row in batch.select("period").distinct().collect()]
        period_filter = F.col("period").isin(
            {period + offset for period in periods for offset in (-1, 0, 1)}
        )
        pairs = materialize(batch.select(*PAIR_KEYS).distinct())
        return [
            materialize(
                lookup(
                    self.store.increments(table).filter(period_filter),
                    pairs,
                    PAIR_KEYS,
                    "left_semi",
                )
            )
            for table in ("requests", "events")
        ]

    def _match(self, requests: DataFrame, events: DataFrame) -> DataFrame:
        exploded_requests = requests.withColumn(
            "period", F.expr("explode(array(period, period + 1))")
        )
        return match_many(exploded_requests, events, JOIN_KEYS).filter(
            f"logged - asked BETWEEN 0 AND {self.horizon}"
        )


def _repartition_by_period(rows: DataFrame) -> DataFrame:
    """Rebalance rows so that each period is written as a few evenly sized files."""
    return rows.hint("rebalance", "period")
