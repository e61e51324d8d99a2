"""Replay requests with point-in-time predictions, using only data available at request time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.models.effects import DEFAULT_LAMBDA, MovieSums
from tastefit.operators.cleaning import PAIR_KEYS, deduplicate_valid_events
from tastefit.operators.ranking import running_totals_by
from tastefit.sources.scratch import materialize

USER_STAT_COLUMNS = ("n_stored", "n_events", "residual")


def replay_requests(
    requests: DataFrame,
    history: DataFrame,
    events: DataFrame,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Return each request's ids, as-of rating counts ``n_stored`` and ``n_events``, and ``pred``.

    The mean and movie effects come from ``history``, which must hold valid ratings. The user effect
    also includes the user's events logged strictly before the request, so new users are scored
    without refitting. An unseen or null user or movie has effect 0.

    Requests are never joined to events. Both are unioned into one timeline per user, starting with
    that user's history, and each request uses the running totals at its position.
    """
    sums = MovieSums.of(history)
    residual_expr = "coalesce(rating - mu - coalesce(b_i, 0), 0)"
    history_totals = (
        sums.attach(history.select(*PAIR_KEYS, "rating"), "b_i", lam=lam)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_stored"), F.expr(f"sum({residual_expr}) AS residual")
        )
    )
    event_residuals = sums.attach(
        materialize(deduplicate_valid_events(events)), "b_i", lam=lam
    ).selectExpr(
        "user_id",
        "logged_at AS moment",
        "1L AS n_events",
        f"{residual_expr} AS residual",
    )
    timeline = materialize(
        requests.selectExpr("request_id", *PAIR_KEYS, "requested_at AS moment")
        .unionByName(history_totals, allowMissingColumns=True)
        .unionByName(event_residuals, allowMissingColumns=True)
        .fillna(0, list(USER_STAT_COLUMNS))
    )
    # History rows have a null timestamp and sort first. On ties, requests sort before events.
    running_totals = running_totals_by(
        timeline, "user_id", ["moment", "n_events"], *USER_STAT_COLUMNS
    )
    b_u = f"coalesce(try_divide(residual, n_stored + n_events + {float(lam)}D), 0)"
    return sums.attach(
        running_totals.filter("request_id IS NOT NULL"), "b_i", lam=lam
    ).selectExpr(
        "request_id",
        *PAIR_KEYS,
        "n_stored",
        "n_events",
        f"mu + coalesce(b_i, 0) + {b_u} AS pred",
    )
