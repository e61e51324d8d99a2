"""Retune the model on new ratings and promote it only if it performs better on the latest ones.

The model folder always holds the serving model. Its ``challenger`` and ``decisions`` subfolders
keep every challenger and every comparison. Each decision is recorded with its inputs before it is
applied, so a repeated or resumed run only finishes applying it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.functions.dates import timestamp_to_date
from tastefit.functions.numbers import TIE_DECIMALS, rmse
from tastefit.models.effects import (
    DEFAULT_LAMBDA,
    EffectsModel,
    MovieSums,
    fit_and_store,
)
from tastefit.models.tuning import LAMBDA_GRID, select_best_lambda, compute_error_curves
from tastefit.operators.cleaning import PAIR_KEYS, deduplicate_valid_events
from tastefit.operators.holdout import union_with_holdout_flag
from tastefit.operators.joins import lookup
from tastefit.operators.multisets import checksum
from tastefit.operators.partitioning import cluster_by
from tastefit.session import run_concurrently
from tastefit.sources.scratch import materialize
from tastefit.sources.snapshots import (
    Snapshot,
    find_latest_snapshot,
    get_latest_snapshot,
    get_snapshot,
    publish_snapshot,
)
from tastefit.sources.tables import create_local_dataframe

DECISION_SCHEMA = "model string, lam double, n_fit bigint, n_gate bigint, rmse double, serving boolean"
TRAINING_COLUMNS = (*PAIR_KEYS, "rating")


def challenge_serving_model(
    history: DataFrame,
    feed: DataFrame,
    folder: str,
    tuning_start: date,
    eval_start: date,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Compare the ``incumbent`` in ``folder`` with a ``challenger`` and return a row for each.

    An empty folder is initialized with a model fitted on ``history``, the valid past ratings. The
    challenger also trains on events logged before the UTC date ``eval_start``. Its shrinkage is
    tuned by holding out those from ``tuning_start`` onward and fitting on all earlier rows. It is
    promoted only if it has a lower error on the remaining events. Unseen users and movies always
    get an effect of 0.

    If the rows, dates and grid match the previous run, its decision is reused without refitting.
    """
    if tuning_start > eval_start:
        raise ValueError("tuning cannot start after the gate")
    spark, history = history.sparkSession, history.select(*TRAINING_COLUMNS)
    events = materialize(deduplicate_valid_events(feed))
    inputs = {
        "rows": run_concurrently(lambda: checksum(history), lambda: checksum(events)),
        "days": [tuning_start.isoformat(), eval_start.isoformat()],
        "lambdas": sorted(map(float, lambdas)),
    }
    if decision := find_latest_snapshot(spark, f"{folder}/decisions"):
        _promote_challenger(decision, folder)
    if not decision or decision.facts.get("trial") != inputs:
        rows, promotion = _evaluate_challenger(
            history, events, folder, tuning_start, eval_start, lambdas
        )
        models = create_local_dataframe(spark, rows, DECISION_SCHEMA)
        decision = publish_snapshot(
            f"{folder}/decisions", {"models": models}, trial=inputs, switch=promotion
        )
        _promote_challenger(decision, folder)
    return decision["models"]


def _promote_challenger(decision: Snapshot, folder: str) -> None:
    """Promote a winning challenger if the model it outperformed is still serving."""
    promotion = decision.facts.get("switch")
    if (
        promotion
        and get_latest_snapshot(decision.spark, folder).number == promotion["from"]
    ):
        challenger = get_snapshot(
            decision.spark, f"{folder}/challenger", promotion["to"]
        )
        EffectsModel.stored_in(challenger).save(folder, events=challenger["events"])


def _evaluate_challenger(
    history: DataFrame,
    events: DataFrame,
    folder: str,
    tuning_start: date,
    eval_start: date,
    lambdas: Sequence[float],
) -> tuple[list[tuple], dict[str, int] | None]:
    """Return the decision rows and, if the challenger wins, both models' snapshot numbers."""
    spark = history.sparkSession
    logged_date = timestamp_to_date("logged_at")
    train_events = events.filter(logged_date < eval_start)
    eval_df = events.filter(logged_date >= eval_start)
    applied_events = train_events.select("event_id", *TRAINING_COLUMNS)

    def load_or_fit_incumbent() -> EffectsModel:
        snapshot = find_latest_snapshot(spark, folder)
        return (
            EffectsModel.stored_in(snapshot)
            if snapshot
            else fit_and_store(history, folder)
        )

    def fit_challenger() -> EffectsModel:
        train_df = history.union(
            train_events.filter(logged_date < tuning_start).select(*TRAINING_COLUMNS)
        )
        lam = _tune_shrinkage(
            train_df,
            train_events.filter(logged_date >= tuning_start).select(*TRAINING_COLUMNS),
            lambdas,
        )
        ratings = history.union(train_events.select(*TRAINING_COLUMNS))
        return fit_and_store(
            ratings, f"{folder}/challenger", lam, events=applied_events
        )

    incumbent, challenger = run_concurrently(load_or_fit_incumbent, fit_challenger)
    old_metrics, new_metrics = run_concurrently(
        lambda: _evaluate_model(incumbent, eval_df),
        lambda: _evaluate_model(challenger, eval_df),
    )
    errors = [
        round(metrics[-1], TIE_DECIMALS)
        for metrics in (old_metrics, new_metrics)
        if metrics[-1] is not None
    ]
    should_promote = len(errors) == 2 and errors[1] < errors[0]
    rows = [
        ("incumbent", *old_metrics, not should_promote),
        ("challenger", *new_metrics, should_promote),
    ]
    old_version, new_version = (
        get_latest_snapshot(spark, path).number
        for path in (folder, f"{folder}/challenger")
    )
    return rows, {"from": old_version, "to": new_version} if should_promote else None


def _tune_shrinkage(
    train_df: DataFrame, holdout_df: DataFrame, lambdas: Sequence[float]
) -> float:
    """Return the lambda with the lowest holdout error.

    Movie effects use all of ``train_df``; user effects are only needed for users in the holdout.
    """
    holdout_users = materialize(holdout_df.select("user_id").distinct())
    split_df = union_with_holdout_flag(
        lookup(train_df, holdout_users, "user_id", "left_semi"), holdout_df
    )
    split_df = materialize(cluster_by(split_df, "user_id", probe=train_df))
    curves = compute_error_curves(
        split_df, lambdas, MovieSums.of(train_df), fallback=True
    )
    lam = select_best_lambda(curves).first().lam
    return DEFAULT_LAMBDA if lam is None else lam


def _evaluate_model(
    model: EffectsModel, eval_df: DataFrame
) -> tuple[float, int, int, float | None]:
    """Return the model's lambda, training and evaluation row counts, and RMSE on ``eval_df``."""
    n_fit = model.sums.totals.agg(F.zeroifnull(F.sum("n_i"))).first()[0]
    metrics = model.predict(eval_df).agg(F.count("*"), rmse("rating", "fallback_pred"))
    return model.lam, n_fit, *metrics.first()
