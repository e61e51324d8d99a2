"""Restartable end-to-end analysis job, from two text exports to the tuned model.

Each stage writes one snapshot to its own subfolder of the output::

    ingest -> sets -> exploration
                   -> leaderboards
                   -> tuning -> comparison -> model

A completed stage is skipped if the input files and the settings that affect it are unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tastefit.functions.hashing import DEFAULT_SEED
from tastefit.models.effects import DEFAULT_LAMBDA, fit_and_store
from tastefit.models.tuning import LAMBDA_GRID
from tastefit.operators.cleaning import RATING_COLUMNS, filter_valid_ratings
from tastefit.operators.holdout import (
    TEST_SHARE,
    VALIDATION_SHARE,
    RatingSets,
    split_ratings,
)
from tastefit.plans import comparison, reports
from tastefit.plans.ingest import ingest_tables, read_loaded_ratings
from tastefit.session import run_concurrently
from tastefit.sources.files import fingerprint_path
from tastefit.sources.scratch import materialize, short_lived_tables
from tastefit.sources.snapshots import Snapshot, find_latest_snapshot, publish_snapshot
from tastefit.sources.tables import create_local_dataframe, read_table, table_path

log = logging.getLogger(__name__)

SETTINGS_SCHEMA = (
    "seed bigint, validation_share double, test_share double, lambdas array<double>"
)


@dataclass(frozen=True)
class Settings:
    """Configuration for one run: the holdout seed and fractions, and the shrinkage grid."""

    seed: int = DEFAULT_SEED
    validation_share: float = VALIDATION_SHARE
    test_share: float = TEST_SHARE
    lambdas: Sequence[float] = LAMBDA_GRID


@dataclass(frozen=True)
class _Stages:
    """Runs stages in subfolders of ``folder``, reusing snapshots whose ``inputs`` are unchanged."""

    spark: SparkSession
    folder: str
    inputs: list

    def depending_on(self, *extra_inputs: object) -> _Stages:
        return _Stages(self.spark, self.folder, [*self.inputs, *extra_inputs])

    def finished(self, name: str) -> Snapshot | None:
        snapshot = find_latest_snapshot(self.spark, f"{self.folder}/{name}")
        if snapshot and snapshot.facts.get("inputs") == self.inputs:
            log.info("stage %s is already stored in %s", name, snapshot.path)
            return snapshot
        log.info("running stage %s", name)
        return None

    def run(
        self, name: str, build: Callable[[], dict[str, DataFrame]], **write_options: str
    ) -> Snapshot:
        folder = f"{self.folder}/{name}"
        return self.finished(name) or publish_snapshot(
            folder, build(), inputs=self.inputs, **write_options
        )


def run_analysis(
    spark: SparkSession,
    rating_path: str,
    catalogue_path: str,
    folder: str,
    strict: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run or resume the analysis in ``folder`` and return the model comparison table."""
    fingerprints = run_concurrently(
        lambda: fingerprint_path(spark, rating_path),
        lambda: fingerprint_path(spark, catalogue_path),
    )
    stages = _Stages(spark, folder, [*fingerprints, strict])
    ingest = partial(ingest_tables, spark, rating_path, catalogue_path, strict)
    ingested = stages.run("ingest", ingest, partitioned_by="status")
    stages, splits = _split(
        stages, read_loaded_ratings(ingested).select(*RATING_COLUMNS), settings
    )
    movies = ingested["movies"]
    models, *_ = run_concurrently(
        lambda: _compare_and_keep_best(stages, splits, settings),
        lambda: stages.run(
            "exploration", lambda: reports.build_exploration_tables(splits.dev, movies)
        ),
        lambda: stages.run(
            "leaderboards",
            lambda: reports.build_leaderboard_tables(splits.train, movies),
        ),
    )
    return models


def run_comparison(
    spark: SparkSession, data_dir: str, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Run stages ``sets`` through ``model`` on the ratings in ``data_dir``, skipping reports."""
    stages = _Stages(
        spark, folder, [fingerprint_path(spark, table_path(data_dir, "ratings"))]
    )
    stages, splits = _split(
        stages, filter_valid_ratings(read_table(spark, data_dir, "ratings")), settings
    )
    return _compare_and_keep_best(stages, splits, settings)


def compare_runs(
    spark: SparkSession, data_dir: str, folder: str, runs: Sequence[Settings]
) -> DataFrame:
    """Union the :func:`run_comparison` results of all ``runs``, stored in ``run-1`` and so on."""

    def run(run_number: int, settings: Settings) -> DataFrame:
        models = run_comparison(spark, data_dir, f"{folder}/run-{run_number}", settings)
        return models.selectExpr(f"{run_number} AS run", "*")

    results = run_concurrently(
        *(partial(run, *run_args) for run_args in enumerate(runs, 1))
    )
    return reduce(DataFrame.union, results)


def _split(
    stages: _Stages, ratings: DataFrame, settings: Settings
) -> tuple[_Stages, RatingSets]:
    split_params = settings.validation_share, settings.test_share, settings.seed
    stages = stages.depending_on(*split_params)
    with short_lived_tables():
        snapshot = stages.run(
            "sets", lambda: split_ratings(ratings, *split_params).tables()
        )
    return stages, RatingSets.stored_in(snapshot)


def _compare_and_keep_best(
    stages: _Stages, splits: RatingSets, settings: Settings
) -> DataFrame:
    stages = stages.depending_on(sorted(set(map(float, settings.lambdas))))

    def tune() -> dict[str, DataFrame]:
        _, test_split = splits.draws()
        errors = comparison.held_out_errors(
            test_split.trial, splits.validation, settings.lambdas
        )
        errors = materialize(errors)
        return {"errors": errors, "curves": comparison.extract_tuning_curves(errors)}

    def compare() -> dict[str, DataFrame]:
        settings_df = create_local_dataframe(
            stages.spark, [astuple(settings)], SETTINGS_SCHEMA
        )
        return {
            "models": comparison.compare_models(tuning["errors"]),
            "settings": settings_df,
        }

    tuning = stages.run("tuning", tune)
    models = stages.run("comparison", compare)["models"]
    if not stages.finished("model"):
        tuned_lam = models.filter("eval_set = 'validation'").first().lam
        lam = DEFAULT_LAMBDA if tuned_lam is None else tuned_lam
        fit_and_store(
            splits.dev, f"{stages.folder}/model", lam, facts={"inputs": stages.inputs}
        )
    return models.orderBy("step")
