"""Test the job that computes the paired confidence interval for two models from a data directory."""

from __future__ import annotations

from tastefit.queries.evaluation import shrinkage_gain_interval
from tests.samples import random_ratings
from tests.support import append_parquet_file, get_physical_plan


def test_second_model_reuses_materialized_predictions_of_first(spark, tmp_path):
    append_parquet_file(tmp_path, "ratings", random_ratings(300))
    assert (
        get_physical_plan(shrinkage_gain_interval(spark, str(tmp_path))).count(
            "FileScan"
        )
        == 3
    )
