"""Tests for shuffle file cleanup after materializing a DataFrame."""

from __future__ import annotations

from pathlib import Path

from tastefit.sources.scratch import (
    SHUFFLE_CLEANUP_KEY,
    materialize_with_shuffle_cleanup,
)


def test_cleanup_removes_shuffle_files_and_restores_config(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    shuffled_df = spark.range(1000).repartition(4, "id")
    materialized_df = materialize_with_shuffle_cleanup(shuffled_df)
    assert list_shuffle_files() <= files_before
    assert (
        materialized_df.count() == 1000
        and spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    )
