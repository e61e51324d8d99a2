"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects against executor loss, and gives reads column
pruning and exact file statistics. Everything written here is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tastefit.session import (
    CONCURRENT_WRITERS_CONF,
    is_local,
    apply_default_settings,
    preferring,
)
from tastefit.sources.files import PART_COLUMN, ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("short_lived")


@cache
def _get_scratch_root(spark: SparkSession, shared: str | None) -> str:
    if not shared and not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    root = ManagedFolder(spark, shared or f"file://{tempfile.gettempdir()}", "tastefit")
    root.keep_until_exit()
    return root.path


def _create_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return ManagedFolder(spark, _get_scratch_root(spark, shared_dir), label)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path that is deleted when the application exits."""
    return _create_managed_folder(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that reuse avoids recomputation."""
    if rows in _materialized_folders:
        return rows
    return _read_materialized(_written(rows), rows)


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize` and delete shuffle files without waiting for garbage collection."""
    with preferring(rows.sparkSession, {SHUFFLE_CLEANUP_KEY: "true"}):
        return materialize(rows)


def materialize_parts(rows: DataFrame, *columns: Sequence[str]) -> list[DataFrame]:
    """Materialize ``rows`` once, as one separately releasable table per list of ``columns``.

    The integer column ``part`` holds the index of the table that each row belongs to.
    """
    apply_default_settings(rows.sparkSession, CONCURRENT_WRITERS_CONF)
    folder, tables = _written(rows, PART_COLUMN), []
    for part_id, part_cols in enumerate(columns):
        partition_dir = folder.numbered_part(part_id)
        partition_dir.make_folder()
        tables.append(_read_materialized(partition_dir, rows.select(*part_cols)))
    return tables


def _written(rows: DataFrame, *partition_cols: str) -> ManagedFolder:
    folder = _create_managed_folder(rows.sparkSession, "table")
    _scoped_folders.get([]).append(folder)
    rows.write.parquet(folder.path, partitionBy=list(partition_cols))
    return folder


def _read_materialized(folder: ManagedFolder, rows: DataFrame) -> DataFrame:
    table = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[table] = folder
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files backing results of :func:`materialize`; other DataFrames are ignored."""
    for table in tables:
        if table in _materialized_folders:
            _materialized_folders.pop(table).remove()


def advance(previous_state: DataFrame, next_state: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration and release the previous one."""
    table = materialize(next_state)
    release_materialized(previous_state)
    return table


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete tables materialized in this block, including via ``run_concurrently``, on exit."""
    token = _scoped_folders.set([])
    try:
        yield
    finally:
        for folder in _scoped_folders.get():
            folder.remove()
        _scoped_folders.reset(token)
