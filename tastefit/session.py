"""Spark session setup, library configuration and concurrent job submission."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

BROADCAST_BYTES_KEY = "spark.tastefit.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.tastefit.rowsPerTask"
STORED_SPLIT_KEY = "spark.tastefit.storedSplit"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

MAX_CONCURRENT_ACTIONS = 16

# Streams accept arbitrarily late events, so keep their state on disk rather than on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Tables have few partitions, so one open writer per partition avoids a sort before the write.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

SESSION_DEFAULTS = {
    **ROCKSDB_STATE_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session with the recommended settings, overridden by ``settings``."""
    conf = {**SESSION_DEFAULTS, **(settings or {})}
    spark = SparkSession.builder.appName("tastefit").config(map=conf).getOrCreate()
    if is_local(spark):
        apply_default_settings(
            spark, {SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
        )
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply any ``settings`` that are not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply defaults like :func:`apply_default_settings`, then unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")) is not None


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task should receive from one group."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def run_concurrently(*actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Each action inherits the caller's context, so its scratch tables share the caller's scope.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    make_inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(min(len(actions), MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's task functions by value, so executors don't need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
