"""Job output stored as versioned snapshots of Parquet tables.

::

    <folder>/v3-1f0c9a2e/<table>/part-*.parquet
    <folder>/_commits/3.json

The commit file is written last, so a snapshot's tables become visible atomically, and an
interrupted write leaves the previous snapshot current. Nothing is overwritten or deleted. Each
folder supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastefit.session import (
    CONCURRENT_WRITERS_CONF,
    run_concurrently,
    apply_default_settings,
)
from tastefit.sources.files import SharedPath


@dataclass(frozen=True)
class Snapshot:
    """A set of tables committed together, with their metadata in ``facts``."""

    spark: SparkSession
    folder: str
    number: int
    name: str
    schemas: dict[str, dict]
    facts: dict[str, Any]

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def parts(self) -> list[str]:
        """The names of the earlier snapshots in ``builds_on``, followed by this snapshot's name."""
        return [*self.facts.get("builds_on", ()), self.name]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.schemas[table])

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table, [self.name])

    def read(self, table: str, parts: Iterable[str]) -> DataFrame:
        """Union ``table`` across the snapshots named in ``parts``, using this snapshot's schema."""
        reader = self.spark.read.schema(self.schema(table))
        part_dfs = (reader.parquet(f"{self.folder}/{part}/{table}") for part in parts)
        return reduce(DataFrame.union, part_dfs)

    def __contains__(self, table: str) -> bool:
        return table in self.schemas


class SnapshotWriter:
    """Writes the next snapshot in stages, so later tables can be derived from earlier ones."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        version = _find_latest_version(spark, folder) + 1
        self._written = Snapshot(
            spark, folder, version, f"v{version}-{uuid.uuid4().hex[:8]}", {}, {}
        )

    def add(
        self,
        tables: Mapping[str, DataFrame],
        partitioned_by: str | None = None,
        **facts: Any,
    ) -> Snapshot:
        """Stage more ``tables`` and ``facts``, and return the uncommitted snapshot."""
        snapshot = self._written
        if partitioned_by:
            apply_default_settings(snapshot.spark, CONCURRENT_WRITERS_CONF)

        def write_table(table: str, df: DataFrame) -> None:
            partition_cols = [name for name in df.columns if name == partitioned_by]
            df.write.parquet(f"{snapshot.path}/{table}", partitionBy=partition_cols)

        run_concurrently(
            *(partial(write_table, table, df) for table, df in tables.items())
        )
        snapshot.schemas.update(
            {table: df.schema.jsonValue() for table, df in tables.items()}
        )
        snapshot.facts.update(facts)
        return snapshot

    def commit(self) -> Snapshot:
        """Atomically publish the staged tables and metadata as the current snapshot."""
        snapshot = self._written
        manifest = {
            "name": snapshot.name,
            "schemas": snapshot.schemas,
            "facts": snapshot.facts,
        }
        _get_commit_path(snapshot.spark, snapshot.folder, snapshot.number).write_text(
            json.dumps(manifest)
        )
        return snapshot


def find_latest_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the latest committed snapshot in ``folder``, or ``None`` if there is none."""
    version = _find_latest_version(spark, folder)
    return get_snapshot(spark, folder, version) if version else None


def get_snapshot(spark: SparkSession, folder: str, version: int) -> Snapshot:
    """Return the committed snapshot in ``folder`` with the given version."""
    return Snapshot(
        spark,
        folder,
        version,
        **json.loads(_get_commit_path(spark, folder, version).read_text()),
    )


def get_latest_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Return the latest committed snapshot in ``folder``, or raise ``FileNotFoundError``."""
    snapshot = find_latest_snapshot(spark, folder)
    if snapshot is None:
        raise FileNotFoundError(f"no complete snapshot in {folder}")
    return snapshot


def publish_snapshot(
    folder: str,
    tables: Mapping[str, DataFrame],
    partitioned_by: str | None = None,
    **facts: Any,
) -> Snapshot:
    """Write ``tables`` and the JSON-serializable ``facts`` as the next snapshot of ``folder``.

    Tables that contain the ``partitioned_by`` column are partitioned by it.
    """
    writer = SnapshotWriter(next(iter(tables.values())).sparkSession, folder)
    writer.add(tables, partitioned_by, **facts)
    return writer.commit()


def list_superseded_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """List snapshot paths that the latest snapshot does not reference, including failed writes.

    They are safe to delete once no reader is using them. An in-progress write is never listed.
    """
    latest = get_latest_snapshot(spark, folder)
    matches = (
        re.fullmatch(r"v(\d+)-\w+", name) for name in SharedPath(spark, folder).names()
    )
    candidates = sorted(
        (int(m[1]), m[0]) for m in matches if m and int(m[1]) <= latest.number
    )
    return [f"{folder}/{name}" for _, name in candidates if name not in latest.parts]


def _get_commit_path(spark: SparkSession, folder: str, version: int) -> SharedPath:
    return SharedPath(spark, f"{folder}/_commits/{version}.json")


def _find_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest committed version, or 0 if there is none.

    Versions are contiguous from 1, so an exponential search avoids listing a directory that may
    hold millions of commits.
    """

    def is_missing(version: int) -> bool:
        return not _get_commit_path(spark, folder, version).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)
