"""Incremental tables whose update cost scales with the size of the update, not of the table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastefit.sources.snapshots import (
    Snapshot,
    find_latest_snapshot,
    get_latest_snapshot,
    publish_snapshot,
)

Combiner = Callable[[DataFrame], DataFrame]

FOLD_AFTER = 8
NO_BATCH = -1


def make_sum_combiner(*keys: str) -> Combiner:
    """Return a combiner that groups by ``keys`` and sums all other columns."""

    def combine(rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )

    return combine


def appended(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged; this is the combiner for append-only tables."""
    return rows


@dataclass(frozen=True)
class TableOverwrite:
    """Rows that replace a table's entire contents, allowing existing rows to be deleted."""

    rows: DataFrame


Increment = Mapping[str, DataFrame | TableOverwrite]


@dataclass(frozen=True)
class IncrementalTables:
    """Merge-on-read tables stored as a series of increments.

    Each table has a combiner: an associative, commutative aggregation such as "sum by movie" or
    "latest per pair". An increment is stored as one snapshot that references the earlier snapshots
    it builds on. Every eight increments of a generation are compacted into one of the next, so a
    read opens a logarithmic number of parts. Filters on ``partitioned_by`` use partition pruning.
    """

    spark: SparkSession
    folder: str
    combiners: Mapping[str, Combiner]
    partitioned_by: str | None = None

    def exists(self) -> bool:
        return find_latest_snapshot(self.spark, self.folder) is not None

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or ``NO_BATCH`` if there is none."""
        latest = find_latest_snapshot(self.spark, self.folder)
        return latest.facts["batch"] if latest else NO_BATCH

    def read(self) -> dict[str, DataFrame]:
        """Read a consistent view of all tables as of the latest snapshot."""
        latest = get_latest_snapshot(self.spark, self.folder)
        tables = {
            table: latest.read(table, _list_active_parts(latest, table))
            for table in self.combiners
        }
        return tables if len(latest.parts) == 1 else self._combined(tables)

    def increments(self, table: str) -> DataFrame:
        """Read all active parts of a table without applying its combiner."""
        latest = get_latest_snapshot(self.spark, self.folder)
        return latest.read(table, _list_active_parts(latest, table))

    def layers(self, table: str) -> tuple[DataFrame, DataFrame | None]:
        """Return a table's base part and its unmerged deltas (``None`` if there are none)."""
        latest = get_latest_snapshot(self.spark, self.folder)
        base, *deltas = _list_active_parts(latest, table)
        return latest.read(table, [base]), (
            latest.read(table, deltas) if deltas else None
        )

    def add(self, increment: Increment, batch: int = NO_BATCH) -> None:
        """Atomically merge new rows into every table and record their micro-batch ID."""
        latest = find_latest_snapshot(self.spark, self.folder)
        parts, tables, active_parts = (
            _get_part_generations(latest) if latest else {},
            {},
            {},
        )
        for table, rows in increment.items():
            is_overwrite = isinstance(rows, TableOverwrite)
            tables[table] = rows.rows if is_overwrite else rows
            active_parts[table] = (
                _list_active_parts(latest, table) if latest and not is_overwrite else []
            )
        generation = 0
        while (
            len(to_compact := [p for p in parts if parts[p] == generation])
            >= FOLD_AFTER - 1
        ):
            for table, rows in tables.items():
                if table_parts := [
                    part for part in to_compact if part in active_parts[table]
                ]:
                    tables[table] = rows.unionByName(latest.read(table, table_parts))
            parts = {p: parts[p] for p in parts if p not in to_compact}
            generation += 1
        self._publish(
            self._combined(tables),
            builds_on=parts,
            replaced={
                table: [p for p in parts if p not in active_parts[table]]
                for table in tables
            },
            # The first increment is usually the full history; only compact() rewrites it.
            generation=generation if latest else None,
            batch=max(batch, latest.facts["batch"]) if latest else batch,
        )

    def compact(self) -> Snapshot:
        """Compact all parts into one self-contained snapshot that any Parquet reader can use."""
        return self._publish(
            self.read(), builds_on={}, generation=None, batch=self.last_batch()
        )

    def _combined(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return {
            table: combine(tables[table]) for table, combine in self.combiners.items()
        }

    def _publish(self, tables: Mapping[str, DataFrame], **facts: object) -> Snapshot:
        return publish_snapshot(self.folder, tables, self.partitioned_by, **facts)


def _get_part_generations(snapshot: Snapshot) -> dict[str, int | None]:
    """Map each part of ``snapshot`` to its compaction generation, oldest first."""
    return {**snapshot.facts["builds_on"], snapshot.name: snapshot.facts["generation"]}


def _list_active_parts(snapshot: Snapshot, table: str) -> list[str]:
    """List the parts of a table that have not been overwritten, oldest first."""
    overwritten_parts = snapshot.facts.get("replaced", {}).get(table, ())
    return [part for part in snapshot.parts if part not in overwritten_parts]
