"""Exactly-once processing of an at-least-once feed, shared by the streaming jobs.

Each job has its own folder containing its stream ``checkpoint`` and its ``tables``. Restarting a
job on the same folder resumes it from the checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastefit.models.effects import EffectsModel
from tastefit.operators.cleaning import filter_valid_ratings
from tastefit.session import (
    ROCKSDB_STATE_CONF,
    apply_default_settings,
    register_module_by_value,
)
from tastefit.sources.files import SharedPath
from tastefit.sources.increments import NO_BATCH, Combiner, Increment, IncrementalTables
from tastefit.sources.scratch import short_lived_tables
from tastefit.sources.snapshots import find_latest_snapshot
from tastefit.sources.tables import FILES_PER_BATCH

register_module_by_value(__name__)

STREAM_ID = "_stream_id"


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Return valid events deduplicated by ``event_id``, no matter how late a duplicate arrives."""
    return deduplicate_within_batches(feed).dropDuplicates(["event_id"])


def deduplicate_within_batches(feed: DataFrame) -> DataFrame:
    """Return valid events deduplicated within each Arrow record batch.

    Stateful operators have no map-side combine, so a burst of redeliveries of one event would
    otherwise all be shuffled to one task.
    """
    return filter_valid_ratings(feed).mapInArrow(_drop_batch_duplicates, feed.schema)


def _drop_batch_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["event_id"].to_numpy(), return_index=True)[1])


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or with ``availableNow`` if none is given."""
    _bind_tables_to_checkpoint(spark, folder)
    apply_default_settings(spark, ROCKSDB_STATE_CONF)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def _bind_tables_to_checkpoint(spark: SparkSession, folder: str) -> None:
    """Tag the checkpoint and tables with one stream ID on first start, and verify it on restart.

    A new checkpoint restarts its batch IDs, so the tables would mistake its batches for replays.
    """
    markers = [
        SharedPath(spark, f"{folder}/{subdir}/{STREAM_ID}")
        for subdir in ("checkpoint", "tables")
    ]
    checkpoint_id, tables_id = (
        marker.read_text() if marker.exists() else None for marker in markers
    )
    has_started = (
        tables_id or SharedPath(spark, f"{folder}/checkpoint/offsets").exists()
    )
    if has_started and checkpoint_id != tables_id:
        raise RuntimeError(
            f"the tables in {folder} were not written with the checkpoint there"
        )
    stream_id = checkpoint_id or uuid.uuid4().hex
    for marker in markers:
        if not marker.exists():
            marker.write_text(stream_id)


class StreamingJob:
    """Base class for jobs that maintain incremental tables in a folder using ``combiners``."""

    # Recommended maximum number of input files per micro-batch.
    files_per_batch = FILES_PER_BATCH

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combiners: Mapping[str, Combiner],
        partitioned_by: str | None = None,
    ) -> None:
        self.folder = folder
        self.store = IncrementalTables(
            spark, f"{folder}/tables", combiners, partitioned_by
        )

    def fixed_model(self, save_model: Callable[[str], object]) -> EffectsModel:
        """Load the job's model snapshot, calling ``save_model`` to create it on first start."""
        spark = self.store.spark
        model_dir = f"{self.folder}/model"
        if find_latest_snapshot(spark, model_dir) is None:
            save_model(model_dir)
        return EffectsModel.load(spark, model_dir)

    def follow(
        self,
        stream: DataFrame,
        build_increment: Callable[[DataFrame], Increment],
        every: str | None,
    ) -> StreamingQuery:
        """Start a query that commits each micro-batch's increment to the tables exactly once."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            last_batch_id = self.store.last_batch()
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the tables in {self.folder} are ahead of the checkpoint"
                )
            batch.persist()
            try:
                # The batch must be fully consumed to commit the stream's state, even on a replay.
                has_rows = batch.count() > 0
                if batch_id > last_batch_id and (has_rows or last_batch_id == NO_BATCH):
                    with short_lived_tables():
                        self.store.add(build_increment(batch), batch_id)
            finally:
                batch.unpersist()

        return start(
            stream.sparkSession,
            stream.writeStream.foreachBatch(process_batch),
            self.folder,
            every,
        )
