"""A persistent lexical index, updated incrementally with deliveries (named batches) of documents.

Shards store raw counts, and all corpus-dependent values are computed at query time. A delivery is
therefore appended as new shards without reading or rewriting existing ones, and scores match those
of a full rebuild. Each delivery is published as one snapshot, so it becomes visible atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastefit.llm.lexical_search import LexicalIndex, index_documents
from tastefit.sources.scratch import release_materialized
from tastefit.sources.snapshots import (
    Snapshot,
    find_latest_snapshot,
    get_latest_snapshot,
    publish_snapshot,
)

INDEX_STAT_KEYS = ("n_shards", "n_documents", "n_terms")


def extend_index(
    path: str, docs: DataFrame, delivery_id: str, **shard_options: int
) -> LexicalIndex:
    """Append ``docs`` to the index at ``path``, creating it if needed, and return the full index.

    The call is idempotent per ``delivery_id``, so an interrupted job can safely be rerun. Rows are
    handled as in :func:`index_documents`: they are not deduplicated against earlier deliveries, and
    empty input leaves search results unchanged.
    """
    latest = find_latest_snapshot(docs.sparkSession, path)
    metadata = (
        latest.facts
        if latest
        else {"deliveries": [], **dict.fromkeys(INDEX_STAT_KEYS, 0)}
    )
    if delivery_id in metadata["deliveries"]:
        return _read_index(latest)
    new_index = index_documents(docs, **shard_options)
    # Shard ids are only unique within a delivery, so prefix them with its sequence number.
    shard_id = F.concat_ws("-", F.lit(len(metadata["deliveries"])), "shard")
    snapshot = publish_snapshot(
        path,
        {"shards": new_index.rows.withColumn("shard", shard_id)},
        builds_on=latest.parts if latest else [],
        deliveries=[*metadata["deliveries"], delivery_id],
        **{name: metadata[name] + getattr(new_index, name) for name in INDEX_STAT_KEYS},
    )
    release_materialized(new_index.rows)
    return _read_index(snapshot)


def load_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load the index of all committed deliveries at ``path``, raising if there are none."""
    return _read_index(get_latest_snapshot(spark, path))


def _read_index(snapshot: Snapshot) -> LexicalIndex:
    return LexicalIndex(
        snapshot.read("shards", snapshot.parts),
        *(snapshot.facts[name] for name in INDEX_STAT_KEYS),
    )
