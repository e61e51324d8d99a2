"""Build a vector index partitioned into vantage-point regions, with one tree per region shard.

A region that exceeds the target shard size, such as a large group of duplicates, is split across
shards by id hash. Only the vantage-point sample and region bounds are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.llm.batches import map_batches, lengths_to_offsets
from tastefit.llm.vantage_regions import (
    Regions,
    select_vantage_points,
    find_nearest_vantage_points,
)
from tastefit.llm.vantage_tree import VantageTree, l2_norms
from tastefit.operators.joins import lookup
from tastefit.sources.scratch import advance, materialize

SHARD_KEYS = ("region", "part")

# Each shard's vectors in tree order. The row at position i also stores tree node i.
INDEX_SCHEMA = (
    "region bigint, part bigint, position bigint, vec_id bigint, embedding array<double>, "
    "node struct<vantage bigint, nearest double, farthest double>"
)
REGION_ASSIGNMENT_SCHEMA = (
    "vec_id bigint, embedding array<double>, region bigint, angle double, length double"
)

SAMPLED_PER_REGION, FEWEST_PER_REGION = 256, 16


@dataclass(frozen=True)
class VectorIndex:
    """A materialized index: ``n_vectors`` rows in ``INDEX_SCHEMA`` and per-region shard counts."""

    rows: DataFrame
    layout: DataFrame
    regions: Regions
    n_vectors: int


def build_index(
    vectors: DataFrame,
    *,
    shard_rows: int = 16_384,
    leaf_size: int = 128,
    sample_bytes: int = 32 * 1024 * 1024,
) -> VectorIndex:
    """Build an index from the ``vec_id`` and ``embedding`` columns, ignoring all others.

    A row is dropped if its id is null, or its vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first. Empty
    input gives an index with no matches. Vectors of the most common dimension are assigned to
    vantage points; those of any other dimension ``n`` go into a single region ``-n``.

    Args:
        sample_bytes: Size limit for the sample collected to select vantage points, which also caps
            their number. The sample only affects shard assignment; bounds use all vectors.
    """
    if leaf_size < 4:
        raise ValueError("leaf_size must be at least 4")
    valid_df = materialize(filter_valid_vectors(vectors))
    vantages = _sample_vantage_points(valid_df, shard_rows, sample_bytes)
    assigned_df = advance(valid_df, assign_regions(valid_df, vantages))
    layout = materialize(
        assigned_df.groupBy("region").agg(
            F.ceil(F.count("*") / shard_rows).alias("parts"),
            F.max("angle").alias("radius"),
            F.max("length").alias("longest"),
        )
    )
    radii = np.zeros(len(vantages))
    max_norms = np.ones(len(vantages))
    for row in layout.filter("region >= 0").collect():
        radii[row.region], max_norms[row.region] = row.radius, row.longest
    layout = layout.select("region", "parts")
    n_vectors = assigned_df.count()
    trees = (
        lookup(assigned_df.drop("angle", "length"), layout, "region")
        .withColumn("part", region_partition_id())
        .groupBy(*SHARD_KEYS)
        .applyInArrow(lambda shard: _build_shard(shard, leaf_size), INDEX_SCHEMA)
    )
    regions = Regions(vantages, radii, max_norms)
    return VectorIndex(advance(assigned_df, trees), layout, regions, n_vectors)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return valid ``vec_id``/``embedding`` rows, deduplicated by id; see :func:`build_index`."""
    return (
        vectors.selectExpr("CAST(vec_id AS bigint)", "CAST(embedding AS array<double>)")
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('infinity'))")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def assign_regions(valid_df: DataFrame, vantages: np.ndarray) -> DataFrame:
    """Assign each vector to a region, returning rows in ``REGION_ASSIGNMENT_SCHEMA``."""
    broadcast_vantages = valid_df.sparkSession.sparkContext.broadcast(vantages)

    def assign_batch(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for group in group_by_dimension(rows):
            vectors = to_embedding_matrix(group)
            regions = np.full(len(group), -vectors.shape[1])
            angles = np.zeros(len(group))
            if vectors.shape[1] == broadcast_vantages.value.shape[1]:
                regions, angles = find_nearest_vantage_points(
                    vectors, broadcast_vantages.value
                )
            names = [*group.column_names, "region", "angle", "length"]
            yield pa.record_batch(
                [*group.columns, regions, angles, l2_norms(vectors)], names
            )

    return map_batches(valid_df, assign_batch, REGION_ASSIGNMENT_SCHEMA)


def region_partition_id() -> Column:
    """Hash ``vec_id`` to one of its region's ``parts`` partitions."""
    return F.pmod(F.xxhash64("vec_id"), "parts")


def group_by_dimension(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split the rows into one batch per embedding dimension."""
    dimensions = rows["embedding"].value_lengths().to_numpy()
    return (rows.filter(dimensions == dim) for dim in np.unique(dimensions))


def to_embedding_matrix(rows: pa.RecordBatch) -> np.ndarray:
    """Convert embeddings of equal dimension to a matrix with one row per embedding."""
    return rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)


def load_shard_tree(shard: pa.RecordBatch) -> VantageTree:
    """Deserialize the tree from a shard's rows, which must be sorted by position."""
    vantages, *shells = shard["node"].drop_null().flatten()
    ids = shard["vec_id"].to_numpy()
    shells = np.column_stack(shells)
    return VantageTree(ids, to_embedding_matrix(shard), vantages.to_numpy(), shells)


def _sample_vantage_points(
    valid_df: DataFrame, shard_rows: int, sample_bytes: int
) -> np.ndarray:
    """Select two vantage points per ``shard_rows`` vectors, so most regions fit in one shard."""
    dimensions = F.array_size("embedding")
    dim_counts = (
        valid_df.groupBy(dimensions.alias("n")).count().orderBy(F.desc("count"), "n")
    )
    if not (most_common := dim_counts.first()):
        return np.ones((1, 1))
    dim, count = most_common
    target_regions = 1 if count <= shard_rows else math.ceil(2 * count / shard_rows)
    sample_size = max(
        min(count, SAMPLED_PER_REGION * target_regions, sample_bytes // (8 * dim)), 1
    )
    # Pre-filter to about twice the sample size to keep the top-k small in every task.
    candidates = valid_df.withColumn(
        "draw", F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(count))
    )
    candidates = candidates.filter(
        (dimensions == dim) & (F.col("draw") < 2 * sample_size + SAMPLED_PER_REGION)
    )
    sample = (
        candidates.orderBy("draw", "vec_id").limit(sample_size).toArrow().to_batches()
    )
    count = max(min(target_regions, sample_size // FEWEST_PER_REGION), 1)
    return select_vantage_points(to_embedding_matrix(pa.concat_batches(sample)), count)


def _build_shard(shard: pa.Table, leaf_size: int) -> pa.Table:
    rows = pa.concat_batches(shard.to_batches())
    tree = VantageTree.build(
        rows["vec_id"].to_numpy(), to_embedding_matrix(rows), leaf_size
    )
    count, dimensions = tree.vectors.shape
    nodes = pa.record_batch(
        [tree.vantages, *tree.shells.T], ["vantage", "nearest", "farthest"]
    )
    positions = np.arange(count)
    offsets = lengths_to_offsets(np.full(count, dimensions))
    return pa.table(
        {
            **{name: shard[name] for name in SHARD_KEYS},
            "position": positions,
            "vec_id": tree.ids,
            "embedding": pa.ListArray.from_arrays(offsets, tree.vectors.ravel()),
            "node": nodes.to_struct_array().take(
                pa.array(positions, mask=positions >= len(nodes))
            ),
        }
    )
