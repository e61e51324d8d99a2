"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

Each query first searches a home shard in its own region. The k-th best score there becomes its
lower bound (``floor``). It then probes only shards in regions that can beat that bound, and lower
scores are discarded. Each shard replica serves many queries, and shards that no query probes are
never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.llm.batches import gathered, to_list_array, map_batches
from tastefit.llm.vantage_regions import Regions
from tastefit.llm.vector_index import (
    SHARD_KEYS,
    VectorIndex,
    group_by_dimension,
    assign_regions,
    to_embedding_matrix,
    region_partition_id,
    load_shard_tree,
    filter_valid_vectors,
)
from tastefit.operators.joins import lookup
from tastefit.operators.partitioning import SPLITS_PER_TASK
from tastefit.operators.ranking import top_k_per_group
from tastefit.session import get_shuffle_partitions
from tastefit.sources.scratch import advance, materialize, new_scratch_path

HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
ROUTES_SCHEMA = (
    "vec_id bigint, embedding array<double>, home_region bigint, home_part bigint, floor double, "
    "regions array<bigint>"
)

# Identifies one shard replica. Within a group, indexed vectors sort before query rows.
SEARCH_GROUP_KEYS = (*SHARD_KEYS, "copy")

QUERIES_AT_ONCE = 4096
BYTES_AT_ONCE = 32 * 1024 * 1024


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    factor: float = 1.25,
    copy_visitors: int = 131_072,
    wave_ratio: float = 8,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries follow the same schema and validation rules as the input to ``build_index``. Candidates
    are all indexed vectors with the same dimension and a different id; a query with no candidates
    returns no rows. Ties go to the smaller id, and scores are computed from the original vectors
    in double precision.

    Args:
        factor: Approximation factor, where 1 is an exact search. Larger values prune more; a missed
            neighbour scores at most ``factor`` times the last neighbour returned.
        copy_visitors: Target number of queries per shard replica.
        wave_ratio: Approximate number of shard probes per indexed vector in each search pass.
            This bounds the shuffle size of each job even when no shard can be pruned.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")
    search = partial(_search_shards, index, k, factor, copy_visitors)
    home_hits, probes = plan_shard_probes(index, queries, k, factor, copy_visitors)
    n_passes = math.ceil(probes.count() / max(wave_ratio * index.n_vectors, 1))
    if n_passes <= 1:
        probe_hits = search(probes)
    else:
        scratch_path = new_scratch_path(queries.sparkSession, "neighbours")
        pass_id = F.pmod(F.xxhash64(F.lit("wave"), "vec_id"), F.lit(n_passes))
        for i in range(n_passes):
            _top_k_per_query(search(probes.filter(pass_id == i)), k).write.parquet(
                f"{scratch_path}/{i}"
            )
        probe_hits = queries.sparkSession.read.schema(HITS_SCHEMA).parquet(
            scratch_path, recursiveFileLookup=True
        )
    top_hits = _top_k_per_query(home_hits.drop("place").union(probe_hits), k)
    return top_hits.selectExpr("query_id", "place AS rank", "vec_id", "score")


def plan_shard_probes(
    index: VectorIndex, queries: DataFrame, k: int, factor: float, copy_visitors: int
) -> tuple[DataFrame, DataFrame]:
    """Return each query's top hits in its home shard, and one row per shard it still has to probe."""
    assigned_queries = materialize(
        assign_regions(filter_valid_vectors(queries), index.regions.vantages)
    )
    home_shards = lookup(assigned_queries, index.layout, "region").withColumn(
        "part", region_partition_id()
    )
    home_probes = home_shards.filter("part IS NOT NULL").withColumn(
        "floor", F.lit(-math.inf)
    )
    home_hits = materialize(
        _top_k_per_query(
            _search_shards(index, k, factor, copy_visitors, home_probes), k
        )
    )

    lower_bounds = home_hits.filter(f"place = {k}").selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    bounded_queries = home_shards.join(
        lower_bounds.hint("merge"), "vec_id", "left"
    ).fillna(-math.inf, "floor")
    regions_broadcast = queries.sparkSession.sparkContext.broadcast(vars(index.regions))
    routes = map_batches(
        bounded_queries.selectExpr(
            "vec_id", "embedding", "region home_region", "part home_part", "floor"
        ),
        lambda batch: _routes(Regions(**regions_broadcast.value), factor, batch),
        ROUTES_SCHEMA,
    )
    region_probes = advance(assigned_queries, routes).withColumn(
        "region", F.explode("regions")
    )
    probes = (
        lookup(region_probes.drop("regions"), index.layout, "region", "inner")
        .withColumn("part", F.expr("explode(sequence(0L, parts - 1))"))
        .filter("region != home_region OR part != home_part")
    )
    return home_hits, probes.select(*SHARD_KEYS, "vec_id", "embedding", "floor")


def _routes(
    regions: Regions, factor: float, queries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Append the regions to probe, always including the home region, where identical vectors are."""
    for batch in group_by_dimension(queries):
        target_regions = list(batch["home_region"].to_numpy()[:, None])
        if target_regions[0][0] >= 0:
            candidate_regions = regions.hopeful(
                to_embedding_matrix(batch), batch["floor"].to_numpy(), factor
            )
            target_regions = list(map(np.union1d, target_regions, candidate_regions))
        yield batch.append_column("regions", to_list_array(target_regions))


def _search_shards(
    index: VectorIndex, k: int, factor: float, copy_visitors: int, visits: DataFrame
) -> DataFrame:
    """Return up to ``k`` hits per shard probe, excluding scores below the query's lower bound."""
    n_replicas = F.ceil(F.count("*") / copy_visitors).alias("copies")
    replica_counts = materialize(visits.groupBy(*SHARD_KEYS).agg(n_replicas))
    join_replica_counts = partial(
        lookup,
        table=replica_counts,
        on=SHARD_KEYS,
        how="inner",
        rows=replica_counts.count(),
    )
    shard_rows = join_replica_counts(index.rows).selectExpr(
        "* EXCEPT (copies)",
        "explode(sequence(0L, copies - 1)) AS copy",
        "0L AS is_query",
    )
    query_rows = join_replica_counts(visits).selectExpr(
        *(*SHARD_KEYS, "vec_id", "embedding", "floor"),
        *("pmod(xxhash64('copy', vec_id), copies) AS copy", "1L AS is_query"),
    )
    # Set the partition count explicitly because a search group's size understates its compute cost.
    n_groups = replica_counts.agg(F.sum("copies")).first()[0] or 1
    n_partitions = min(
        SPLITS_PER_TASK * n_groups, get_shuffle_partitions(visits.sparkSession)
    )
    return (
        shard_rows.unionByName(query_rows, allowMissingColumns=True)
        .repartition(n_partitions, *SEARCH_GROUP_KEYS)
        .sortWithinPartitions(*SEARCH_GROUP_KEYS, "is_query", "position", "vec_id")
        .mapInArrow(partial(_search_partition, k, factor), HITS_SCHEMA)
    )


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)


def _search_partition(
    k: int, factor: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load each shard's tree in turn and run its queries in batches."""
    for (*_, is_query), group_batches in _group_sorted_batches(
        batches, [*SEARCH_GROUP_KEYS, "is_query"]
    ):
        if not is_query:
            tree = load_shard_tree(pa.concat_batches(list(group_batches)))
            continue
        for batch in gathered(group_batches, BYTES_AT_ONCE, QUERIES_AT_ONCE):
            query_ids = batch["vec_id"].to_numpy()
            lower_bounds = batch["floor"].to_numpy()
            hits = tree.search(
                query_ids, to_embedding_matrix(batch), k, factor, lower_bounds
            )
            is_valid = (hits.scores > -np.inf) & (hits.scores >= lower_bounds[:, None])
            columns = [
                np.repeat(query_ids, is_valid.sum(axis=1)),
                hits.ids[is_valid],
                hits.scores[is_valid],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _group_sorted_batches(
    batches: Iterator[pa.RecordBatch], key_columns: list[str]
) -> Iterator[tuple[list[int], Iterator[pa.RecordBatch]]]:
    """Group batches sorted by integer ``key_columns`` into ``(key, batch slices)`` pairs."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch[name] for name in key_columns])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        split_by_key(), lambda rows: [rows[name][0].as_py() for name in key_columns]
    )
