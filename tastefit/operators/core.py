"""The k-core of the rating graph, in which every user and movie meets a minimum degree."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.operators.components import label_bounded_clusters
from tastefit.operators.entities import (
    ID_COLUMN_BY_KIND,
    filter_by_entities,
    select_entity_ids,
    aggregate_by_entity,
)
from tastefit.operators.joins import lookup
from tastefit.session import get_rows_per_task, register_module_by_value
from tastefit.sources.scratch import advance, release_materialized, materialize

register_module_by_value(__name__)

log = logging.getLogger(__name__)

CORE_DEGREE = 5
REWRITE_BELOW = 0.9

# Rating data usually converges within a few passes. Needing more indicates a long chain.
PLAIN_PASSES = 8
RECLUSTER_AFTER = 16


def compute_k_core(ratings: DataFrame, degree: int = CORE_DEGREE) -> DataFrame:
    """Find the largest set of distinct pairs in which every node has ``degree`` or more neighbours.

    Users and movies below the threshold are pruned iteratively until none remain. Each pass only
    subtracts the edges of newly pruned nodes from their neighbours' degrees, and the pairs are
    rewritten whenever 10% of them have been removed. Returns ``(user_id, movie_id, n)``, where
    ``n`` is the number of usable ``ratings`` for the pair.
    """
    pairs = materialize(ratings.groupBy(*PAIR_KEYS).agg(F.count("*").alias("n")))
    nodes = materialize(aggregate_by_entity(pairs, F.count("*").alias("partners")))
    n_pairs, clusters = pairs.count(), None
    for iteration in count(1):
        is_low_degree = F.col("partners") < degree
        n_remaining = F.sum(
            F.when(is_low_degree, 0).otherwise(F.col("partners"))
        ).alias("lasting")
        kind_stats = (
            nodes.groupBy("kind")
            .agg(F.count_if(is_low_degree).alias("short"), n_remaining)
            .collect()
        )
        if not any(stats.short for stats in kind_stats):
            return filter_by_entities(pairs, nodes)
        log.info("dense core: pass %d over %d pairs", iteration, n_pairs)
        nodes = advance(
            nodes, _prune_low_degree_nodes(pairs, nodes, is_low_degree, kind_stats)
        )
        if min(stats.lasting for stats in kind_stats) <= REWRITE_BELOW * n_pairs:
            pairs = advance(pairs, filter_by_entities(pairs, nodes))
            n_pairs = pairs.count()
        if iteration >= PLAIN_PASSES:
            edges = materialize(_find_low_degree_edges(pairs, nodes, degree))
            shards = math.ceil(edges.count() / get_rows_per_task(pairs.sparkSession))
            if shards > 1 and (clusters is None or iteration % RECLUSTER_AFTER == 0):
                clusters = _cluster_users(edges)
            nodes = advance(
                nodes, _prune_within_shards(edges, nodes, degree, shards, clusters)
            )
            release_materialized(edges)


def _prune_low_degree_nodes(
    pairs: DataFrame, nodes: DataFrame, is_low_degree: Column, kind_stats: list[Row]
) -> DataFrame:
    """Run one pruning pass: drop low-degree nodes and decrement their neighbours' degrees."""
    updates = nodes.filter(~is_low_degree)
    for kind, n_pruned, _ in kind_stats:
        if n_pruned:
            other_kind = "movie" if kind == "user" else "user"
            pruned_ids = select_entity_ids(nodes.filter(is_low_degree), kind)
            pruned_edges = lookup(
                pairs, pruned_ids, ID_COLUMN_BY_KIND[kind], "left_semi", rows=n_pruned
            )
            updates = updates.union(
                pruned_edges.select(
                    ID_COLUMN_BY_KIND[other_kind], F.lit(other_kind), F.lit(-1)
                )
            )
    # Pruned nodes have only negative updates. Filter them out so they are not pruned again.
    return (
        updates.groupBy("entity_id", "kind")
        .agg(F.sum("partners").alias("partners"), F.max("partners").alias("before"))
        .filter("before > 0")
        .drop("before")
    )


def _find_low_degree_edges(
    pairs: DataFrame, nodes: DataFrame, degree: int
) -> DataFrame:
    """Return edges between low-degree users and movies, where chains occur, with both degrees."""
    edges = pairs.select(*PAIR_KEYS)
    for kind, key in ID_COLUMN_BY_KIND.items():
        low_degree_nodes = nodes.filter(f"kind = '{kind}' AND partners < {4 * degree}")
        degrees = low_degree_nodes.selectExpr(
            f"entity_id AS {key}", f"partners AS {kind}_partners"
        )
        edges = lookup(edges, degrees, key, "inner", probe=pairs)
    return edges.withColumn("node", F.expr("xxhash64('user', user_id)"))


def _cluster_users(edges: DataFrame) -> DataFrame:
    """Label each user's ``node`` so that a chain segment that fits in one task shares a label."""
    graph = edges.selectExpr("node AS a", "xxhash64('movie', movie_id) AS b")
    return label_bounded_clusters(graph, get_rows_per_task(edges.sparkSession))


def _prune_within_shards(
    edges: DataFrame,
    nodes: DataFrame,
    degree: int,
    shards: int,
    clusters: DataFrame | None,
) -> DataFrame:
    """Set ``partners`` to zero for nodes that later passes are guaranteed to prune.

    Whole clusters of low-degree edges are assigned to shards of bounded size, and each shard is
    pruned to convergence, assuming that all other edges remain. This lets a single pass remove a
    whole cluster instead of just one edge.
    """
    shard_id = F.lit(0)
    if shards > 1:
        edges = lookup(edges, clusters, "node")
        shard_id = F.expr(f"pmod(coalesce(label, node), {shards})")
    pruned = edges.groupBy(shard_id.alias("shard")).applyInArrow(
        lambda shard: _prune_shard(shard, degree), "entity_id bigint, kind string"
    )
    grouped = nodes.union(pruned.withColumn("partners", F.lit(0))).groupBy(
        "entity_id", "kind"
    )
    return grouped.agg(F.min("partners").alias("partners"))


def _prune_shard(shard: pa.Table, degree: int) -> pa.Table:
    degrees, neighbours = {}, defaultdict(list)
    for edge in shard.to_pylist():
        user = (edge["user_id"], "user")
        movie = (edge["movie_id"], "movie")
        degrees[user], degrees[movie] = edge["user_partners"], edge["movie_partners"]
        neighbours[user].append(movie)
        neighbours[movie].append(user)
    pruned = [entity for entity, n in degrees.items() if n < degree]
    for entity in pruned:
        for neighbour in neighbours[entity]:
            degrees[neighbour] -= 1
            if degrees[neighbour] == degree - 1:
                pruned.append(neighbour)
    schema = pa.schema([("entity_id", pa.int64()), ("kind", pa.string())])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, entity)) for entity in pruned], schema
    )
