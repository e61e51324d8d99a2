"""Connected components for general graphs and for the bipartite user-movie rating graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.operators.joins import lookup
from tastefit.session import get_rows_per_task, register_module_by_value
from tastefit.sources.scratch import advance, release_materialized, materialize

register_module_by_value(__name__)

SIZE_COLUMNS = ("n_users", "n_movies", "n_ratings")


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Count the users, movies and ratings in each connected component.

    Each ``component`` is identified by its smallest user id. Every user is first merged into one
    of their movies (the anchor), which leaves a movie-only graph with at most one edge per rating.
    """
    users = materialize(
        ratings.groupBy("user_id").agg(
            F.min("movie_id").alias("anchor"), F.count("*").alias("n")
        )
    )
    links = materialize(
        lookup(ratings.select(*PAIR_KEYS), users.drop("n"), "user_id", "inner")
        .selectExpr("anchor AS a", "movie_id AS b")
        .distinct()
    )
    members = (
        users.selectExpr("anchor", "user_id", "1L", "0L", "n")
        .union(links.select("b").distinct().selectExpr("b", "NULL", "0L", "1L", "0L"))
        .toDF("node", "component", *SIZE_COLUMNS)
    )
    labels = label_connected_components(links.filter("a != b"))
    return _merge_nodes(_remap_column(_merge_nodes(members), "node", labels)).drop(
        "node"
    )


def label_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to a ``label``, its component's representative.

    The graph is contracted level by level until its edge count fits in one task. The labels
    computed there are then propagated back through the levels. The result is materialized.
    """
    links = materialize(links.select("a", "b"))
    mappings = []
    while links.count() > get_rows_per_task(links.sparkSession):
        mappings.append(materialize(_find_min_hash_neighbours(links, len(mappings))))
        links = advance(links, _remap_edges(links, mappings[-1]))
    roots = links.groupBy(F.lit(True)).applyInArrow(
        _find_roots, "node bigint, target bigint"
    )
    return _compose_mappings([*mappings, advance(links, roots)])


def label_bounded_clusters(links: DataFrame, max_edges: int) -> DataFrame:
    """Like :func:`label_connected_components`, but split components into clusters of bounded size.

    Contraction stops wherever a cluster would exceed ``max_edges`` edges. Nodes that are never
    contracted, such as those that exceed the limit on their own, are omitted from the result.
    """
    links = materialize(links.select("a", "b"))
    mappings = []
    degrees = materialize(
        links.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    )
    while not mappings or not links.isEmpty():
        proposed = materialize(_find_min_hash_neighbours(links, len(mappings)))
        merged = (
            degrees.join(proposed, "node")
            .groupBy("target")
            .sum("count")
            .toDF("node", "count")
        )
        degrees = advance(degrees, merged.filter(F.col("count") <= 2 * max_edges))
        accepted = lookup(
            proposed, degrees.selectExpr("node AS target"), "target", "left_semi"
        )
        mappings.append(advance(proposed, accepted))
        links = advance(links, _remap_edges(links, mappings[-1], how="inner"))
    release_materialized(links, degrees)
    return _compose_mappings(mappings)


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges ``(a, b)`` and the smallest node reachable from each.

    Runs in memory within a single task.
    """
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(index, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _merge_nodes(members: DataFrame) -> DataFrame:
    sizes = (F.sum(name).alias(name) for name in SIZE_COLUMNS)
    return members.groupBy("node").agg(F.min("component").alias("component"), *sizes)


def _find_min_hash_neighbours(links: DataFrame, level: int) -> DataFrame:
    """Map each node to the ``target`` with the lowest hash among itself and its neighbours.

    Reseeding the hash at every level removes a constant fraction of the connected nodes, so even a
    long chain takes O(log n) levels (randomised contraction, Bogeholz et al. 2020).
    """
    min_hash_node = f"IF(xxhash64({level}, a) <= xxhash64({level}, b), a, b)"
    return (
        links.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_node} AS lower_end"
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(lower_end, xxhash64({level}, lower_end)) AS target"))
    )


def _remap_column(
    table: DataFrame, column: str, mapping: DataFrame, **options
) -> DataFrame:
    joined = lookup(table, mapping.toDF(column, "_to"), column, **options)
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_to")


def _remap_edges(links: DataFrame, mapping: DataFrame, how: str = "left") -> DataFrame:
    options = {"how": how, "rows": mapping.count(), "probe": links}
    remapped = _remap_column(
        _remap_column(links, "a", mapping, **options), "b", mapping, **options
    )
    return (
        remapped.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compose_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-level mappings in order to get the final label of each first-level node."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = advance(labels, _remap_column(mapping, "target", labels))
        release_materialized(mapping)
    return labels.toDF("node", "label")


def _find_roots(links: pa.Table) -> pa.Table:
    nodes, roots = find_local_components(links["a"].to_numpy(), links["b"].to_numpy())
    return pa.table({"node": nodes, "target": roots})
