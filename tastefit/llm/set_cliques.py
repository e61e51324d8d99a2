"""Cliques of near-duplicate sets that provably all match and so need no pairwise comparison.

The centroid of a group of similar sets (a ``crowd``) contains the shingles found in over half of
them. A set joins the clique if its distance to the centroid is at most half the maximum distance
allowed to a matching set of the same size. By the triangle inequality any two members match, so
their link counts follow from a single total and the cost is linear in the clique size. Sets outside
the clique are still compared with its families, so no link is missed. Clique ids are negative,
unlike set and family ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.llm.prefix_lists import JaccardThreshold
from tastefit.operators.joins import lookup, match_many
from tastefit.sources.scratch import advance, materialize


def with_cliques(sets_df: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Add ``clique``: the set's ``crowd`` id if it is close enough to the centroid, otherwise null.

    The ``crowd_sets`` column must hold the number of sets in each ``crowd``.
    """
    centroids_df = materialize(
        sets_df.selectExpr("crowd", "crowd_sets", "explode(shingles) AS shingle")
        .groupBy("crowd", "crowd_sets", "shingle")
        .count()
        # The majority filter keeps each centroid smaller than twice the mean set size.
        .filter("2 * count > crowd_sets")
        .groupBy("crowd")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    centroid_distance = F.expr(
        "size + size(centre) - 2 * size(array_intersect(shingles, centre))"
    )
    is_member = F.isnotnull("centre") & threshold.links(
        F.col("size"), centroid_distance
    )
    return lookup(sets_df, centroids_df, "crowd").select(
        *sets_df.columns, F.when(is_member, F.col("crowd")).alias("clique")
    )


def expand_to_family_pairs(pairs_df: DataFrame, cliques_df: DataFrame) -> DataFrame:
    """Expand materialized ``(a, b)`` pairs, replacing each clique with each of its ``family`` ids."""
    members_df = cliques_df.selectExpr("clique AS a", "family")
    # The smaller id comes first, so only clique-to-clique pairs need a second iteration.
    while not (clique_pairs_df := pairs_df.filter("a < 0")).isEmpty():
        expanded_df = match_many(clique_pairs_df, members_df, ["a"])
        expanded_df = expanded_df.selectExpr(
            "least(family, b) AS a", "greatest(family, b) AS b"
        )
        pairs_df = advance(
            pairs_df, pairs_df.filter("a >= 0").union(expanded_df).distinct()
        )
    return pairs_df


def build_clique_links(cliques_df: DataFrame) -> DataFrame:
    """Return ``(set_id, root, partners)`` for each set in the given families.

    ``root`` is the clique id, and ``partners`` counts the copies of the clique's other sets.
    """
    total_copies = F.expr("sum(reduce(copies, 0L, (total, n) -> total + n)) AS total")
    totals_df = materialize(cliques_df.groupBy("clique").agg(total_copies))
    return (
        lookup(cliques_df.select("clique", "set_ids", "copies"), totals_df, "clique")
        .selectExpr("clique", "total", "inline(arrays_zip(set_ids, copies))")
        .selectExpr("set_ids AS set_id", "clique AS root", "total - copies AS partners")
    )
