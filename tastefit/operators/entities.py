"""Aggregate users and movies into one entity table, and filter ratings by entity membership."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.operators.joins import fits_broadcast, lookup
from tastefit.sources.scratch import materialize

ID_COLUMN_BY_KIND = {"movie": "movie_id", "user": "user_id"}


def aggregate_by_entity(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per movie and per user with ``kind``, ``entity_id`` and the aggregates."""
    stacked = rows.selectExpr(
        "*", "stack(2, movie_id, false, user_id, true) AS (entity_id, is_user)"
    )
    kind = F.expr("IF(is_user, 'user', 'movie') AS kind")
    return (
        stacked.groupBy("entity_id", "is_user").agg(kind, *aggregates).drop("is_user")
    )


def select_entity_ids(entities: DataFrame, kind: str) -> DataFrame:
    """Select the ids of one ``kind`` of entity, aliased to ``movie_id`` or ``user_id``."""
    filtered = entities.filter(F.col("kind") == kind)
    return filtered.select(F.col("entity_id").alias(ID_COLUMN_BY_KIND[kind]))


def count_by_kind(entities: DataFrame) -> dict[str, int]:
    counts = (f"count_if(kind = '{kind}')" for kind in ID_COLUMN_BY_KIND)
    return dict(zip(ID_COLUMN_BY_KIND, entities.selectExpr(*counts).first()))


def add_membership_flags(
    rows: DataFrame, entities: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Add ``has_movie`` and ``has_user``: true if ``entities`` contains the row's id, else null.

    ``at_most`` is a known upper bound on the number of entities of each kind. If the bound is
    small enough to broadcast, counting the entities is skipped.
    """
    entities = materialize(entities)
    can_broadcast = partial(fits_broadcast, rows.sparkSession, columns=2)
    skip_count = at_most is not None and can_broadcast(at_most)
    sizes = (
        dict.fromkeys(ID_COLUMN_BY_KIND, at_most)
        if skip_count
        else count_by_kind(entities)
    )
    if not can_broadcast(max(sizes.values())):
        # Materialize the rows because each shuffle join samples them first.
        rows = materialize(rows)
    flagged = rows
    for kind, key in ID_COLUMN_BY_KIND.items():
        members = select_entity_ids(entities, kind).withColumn(
            f"has_{kind}", F.lit(True)
        )
        flagged = lookup(flagged, members, key, rows=sizes[kind], probe=rows)
    return flagged


def filter_by_entities(rows: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the rows whose movie and user are both in ``entities``."""
    return (
        add_membership_flags(rows, entities)
        .filter("has_movie AND has_user")
        .select(*rows.columns)
    )


def filter_warm_rows(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Keep rows whose user and movie occur in ``history``, so a model fit on it can score them."""
    return filter_by_entities(rows, aggregate_by_entity(history))
