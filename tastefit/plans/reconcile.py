"""Reconcile a text export with the stored ratings, counting each duplicate separately."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastefit.operators.cleaning import (
    PAIR_KEYS,
    RATING_COLUMNS,
    is_valid_rating,
    filter_valid_ratings,
)
from tastefit.operators.multisets import difference, split_differences
from tastefit.operators.partitioning import KeyPartitionedRows
from tastefit.sources.increments import make_sum_combiner
from tastefit.sources.scratch import release_materialized, materialize
from tastefit.sources.snapshots import Snapshot, publish_snapshot
from tastefit.sources.text import select_valid_ratings, parse_rating_lines

STATUS_EXPR = """CASE WHEN n_exported = 0 THEN 'only_stored' WHEN n_stored = 0 THEN 'only_exported'
    WHEN lacking + extra = 0 THEN 'equal' ELSE 'different' END"""


def reconcile_export(ratings: DataFrame, lines: DataFrame, folder: str) -> Snapshot:
    """Match valid ``ratings`` one-to-one against the valid ``raw_line`` values of an export.

    Rows match if all four values are numerically equal, with a null-safe timestamp comparison.
    The snapshot contains:

    - ``only_stored`` and ``only_exported``: removing the first from the stored side and adding the
      second gives exactly the exported side.
    - ``pairs``: the row count on each side, match count and ``status`` for each user and movie.
    - ``sides``: each side's total row count and the number of rows that could not be compared.
    """
    ratings = ratings.select(*RATING_COLUMNS)
    parsed = materialize(parse_rating_lines(lines).select(*RATING_COLUMNS, "problem"))
    differences = difference(
        filter_valid_ratings(ratings), select_valid_ratings(parsed)
    )
    only_stored, only_exported = split_differences(differences)
    validity_flags = {
        "stored": ratings.select(is_valid_rating().alias("compared")),
        "exported": parsed.selectExpr("problem IS NULL AS compared"),
    }
    count_exprs = (
        "count(*) AS n_rows",
        "count(*) - count_if(compared) AS n_not_compared",
    )
    side_counts = (
        df.selectExpr(f"'{side}' AS side", *count_exprs)
        for side, df in validity_flags.items()
    )
    tables = {
        "only_stored": only_stored,
        "only_exported": only_exported,
        "pairs": _pairs(filter_valid_ratings(ratings), differences),
        "sides": DataFrame.union(*side_counts),
    }
    snapshot = publish_snapshot(folder, tables)
    release_materialized(parsed, differences)
    return snapshot


def _pairs(stored: DataFrame, differences: DataFrame) -> DataFrame:
    """Compute row counts and reconciliation status for each user and movie.

    Export counts are derived from the stored counts and differences to avoid rescanning the export.
    """
    stored_counts = stored.selectExpr(
        *PAIR_KEYS, "1L AS n_stored", "0L AS lacking", "0L AS extra"
    )
    deltas = differences.selectExpr(
        *PAIR_KEYS, "0L", "greatest(surplus, 0)", "-least(surplus, 0)"
    )
    return (
        KeyPartitionedRows.of(stored_counts.union(deltas), ["user_id"])
        .apply(make_sum_combiner(*PAIR_KEYS))
        .selectExpr("*", "n_stored - lacking AS n_matched")
        .selectExpr("*", "n_matched + extra AS n_exported")
        .selectExpr(
            *PAIR_KEYS,
            "n_stored",
            "n_exported",
            "n_matched",
            f"{STATUS_EXPR} AS status",
        )
    )
