"""Assign the packed sequences of a whole corpus to training steps, for any number of ranks.

Packing builds steps within each pool, so a pool's last step in each tier leaves some ranks idle.
This matters once a step covers a large fraction of a pool. Regrouping needs only each sequence's
attention cost, so no tokens are read or shuffled, and the same packed corpus can be reused on
clusters of any size.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.operators.joins import lookup
from tastefit.operators.ranking import with_position
from tastefit.sources.scratch import release_materialized, materialize
from tastefit.sources.tables import create_local_dataframe

TIER_LAYOUT_SCHEMA = (
    "tier bigint, first_position bigint, first_step bigint, per_step bigint"
)
GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def assign_balanced_steps(
    pieces: DataFrame, ranks: int, rank_tokens: int = 2048
) -> DataFrame:
    """Return ``sequence_id``, ``tier``, ``step`` and ``rank`` for each sequence in ``pieces``.

    A step contains sequences of one tier that are adjacent when sorted by attention cost (ties
    broken by id), and gives each rank ``rank_tokens`` of context. At most one step per tier is
    underfilled. Steps are numbered consecutively from 0, in an order that interleaves tiers and
    costs evenly. Only the ``sequence_id``, ``tier`` and ``length`` columns are read, and empty
    input produces empty output.
    """
    if ranks < 1 or rank_tokens < 1:
        raise ValueError("ranks and rank_tokens must be positive")
    costs = materialize(
        pieces.groupBy("tier", "sequence_id").agg(
            F.expr("sum(length * length) AS cost")
        )
    )
    layout, n_sequences, n_steps = [], 0, 0
    for tier, n_in_tier in sorted(costs.groupBy("tier").count().collect()):
        if rank_tokens % tier:
            raise ValueError(f"tier {tier} does not divide rank_tokens")
        per_step = ranks * rank_tokens // tier
        layout.append((tier, n_sequences, n_steps, per_step))
        n_sequences = n_sequences + n_in_tier
        n_steps = n_steps + math.ceil(n_in_tier / per_step)
    by_cost = with_position(costs, ["tier", F.desc("cost"), "sequence_id"])
    release_materialized(costs)

    step_expr = (
        "CAST(first_step + (position - first_position) div per_step AS decimal(18))"
    )
    return (
        by_cost.join(
            F.broadcast(
                create_local_dataframe(pieces.sparkSession, layout, TIER_LAYOUT_SCHEMA)
            ),
            "tier",
        )
        .withColumn(
            "turn", F.expr(f"(position - first_position) % per_step % {2 * ranks}")
        )
        .selectExpr(
            "sequence_id",
            "tier",
            f"bigint({step_expr} * {_permutation_stride(n_steps)} % {max(n_steps, 1)}) AS step",
            # Assign in snake order, so the rank with the costliest sequence gets a cheap one next.
            f"least(turn, {2 * ranks - 1} - turn) AS rank",
        )
    )


def with_balanced_steps(
    pieces: DataFrame, ranks: int, rank_tokens: int = 2048
) -> DataFrame:
    """Return ``pieces`` with ``step`` and ``rank`` reassigned by :func:`assign_balanced_steps`."""
    materialized = materialize(pieces.drop("step", "rank"))
    steps = materialize(
        assign_balanced_steps(materialized, ranks, rank_tokens).drop("tier")
    )
    return lookup(materialized, steps, "sequence_id").select(*pieces.columns)


def _permutation_stride(n_steps: int) -> int:
    """Return a coprime multiplier that permutes the steps and maps adjacent ones far apart."""
    return next(
        n for n in count(round(n_steps * GOLDEN_SECTION)) if math.gcd(n, n_steps) == 1
    )
