"""Holdout error of the effects model over a grid of regularization strengths, without refitting.

With ``e = rating - mu - b_i`` at a given lambda, a user's squared error on their holdout rows is

    sum(e^2) - 2 * b_u * sum(e) + n_held * b_u^2

where ``b_u`` is the sum of ``e`` on their training rows, divided by ``n_fit + lam``. Three sums
per user and grid point therefore determine every metric. They come from a single aggregation over
the training and holdout rows together: no table of user effects is built or joined, and the number
of passes does not depend on the grid size.

A *split* is a table of valid ratings whose ``held`` column flags the holdout rows; the rest are
training rows. Holdout rows with an unseen user or movie are not scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastefit.functions.hashing import DEFAULT_SEED, hex_prefix_to_long, seeded_md5
from tastefit.functions.numbers import (
    round_for_ranking,
    double_literal,
    root_mean_square,
)
from tastefit.models.effects import MovieSums
from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.operators.joins import SkewedLookupTable
from tastefit.operators.partitioning import KeyPartitionedRows
from tastefit.sources.scratch import materialize

# Default regularization grid: 0 to 10 in steps of 0.5.
LAMBDA_GRID = tuple(step / 2 for step in range(21))


def compute_residual_sums(
    rows: DataFrame,
    lambdas: Sequence[float],
    by: Sequence[str] = (),
    fallback: bool = False,
) -> DataFrame:
    """Compute the sums in the module docstring's formula, per scorable user and ``lam``.

    ``rows`` has ``user_id``, ``held``, the ``centred`` rating and the movie's ``s`` and ``n_i``
    from the training rows, and is ideally partitioned by user. The ``by`` columns identify
    independent splits. With ``fallback``, an unseen user or movie is scored as if it had one
    training rating and an effect of 0.
    """
    rows = rows.fillna({"n_i": 1, "s": 0.0}) if fallback else rows
    weight_exprs = "IF(held, 0D, 1D) AS fit_weight", "IF(held, 1D, 0D) AS held_weight"
    residual_exprs, sum_exprs, stack_rows = [], [], []
    for j, lam in enumerate(_validate_lambdas(lambdas)):
        # Never null, but coalesce marks it non-nullable, so codegen skips a null check in every sum.
        residual_exprs.append(f"coalesce(centred - s / (n_i + {lam}D), 0D) AS e{j}")
        sum_exprs += [
            f"sum(e{j} * fit_weight) AS fit_sum{j}",
            f"sum(e{j} * held_weight) AS held_sum{j}",
            f"sum(e{j} * e{j} * held_weight) AS held_squares{j}",
        ]
        stack_rows.append(f"{lam}D, fit_sum{j}, held_sum{j}, held_squares{j}")
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (lam, fit_sum, held_sum, held_squares)"
    totals = {
        "n_fit": f"greatest(count_if(NOT held), {int(fallback)})",
        "n_held": "count_if(held)",
        "centred_squares": "sum(centred * centred * held_weight)",
    }
    return (
        rows.filter("n_i > 0")
        .selectExpr("*", *weight_exprs, *residual_exprs)
        .groupBy(*by, "user_id")
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in totals.items()),
            *map(F.expr, sum_exprs),
        )
        .filter("n_fit > 0 AND n_held > 0")
        .selectExpr(*by, *totals, unpivot_expr)
    )


def scores() -> list[Column]:
    """Return aggregates over :func:`compute_residual_sums`: the scored row count and each model's RMSE."""
    b_u = "(fit_sum / (n_fit + lam))"
    sse_exprs = {
        "mean_rmse": "centred_squares",
        "movie_rmse": "held_squares",
        "rmse": f"held_squares - {b_u} * (2 * held_sum - n_held * {b_u})",
    }
    n_scored = F.sum("n_held")
    rmse_cols = (
        root_mean_square(F.expr(f"sum({expr})"), n_scored).alias(name)
        for name, expr in sse_exprs.items()
    )
    return [F.zeroifnull(n_scored).alias("n_scored"), *rmse_cols]


def compute_error_curves(
    split_df: DataFrame,
    lambdas: Sequence[float] = LAMBDA_GRID,
    movie_sums: MovieSums | None = None,
    fallback: bool = False,
) -> DataFrame:
    """Compute ``n_scored`` and the RMSE of three models for each ``lam``.

    ``mean_rmse`` is for ``mu`` alone, ``movie_rmse`` for ``mu + b_i`` and ``rmse`` for
    ``mu + b_i + b_u``. Pass the training rows' ``movie_sums`` if they are already computed. With
    ``fallback``, cold-start rows are scored as well, using 0 for each unseen effect.
    """
    rows = _with_movie_sums(split_df, movie_sums).filter("mu IS NOT NULL")
    return _group_by_grid_point(
        compute_residual_sums(rows, lambdas, (), fallback), lam=lambdas
    ).agg(*scores())


def nested_error_curves(
    dev_trial: DataFrame, validation: DataFrame, lambdas: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Compute error curves for a split, and for a fit on all its rows scored on ``validation``.

    Each curve matches :func:`compute_error_curves`, with ``eval_set`` set to ``test`` or
    ``validation``. They share one table of movie sums, one join and one aggregation by user.
    """
    totals = materialize(
        dev_trial.groupBy("movie_id").agg(
            F.expr("count_if(NOT held) AS n_train"),
            F.expr("sum(IF(held, 0, rating)) AS train_total"),
            F.expr("count(*) AS n_dev"),
            F.expr("sum(rating) AS dev_total"),
        )
    )
    train_mu, dev_mu, n_movies = totals.selectExpr(
        "try_divide(sum(train_total), sum(n_train))",
        "sum(dev_total) / sum(n_dev)",
        "count(*)",
    ).first()
    rows = dev_trial.select(*PAIR_KEYS, "rating", "held")
    rows = rows.union(validation.select(*PAIR_KEYS, "rating", F.lit(None)))
    movie_lookup = SkewedLookupTable.of(
        totals.selectExpr("*", "n_dev AS popularity"), "movie_id", n_movies
    )
    stack_splits_expr = """stack(2, true, held, n_train, train_total,
        false, held IS NULL, n_dev, dev_total) AS (on_test, held, n_i, total)"""

    def compute_user_sums(batch_df: DataFrame) -> DataFrame:
        splits = (
            movie_lookup.finish(batch_df)
            .selectExpr("user_id", "rating", stack_splits_expr)
            .filter("held IS NOT NULL")
            .withColumns(
                centred_columns(
                    F.when(F.col("on_test"), double_literal(train_mu)).otherwise(dev_mu)
                )
            )
        )
        return compute_residual_sums(splits, lambdas, by=["on_test"])

    # A user's sums over the grid are far larger than their ratings, so shuffle only the ratings.
    partitioned = KeyPartitionedRows.of(
        movie_lookup.start(rows), ["user_id"], probe=rows, growth=2
    )
    per_user = partitioned.apply(compute_user_sums).selectExpr(
        "IF(on_test, 'test', 'validation') AS eval_set", "* EXCEPT (on_test)"
    )
    eval_sets = F.explode(F.lit(["test", "validation"]))
    return _group_by_grid_point(per_user, eval_set=eval_sets, lam=lambdas).agg(
        *scores()
    )


def compute_error_grid(
    split_df: DataFrame, lambdas: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Compute ``rmse`` for every ``lam_movie`` and ``lam_user`` combination and flag the ``best``.

    Users with the same training rating count share a shrinkage factor, so they are pre-aggregated
    before the second grid multiplies the rows.
    """
    by_rating_count = (
        compute_residual_sums(_with_movie_sums(split_df), lambdas)
        .groupBy(F.col("lam").alias("lam_movie"), "n_fit")
        .agg(
            F.expr("sum(n_held) AS n_held"),
            F.expr("sum(held_squares) AS constant"),
            F.expr("sum(2 * fit_sum * held_sum) AS linear"),
            F.expr("sum(n_held * fit_sum * fit_sum) AS quadratic"),
        )
    )
    divisor = F.expr("n_fit + lam_user")
    sse = F.sum(
        F.col("constant") - (F.col("linear") - F.col("quadratic") / divisor) / divisor
    )
    error_grid = _group_by_grid_point(
        by_rating_count.withColumn("lam_user", _explode_lambdas(lambdas)),
        lam_movie=lambdas,
        lam_user=lambdas,
    ).agg(root_mean_square(sse, F.sum("n_held")).alias("rmse"))
    return _mark_best(error_grid, "rmse", "lam_movie", "lam_user")


def cross_validated_errors(
    ratings: DataFrame,
    folds: int = 5,
    lambdas: Sequence[float] = LAMBDA_GRID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the mean and standard deviation of RMSE across folds per ``lam`` and flag the ``best``.

    All ratings of a user-movie pair share a fold, so duplicates cannot leak into the training set.
    """
    fold_id = hex_prefix_to_long(seeded_md5(seed, "fold", *PAIR_KEYS), 8) % folds
    rows = materialize(ratings.select(*PAIR_KEYS, "rating", fold_id.alias("own_fold")))
    agg_exprs = ["count(*) AS popularity"]
    for fold in range(folds):
        is_train = f"own_fold != {fold}"
        agg_exprs += [
            f"count_if({is_train}) AS n{fold}",
            f"sum(IF({is_train}, rating, 0)) AS total{fold}",
        ]
    totals = materialize(rows.groupBy("movie_id").agg(*map(F.expr, agg_exprs)))
    mean_exprs = (
        f"coalesce(try_divide(sum(total{f}), sum(n{f})), 0)" for f in range(folds)
    )
    n_movies, *fold_means = totals.selectExpr("count(*)", *mean_exprs).first()
    movie_lookup = SkewedLookupTable.of(totals, "movie_id", n_movies)
    mu = F.lit(fold_means)[F.col("fold")]
    stack_args = ", ".join(f"{fold}, n{fold}, total{fold}" for fold in range(folds))

    def compute_user_sums(batch_df: DataFrame) -> DataFrame:
        splits = (
            movie_lookup.finish(batch_df)
            .selectExpr(
                *rows.columns, f"stack({folds}, {stack_args}) AS (fold, n_i, total)"
            )
            .withColumns({"held": F.expr("fold = own_fold"), **centred_columns(mu)})
        )
        return compute_residual_sums(splits, lambdas, by=["fold"])

    partitioned = KeyPartitionedRows.of(
        movie_lookup.start(rows), ["user_id"], probe=rows, growth=folds / 2
    )
    per_fold = (
        partitioned.apply(compute_user_sums).groupBy("fold", "lam").agg(*scores())
    )
    curve = _group_by_grid_point(per_fold, lam=lambdas).agg(
        F.zeroifnull(F.sum("n_scored")).alias("n_scored"),
        F.avg("rmse").alias("mean_rmse"),
        F.stddev_samp("rmse").alias("sd_rmse"),
    )
    return _mark_best(curve, "mean_rmse", "lam")


def centred_columns(mu: Column) -> dict[str, Column]:
    """Build the ``centred`` and ``s`` columns from ``rating`` and the movie's ``n_i`` and ``total``."""
    return {"centred": F.col("rating") - mu, "s": F.col("total") - F.col("n_i") * mu}


def best_grid_point(error: Column, *param_cols: str) -> Column:
    """Aggregate to a struct of the lowest error and the hyperparameters that achieve it.

    Errors equal to nine decimal places tie, and ties go to the smallest hyperparameter values.
    The result is null if there is no non-null error.
    """
    point = F.struct(
        round_for_ranking(error).alias("rank"), *param_cols, error.alias("error")
    )
    return F.min(F.when(F.isnotnull(error), point))


def select_best_lambda(curve: DataFrame) -> DataFrame:
    """Return one row with a curve's lowest ``rmse`` and the corresponding ``lam``."""
    best = curve.agg(best_grid_point(F.col("rmse"), "lam").alias("best"))
    return best.selectExpr("best.lam", "best.error AS rmse")


def _validate_lambdas(lambdas: Sequence[float]) -> list[float]:
    if len(lambdas) == 0 or min(lambdas) < 0:
        raise ValueError(
            "the grid needs at least one shrinkage, and none may be negative"
        )
    return sorted(set(map(float, lambdas)))


def _explode_lambdas(lambdas: Sequence[float]) -> Column:
    return F.expr(
        f"explode(array({', '.join(f'{lam}D' for lam in _validate_lambdas(lambdas))}))"
    )


def _with_movie_sums(
    split_df: DataFrame, movie_sums: MovieSums | None = None
) -> DataFrame:
    movie_sums = movie_sums or MovieSums.of(split_df.filter("NOT held"))
    rows = movie_sums.attach(
        split_df.select(*PAIR_KEYS, "rating", "held"),
        "n_i",
        "s",
        clustered_by="user_id",
    )
    return rows.selectExpr("*", "rating - mu AS centred")


def _group_by_grid_point(
    rows: DataFrame, **axes: Sequence[float] | Column
) -> GroupedData:
    """Group by the grid axes, adding a null row per grid point so every point appears in the result."""
    grid = rows.sparkSession.range(1, numPartitions=1)
    for name, values in axes.items():
        grid = grid.withColumn(
            name, values if isinstance(values, Column) else _explode_lambdas(values)
        )
    return rows.unionByName(grid.drop("id"), allowMissingColumns=True).groupBy(*axes)


def _mark_best(grid: DataFrame, error_col: str, *param_cols: str) -> DataFrame:
    """Add a boolean ``best`` column to a table with one row per grid point."""
    is_best = " AND ".join(f"{name} <=> winner.{name}" for name in param_cols)
    return (
        grid.agg(
            F.collect_list(F.struct(*grid.columns)).alias("points"),
            best_grid_point(F.col(error_col), *param_cols).alias("winner"),
        )
        .select("winner", F.inline("points"))
        .selectExpr(*grid.columns, f"{is_best} AS best")
    )
