"""Expanding-window backtest: score each year with a model fitted on all earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastefit.functions.dates import epoch_seconds_to_date
from tastefit.models.effects import DEFAULT_LAMBDA
from tastefit.models.tuning import centred_columns, compute_residual_sums, scores
from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.operators.joins import SkewedLookupTable
from tastefit.operators.partitioning import KeyPartitionedRows, repartition_by_size
from tastefit.sources.scratch import materialize
from tastefit.sources.tables import create_local_dataframe


def yearly_backtest(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Return train, test and scored counts, plus model and baseline RMSE, per ``rating_year``.

    All years are fitted at once. Each rating is replicated only after its last shuffle, and only
    for later years in which its user is active, since no other fit needs that user's effect. There
    are at most 8,030 years, which bounds the per-user and per-movie arrays and the yearly table.
    """
    year = F.year(epoch_seconds_to_date("rated_at")).alias("year")
    dated_ratings = ratings.select(*PAIR_KEYS, "rating", year).filter(
        "year IS NOT NULL"
    )
    agg_exprs = F.count("*").alias("n"), F.sum("rating").alias("total")
    totals = materialize(dated_ratings.groupBy("movie_id", "year").agg(*agg_exprs))
    yearly_stats = _expanding_yearly_means(totals)
    movie_lookup = SkewedLookupTable.of(_cumulative_movie_totals(totals), "movie_id")
    prior_year_index = (
        "array_position(sort_array(array_append(years, rating_year)), rating_year) - 2"
    )

    def sum_user_residuals(user_ratings: DataFrame) -> DataFrame:
        yearly_splits = (
            movie_lookup.finish(user_ratings)
            .withColumn("rating_year", F.explode("active_years"))
            .filter("rating_year >= year")
            .selectExpr(
                "*",
                "rating_year = year AS held",
                f"int({prior_year_index}) AS last_before",
            )
            .selectExpr(
                "*",
                "get(counts, last_before) AS n_i",
                "get(totals, last_before) AS total",
            )
            .join(F.broadcast(yearly_stats.select("rating_year", "mu")), "rating_year")
            .withColumns(centred_columns(F.col("mu")))
        )
        return compute_residual_sums(yearly_splits, [lam], by=["rating_year"])

    ratings_by_user = KeyPartitionedRows.of(
        movie_lookup.start(dated_ratings), ["user_id"], probe=dated_ratings
    )
    user_sums = ratings_by_user.with_totals(active_years=F.collect_set("year")).apply(
        sum_user_residuals
    )
    metrics = materialize(user_sums.groupBy("rating_year").agg(*scores()))
    return yearly_stats.join(F.broadcast(metrics), "rating_year", "left").selectExpr(
        "rating_year",
        "n_fit",
        "n_ratings",
        "coalesce(n_scored, 0) AS n_scored",
        "rmse",
        "mean_rmse AS mean_only_rmse",
    )


def _expanding_yearly_means(totals: DataFrame) -> DataFrame:
    """Return each year's ``n_ratings`` and the count ``n_fit`` and mean ``mu`` over prior years."""
    yearly_totals = totals.groupBy("year").agg(F.sum("n"), F.sum("total"))
    rows, n_fit, total_fit = [], 0, 0.0
    for year, n, total in sorted(yearly_totals.collect()):
        rows.append((year, n, n_fit, total_fit / n_fit if n_fit else None))
        n_fit, total_fit = n_fit + n, total_fit + total
    schema = "rating_year int, n_ratings bigint, n_fit bigint, mu double"
    return create_local_dataframe(totals.sparkSession, rows, schema)


def _cumulative_movie_totals(totals: DataFrame) -> DataFrame:
    """Return each movie's rated ``years`` with cumulative year-end ``counts`` and ``totals``."""
    cumulative_window = Window.partitionBy("movie_id").orderBy("year")
    sorted_totals = F.expr("sort_array(collect_list(struct(year, n, total))) AS steps")
    array_exprs = "steps.year AS years", "steps.n AS counts", "steps.total AS totals"
    return materialize(
        repartition_by_size(totals, ["movie_id"], totals.count())
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("n", "total")}
        )
        .groupBy("movie_id")
        .agg(sorted_totals, F.max("n").alias("popularity"))
        .selectExpr("movie_id", "popularity", *array_exprs)
    )
