"""Time-series analysis of ratings: user sessions, per-movie moving averages and surge detection.

All input ratings and events must be valid. Ratings without a timestamp in the UTC years 1970 to
9999 are excluded.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.functions.dates import MAX_EPOCH_SECONDS, SECONDS_PER_DAY
from tastefit.functions.numbers import round_for_ranking
from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.operators.frames import (
    PARTITION_KEYS,
    highest,
    lowest,
    aggregate_sliding_windows,
    total,
    compute_trailing_sums,
)
from tastefit.operators.intervals import overlap_join, range_join
from tastefit.operators.ranking import top_k_per_group
from tastefit.operators.timelines import as_of_join, sessions
from tastefit.session import run_concurrently
from tastefit.sources.scratch import release_materialized, materialize

SESSION_GAP_SECONDS = 1800
MONTH_DAYS = 30

# A surge day's count exceeds SURGE_RATIO times the daily mean of the preceding BASELINE_DAYS.
SURGE_RATIO = Fraction(5, 4)
BASELINE_DAYS = 28


def rating_sessions(
    ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's ratings at gaps over ``gap_seconds``, with counts and mean per session."""
    aggregates = (
        F.count("*").alias("n"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
    )
    sessions_df = sessions(
        _filter_valid_timestamps(ratings),
        ["user_id"],
        "rated_at",
        gap_seconds,
        *aggregates,
    )
    return sessions_df.withColumnsRenamed(
        {"started": "started_at", "ended": "ended_at"}
    )


def trailing_means(ratings: DataFrame, days: int = MONTH_DAYS) -> DataFrame:
    """Compute the count ``n`` and mean over the trailing ``days``, per movie and rating timestamp.

    The window includes all ratings in that second and excludes those exactly ``days`` older.
    """
    sum_cols = {"n": F.lit(1), "total": F.col("rating")}
    window_seconds = days * SECONDS_PER_DAY
    sums = compute_trailing_sums(
        _filter_valid_timestamps(ratings),
        ["movie_id"],
        "rated_at",
        window_seconds,
        **sum_cols,
    )
    return sums.selectExpr("movie_id", "rated_at", "n", "total / n AS mean_rating")


def turning_points(ratings: DataFrame, days: int = MONTH_DAYS) -> DataFrame:
    """Find the strongest change point in each movie's mean rating.

    At each rating timestamp, the preceding ``days`` are compared with the ``days`` starting there.
    ``strength`` is the change in mean times ``sqrt(n_before * n_after / (n_before + n_after))``, as
    in a two-sample test, so a few outliers carry little weight. The largest absolute strength is
    selected, and ties go to the earliest. Movies that never have ratings in both windows are omitted.
    """
    window_seconds = days * SECONDS_PER_DAY
    rating = F.col("rating")
    aggregates = {
        "n": total(F.lit(1)),
        "total": total(rating),
        "lowest": lowest(rating),
        "highest": highest(rating),
    }
    leads = {"before": -1, "after": window_seconds - 1}
    valid_ratings = _filter_valid_timestamps(ratings)
    windows = aggregate_sliding_windows(
        valid_ratings,
        ["movie_id"],
        "rated_at",
        window_seconds,
        [*leads.values()],
        with_place=True,
        **aggregates,
    )
    pivot_cols = (
        F.max(F.when(F.col("lead") == lead, F.col(name))).alias(f"{name}_{side}")
        for side, lead in leads.items()
        for name in ("n", "mean", "lowest", "highest")
    )
    weight = "sqrt(double(n_before) * n_after / (n_before + n_after))"
    changes = (
        windows.filter("n > 0")
        .withColumn("mean", F.expr("total / n"))
        .groupBy("movie_id", *PARTITION_KEYS, "rated_at")
        .agg(*pivot_cols)
        .drop(*PARTITION_KEYS)
        .withColumn("strength", F.expr(f"(mean_after - mean_before) * {weight}"))
        .filter("n_before IS NOT NULL")
    )
    order_by = [round_for_ranking(F.abs("strength")).desc(), "rated_at"]
    return top_k_per_group(changes, ["movie_id"], order_by, 1).drop("place")


def add_request_context(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Join each request to the latest earlier rating event for its user and for its movie.

    The features are point-in-time correct: the event id, its rating and its age in seconds, or
    nulls if there is no earlier event. Only ``logged_at`` is used as the event time, and ties go
    to the highest ``event_id``. Duplicate deliveries do not affect the result.
    """
    enriched = requests.selectExpr(
        "request_id", *PAIR_KEYS, "unix_micros(requested_at) AS moment"
    )
    for entity in ("user", "movie"):
        join_key = f"{entity}_id"
        entity_events = events.selectExpr(
            join_key, "unix_micros(logged_at) AS moment", "event_id", "rating"
        )
        joined = as_of_join(
            materialize(enriched),
            entity_events,
            [join_key],
            "moment",
            "seen",
            strict=True,
        )
        enriched = joined.selectExpr(
            *enriched.columns,
            f"seen.event_id AS {entity}_event_id",
            f"seen.rating AS {entity}_rating",
            f"(moment - seen.moment) / 1e6 AS {entity}_idle_seconds",
        )
    return enriched.drop("moment")


def find_debut_surge_overlaps(
    ratings: DataFrame,
    debut_days: int = MONTH_DAYS,
    ratio: Fraction = SURGE_RATIO,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Join each movie to the surges (see :func:`detect_surges`) that overlap its debut window.

    The window covers ``debut_days`` starting on the day of the movie's first rating.
    ``shared_days`` counts the overlapping days, and ``n`` the movie's ratings on those days.
    """
    counts = _daily_counts(ratings)
    debuts = (
        top_k_per_group(counts, ["movie_id"], ["day"], debut_days)
        .groupBy("movie_id")
        .agg(
            F.min("day").alias("first_day"),
            F.collect_list(F.struct("day", "n")).alias("days"),
        )
        .withColumn("last_day", F.col("first_day") + debut_days - 1)
    )
    join_inputs = run_concurrently(
        lambda: materialize(debuts),
        lambda: materialize(detect_surges(counts, ratio, baseline_days)),
    )
    release_materialized(counts)
    date_cols = "surge_start", "surge_end", "first_day"
    overlap_days = "filter(days, own -> own.day BETWEEN overlap_first AND overlap_last)"
    return overlap_join(
        *join_inputs, ("first_day", "last_day"), date_cols[:2], debut_days
    ).selectExpr(
        "movie_id",
        *(f"date_from_unix_date(int({name})) AS {name}" for name in date_cols),
        "int(overlap_last - overlap_first + 1) AS shared_days",
        f"reduce({overlap_days}, 0L, (total, own) -> total + own.n) AS n",
    )


def rank_surge_contributors(
    ratings: DataFrame,
    k: int = 5,
    ratio: Fraction = SURGE_RATIO,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Return the top ``k`` contributing movies per surge (see :func:`detect_surges`), ranked by ``place``.

    ``n`` counts a movie's ratings during the surge and ``n_before`` those in the preceding
    ``baseline_days``. ``excess`` is ``n`` minus the count expected at the baseline rate. Only
    movies with a positive excess are returned, and ties go to the smaller id.
    """
    counts = _daily_counts(ratings)
    surges = detect_surges(counts, ratio, baseline_days)
    surges = materialize(
        surges.withColumn("since", F.col("surge_start") - baseline_days)
    )
    surge_keys = ("surge_start", "surge_end")
    surge_length = "(surge_end - surge_start + 1)"
    contributions = (
        range_join(counts, surges, "day", ("since", "surge_end"))
        .groupBy(*surge_keys, "movie_id")
        .agg(
            F.expr("sum(IF(day >= surge_start, n, 0)) AS n"),
            F.expr("sum(IF(day < surge_start, n, 0)) AS n_before"),
        )
        .selectExpr(
            "*",
            f"(n * {baseline_days} - n_before * {surge_length}) / {baseline_days} AS excess",
        )
        .filter("excess > 0")
    )
    date_cols = {
        name: F.date_from_unix_date(F.col(name).cast("int")) for name in surge_keys
    }
    return top_k_per_group(
        contributions, surge_keys, [F.desc("excess"), "movie_id"], k
    ).withColumns(date_cols)


def detect_surges(
    counts: DataFrame, ratio: Fraction = SURGE_RATIO, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Find consecutive surge days, ``surge_start`` to ``surge_end``, from counts ``n`` by day number.

    Days without ratings count as zero in the baseline mean, and a day qualifies only after a full
    baseline period. The comparison uses integer arithmetic.
    """
    daily_totals = materialize(
        counts.groupBy(F.lit(0).alias("series"), "day").agg(F.sum("n").alias("n"))
    )
    trailing_sums = compute_trailing_sums(
        daily_totals, ["series"], "day", baseline_days + 1, framed=F.col("n")
    )
    surge_days = (
        daily_totals.join(trailing_sums, ["series", "day"])
        .filter(F.col("day") >= daily_totals.agg(F.min("day")).scalar() + baseline_days)
        .filter(
            f"n * {baseline_days * ratio.denominator} > (framed - n) * {ratio.numerator}"
        )
    )
    surges = sessions(materialize(surge_days), ["series"], "day", gap=1)
    return surges.selectExpr("started AS surge_start", "ended AS surge_end")


def _daily_counts(ratings: DataFrame) -> DataFrame:
    day = F.expr(f"rated_at div {SECONDS_PER_DAY} AS day")
    return materialize(
        _filter_valid_timestamps(ratings)
        .groupBy("movie_id", day)
        .agg(F.count("*").alias("n"))
    )


def _filter_valid_timestamps(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("rated_at").between(0, MAX_EPOCH_SECONDS))
