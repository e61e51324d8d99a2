"""DuckDB reference SQL for :mod:`tastefit.queries.evaluation`."""

from tastefit.queries.inputs_sql import (
    FEED_CTE,
    LAMBDA_GRID_CTE,
    RATED_DAY,
    RATING_COLUMNS,
    SPLIT_CTES,
    USABLE_RATINGS_CTE,
    snap_to_zero_sql,
    fit,
    rmse,
    build_scored_ctes,
)
from tastefit.queries.tuning_sql import VALIDATION_CURVE, best

_TEST_SCORED_CTE = f"{SPLIT_CTES}, {build_scored_ctes('test', 'train', 3)}"


def _test_error_sql(pred_expr: str, lam: float) -> str:
    return f"""
WITH {SPLIT_CTES}, {build_scored_ctes("test", "train", lam)}
SELECT count(*) AS n_scored, {rmse(pred_expr)} AS rmse FROM test_scored"""


MEAN_MODEL_ERROR = _test_error_sql("mu", 0)
MOVIE_MODEL_ERROR = _test_error_sql("mu + b_i", 0)
MOVIE_USER_MODEL_ERROR = _test_error_sql("mu + b_i + b_u", 0)
REGULARIZED_MOVIE_MODEL_ERROR = _test_error_sql("mu + b_i", 3)
REGULARIZED_MODEL_ERROR = _test_error_sql("mu + b_i + b_u", 3)

PREDICT_TEST_RATINGS = f"""
WITH {SPLIT_CTES}, {build_scored_ctes("test", "train", 0)}
SELECT {RATING_COLUMNS}, {snap_to_zero_sql("mu", "pred_mean")}, {snap_to_zero_sql("mu + b_i", "pred_movie")},
    {snap_to_zero_sql("pred", "pred_movie_user")},
    {snap_to_zero_sql("mu + s / (n_i + 3)", "pred_regularized_movie")}
FROM test_scored"""

PREDICT_REGULARIZED_MOVIE_USER_MODEL = f"""
WITH {_TEST_SCORED_CTE} SELECT {RATING_COLUMNS}, mu, b_i, b_u, pred FROM test_scored"""

PREDICT_VALIDATION_RATINGS = f"""
WITH {VALIDATION_CURVE}
SELECT {RATING_COLUMNS}, lam, pred FROM validation_scored
WHERE lam = (SELECT lam FROM {best("validation_curve")})"""

FEED_RMSE = f"""
WITH {USABLE_RATINGS_CTE}, {FEED_CTE}, {fit("usable", 3)},
predicted AS (
    SELECT rating, mu + b_i + b_u AS pred,
        (SELECT avg(rating) FROM usable) + coalesce(b_i, 0) + coalesce(b_u, 0) AS fallback
    FROM feed LEFT JOIN usable_movies USING (movie_id) LEFT JOIN usable_users USING (user_id)),
covered AS (
    SELECT 'strict' AS policy, rating, pred FROM predicted
    UNION ALL SELECT 'warm', rating, pred FROM predicted WHERE pred IS NOT NULL
    UNION ALL SELECT 'fallback', rating, fallback FROM predicted)
SELECT policy, count(rating) AS n, n - count(pred) AS n_unscored,
    CASE WHEN n_unscored = 0 THEN {rmse("pred")} END AS rmse
FROM (VALUES ('strict'), ('warm'), ('fallback')) AS policies(policy)
LEFT JOIN covered USING (policy) GROUP BY policy"""

YEARLY_BACKTEST = f"""
WITH {USABLE_RATINGS_CTE},
dated AS MATERIALIZED (
    SELECT *, year({RATED_DAY})::INT AS rating_year FROM usable WHERE rating_year IS NOT NULL),
years AS (SELECT rating_year, count(*) AS n_ratings FROM dated GROUP BY rating_year),
fitting AS MATERIALIZED (
    SELECT years.rating_year, user_id, movie_id, rating
    FROM years JOIN dated ON dated.rating_year < years.rating_year),
means AS (SELECT rating_year, count(*) AS n_fit, avg(rating) AS mu FROM fitting GROUP BY ALL),
year_movies AS (
    SELECT rating_year, movie_id, mu, sum(rating - mu) / (count(*) + 3) AS b_i
    FROM fitting JOIN means USING (rating_year) GROUP BY ALL),
year_users AS (
    SELECT rating_year, user_id, sum(rating - mu - b_i) / (count(*) + 3) AS b_u
    FROM fitting JOIN year_movies USING (rating_year, movie_id) GROUP BY ALL),
held AS MATERIALIZED (SELECT * FROM dated JOIN year_movies USING (rating_year, movie_id)),
errors AS (
    SELECT rating_year, count(*) AS n_scored, {rmse("mu + b_i + b_u")} AS rmse,
        {rmse("mu")} AS mean_only_rmse
    FROM held JOIN year_users USING (rating_year, user_id) GROUP BY ALL)
SELECT rating_year, coalesce(n_fit, 0) AS n_fit, n_ratings, coalesce(n_scored, 0) AS n_scored,
    rmse, mean_only_rmse
FROM years LEFT JOIN means USING (rating_year) LEFT JOIN errors USING (rating_year)"""

RMSE_BY_MOVIE_SUPPORT = f"""
WITH {SPLIT_CTES}, {LAMBDA_GRID_CTE}, {build_scored_ctes("test", "train")}
SELECT pow(2, floor(log2(n_i)))::BIGINT AS band, count(DISTINCT movie_id) AS n_movies,
    count(*) FILTER (lam = 0) AS n_scored,
    sqrt(avg(pow(rating - pred, 2)) FILTER (lam = 0)) AS rmse_raw,
    sqrt(avg(pow(rating - pred, 2)) FILTER (lam = 3)) AS rmse_regularized
FROM test_scored GROUP BY band"""

LARGEST_ERRORS = f"""
WITH {_TEST_SCORED_CTE}
SELECT row_number() OVER (
        ORDER BY round(abs(rating - pred), 9) DESC, user_id, movie_id, rating)::INT AS place,
    user_id, movie_id, title, rating, pred, rating - pred AS residual, n_i, n_u
FROM test_scored LEFT JOIN movies USING (movie_id) QUALIFY place <= 100"""

PREDICTION_CALIBRATION = f"""
WITH {_TEST_SCORED_CTE}
SELECT floor(round(pred, 9) * 2) / 2 AS band, count(*) AS n, avg(pred) AS mean_pred,
    avg(rating) AS mean_rating, {rmse("pred")} AS rmse,
    {rmse("least(greatest(pred, 0.5), 5)")} AS clipped_rmse
FROM test_scored GROUP BY band"""

GENRE_TIME_EFFECT_MODELS = f"""
WITH {SPLIT_CTES}, {fit("train", 3)},
described AS MATERIALIZED (
    SELECT held, rating, mu, b_i, b_u, [genres] AS genres,
        [date_trunc('month', {RATED_DAY})] AS month
    FROM (SELECT *, false AS held FROM train UNION ALL SELECT *, true FROM test)
    JOIN train_movies USING (movie_id) JOIN train_users USING (user_id)
    LEFT JOIN movies USING (movie_id)),
by_genres AS (
    SELECT genres, sum(rating - mu - b_i - b_u) / (count(*) + 3) AS b_g
    FROM described WHERE NOT held GROUP BY genres),
by_month AS (
    SELECT month, sum(rating - mu - b_i - b_u - b_g) / (count(*) + 3) AS b_t
    FROM described JOIN by_genres USING (genres) WHERE NOT held GROUP BY month)
SELECT unnest([1, 2, 3, 4]) AS step, unnest(['movie', 'user', 'genres', 'month']) AS last_effect,
    unnest([{rmse("mu + b_i")}, {rmse("mu + b_i + b_u")},
        {rmse("mu + b_i + b_u + coalesce(b_g, 0)")},
        {rmse("mu + b_i + b_u + coalesce(b_g, 0) + coalesce(b_t, 0)")}]) AS rmse
FROM described LEFT JOIN by_genres USING (genres) LEFT JOIN by_month USING (month) WHERE held"""
