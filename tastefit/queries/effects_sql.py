"""DuckDB reference SQL for :mod:`tastefit.queries.effects`."""

from tastefit.queries.inputs_sql import (
    LAMBDA_GRID_CTE,
    RATING_COLUMNS,
    SPLIT_CTES,
    USABLE_RATINGS_CTE,
    snap_to_zero_sql,
    fit,
    build_histogram_query,
    build_scored_ctes,
)
from tastefit.queries.tuning_sql import VALIDATION_CURVE, best

_LEADERBOARDS_CTE = f"""{SPLIT_CTES}, {LAMBDA_GRID_CTE}, {fit("train")},
boards AS (
    SELECT lam,
        row_number() OVER (PARTITION BY lam ORDER BY round(b_i, 9) DESC, movie_id)::INT AS place,
        movie_id, title, b_i, n_i AS n
    FROM train_movies LEFT JOIN movies USING (movie_id) WHERE lam IN (0, 3) QUALIFY place <= 10)"""

GLOBAL_MEAN = f"WITH {SPLIT_CTES} SELECT avg(rating) AS mu FROM train"

MOVIE_EFFECTS = f"""
WITH {USABLE_RATINGS_CTE}, {fit("usable", 0)}
SELECT movie_id, n_i, {snap_to_zero_sql("s")}, {snap_to_zero_sql("b_i")}, {snap_to_zero_sql("mu")} FROM usable_movies"""

MOVIE_RESIDUAL_SUMS = f"""
WITH {SPLIT_CTES}, {fit("train", 0)} SELECT movie_id, {snap_to_zero_sql("s")}, n_i FROM train_movies"""

COUNTS_WITH_EFFECTS = f"""
WITH {SPLIT_CTES}, {fit("train", 0)} SELECT movie_id, n_i AS n, {snap_to_zero_sql("b_i")} FROM train_movies"""

RATING_RESIDUALS = f"""
WITH {USABLE_RATINGS_CTE}, {build_scored_ctes("usable", "usable", 3)}
SELECT {RATING_COLUMNS}, pred, rating - pred AS residual FROM usable_scored"""

REGULARIZED_MOVIE_EFFECTS = f"""
WITH {SPLIT_CTES}, {fit("train", 3)} SELECT movie_id, {snap_to_zero_sql("b_i")}, n_i FROM train_movies"""

USER_EFFECTS = f"""
WITH {USABLE_RATINGS_CTE}, {fit("usable", 0)} SELECT user_id, n_u, {snap_to_zero_sql("b_u")} FROM usable_users"""

REGULARIZED_USER_EFFECTS = f"""
WITH {USABLE_RATINGS_CTE}, {fit("usable", 3)} SELECT user_id, n_u, b_u FROM usable_users"""

SHRINKAGE_COMPARISON = f"""
WITH {USABLE_RATINGS_CTE}, {fit("usable", 3)}
SELECT movie_id, n_i AS n, {snap_to_zero_sql("s / n_i", "original")}, {snap_to_zero_sql("b_i", "regularized")},
    sqrt(n_i) AS point_size
FROM usable_movies"""

MOVIE_EFFECT_HISTOGRAM = build_histogram_query(
    "SELECT avg(rating) - (SELECT avg(rating) FROM usable) AS x FROM usable GROUP BY movie_id",
    10,
)

LEADERBOARD_REPORT = f"""
WITH {_LEADERBOARDS_CTE}
SELECT CASE lam WHEN 0 THEN 'raw' ELSE 'regularized' END AS board, * EXCLUDE (lam) FROM boards"""

TOP_MOVIES_RAW = (
    f"WITH {_LEADERBOARDS_CTE} SELECT * EXCLUDE (lam, n) FROM boards WHERE lam = 0"
)

TOP_MOVIES_WITH_COUNTS = (
    f"WITH {_LEADERBOARDS_CTE} SELECT * EXCLUDE (lam) FROM boards WHERE lam = 0"
)

TOP_MOVIES_REGULARIZED = (
    f"WITH {_LEADERBOARDS_CTE} SELECT * EXCLUDE (lam) FROM boards WHERE lam = 3"
)

WORST_MOVIES = f"""
WITH {USABLE_RATINGS_CTE}, {LAMBDA_GRID_CTE}, {fit("usable")}
SELECT CASE lam WHEN 0 THEN 'raw' ELSE 'regularized' END AS board,
    row_number() OVER (PARTITION BY lam ORDER BY round(b_i, 9), movie_id)::INT AS place,
    movie_id, title, b_i, n_i AS n
FROM usable_movies LEFT JOIN movies USING (movie_id) WHERE lam IN (0, 3) QUALIFY place <= 10"""

GENRE_LEADERBOARDS = f"""
WITH {USABLE_RATINGS_CTE}, {fit("usable", 3)},
listed AS (
    SELECT DISTINCT movie_id, title, trim(unnest(string_split(genres, '|')), ' ') AS genre
    FROM movies)
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY round(b_i, 9) DESC, movie_id)::INT AS place,
    movie_id, title, b_i, n_i AS n
FROM usable_movies JOIN listed USING (movie_id) WHERE genre != '' QUALIFY place <= 10"""

FINAL_MODEL_FIT = f"""
WITH {VALIDATION_CURVE}
SELECT kind, entity_id, n, effect, (SELECT avg(rating) FROM dev) AS mu, lam
FROM (
    SELECT 'movie' AS kind, movie_id AS entity_id, n_i AS n, b_i AS effect, lam FROM dev_movies
    UNION ALL SELECT 'user', user_id, n_u, b_u, lam FROM dev_users)
WHERE lam = (SELECT coalesce(lam, 3) FROM {best("validation_curve")})"""
