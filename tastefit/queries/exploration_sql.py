"""DuckDB SQL equivalents of the queries in :mod:`tastefit.queries.exploration`."""

from tastefit.queries.inputs_sql import (
    RATED_DAY,
    RATING_COLUMNS,
    SPLIT_CTES,
    USABLE_RATINGS_CTE,
    build_histogram_query,
)

_ENRICHED_CTE = f"""{USABLE_RATINGS_CTE},
enriched AS (
    SELECT {RATING_COLUMNS}, title, genres FROM usable LEFT JOIN movies USING (movie_id))"""
_MOST_RATED_CTE = """most_rated AS (
    SELECT movie_id, count(*) AS n, rank() OVER (ORDER BY count(*) DESC)::INT AS place
    FROM usable GROUP BY movie_id QUALIFY place <= 5)"""
_SAMPLED_USERS_CTE = """sampled_users AS (
    SELECT user_id, count(*) AS n FROM usable GROUP BY user_id
    ORDER BY md5('1:users:' || user_id) LIMIT 100)"""
_DEV_GENRE_COUNT_SQL = """
SELECT count(*) AS n_genres
FROM (SELECT DISTINCT genres FROM dev LEFT JOIN movies USING (movie_id))"""

EXPLORATION_REPORT = f"""
WITH {SPLIT_CTES}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, ({_DEV_GENRE_COUNT_SQL}) AS n_genres,
    count(DISTINCT (user_id, movie_id)) / nullif(n_users::DOUBLE * n_movies, 0) AS density
FROM dev"""

RATING_QUALITY_AUDIT = """
SELECT 'rows' AS check_name, count(*) AS n FROM ratings
UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE rated_at IS NULL
UNION ALL SELECT 'no_rating', count(*) FROM ratings WHERE rating IS NULL OR NOT isfinite(rating)
UNION ALL SELECT 'off_scale', count(*) FROM ratings
    WHERE isfinite(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
UNION ALL SELECT 'unlisted_movie', count(*) FROM ratings
    WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'extra_copies', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
    FROM ratings
UNION ALL SELECT 'conflicting_pairs', count(*) FROM (
    SELECT 1 FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    GROUP BY user_id, movie_id HAVING count(DISTINCT rating) > 1)"""

ENRICH_RATINGS = f"WITH {_ENRICHED_CTE} SELECT * FROM enriched"

TITLED_RATINGS = f"WITH {_ENRICHED_CTE} SELECT user_id, title, rating FROM enriched"

FILTER_USERS = (
    f"WITH {USABLE_RATINGS_CTE} SELECT * FROM usable WHERE user_id BETWEEN 34 AND 38"
)

PREVIEW_ROWS = f"""
WITH {_ENRICHED_CTE}
SELECT row_number() OVER (ORDER BY user_id, movie_id, rated_at NULLS FIRST, rating)::INT AS place, *
FROM enriched QUALIFY place <= 10"""

TABLE_PROFILE = f"""
WITH {_ENRICHED_CTE}
SELECT unnest([1, 2, 3, 4, 5, 6]) AS place,
    unnest(['user_id', 'movie_id', 'rating', 'rated_at', 'title', 'genres']) AS column_name,
    unnest(['bigint', 'bigint', 'double', 'bigint', 'string', 'string']) AS data_type,
    n_rows, 6 AS n_columns, n_rows - unnest(filled) AS n_null
FROM (
    SELECT count(*) AS n_rows, [count(user_id), count(movie_id), count(rating), count(rated_at),
        count(title), count(genres)] AS filled
    FROM enriched)"""

DISTINCT_USERS_MOVIES = f"""
WITH {SPLIT_CTES}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies FROM dev"""

DISTINCT_GENRES = f"WITH {SPLIT_CTES} {_DEV_GENRE_COUNT_SQL}"

MOVIE_TITLES = f"""
WITH {SPLIT_CTES} SELECT DISTINCT movie_id, title FROM dev LEFT JOIN movies USING (movie_id)"""

GENRE_SUMMARY = f"""
WITH {_ENRICHED_CTE}
SELECT genres, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM enriched GROUP BY genres"""

RATINGS_PER_MOVIE = f"""
WITH {_ENRICHED_CTE} SELECT movie_id, title, count(*) AS n FROM enriched GROUP BY ALL"""

RATINGS_PER_USER = f"""
WITH {USABLE_RATINGS_CTE}
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies FROM usable GROUP BY user_id"""

MOST_RATED_MOVIES = f"""
WITH {USABLE_RATINGS_CTE}, {_MOST_RATED_CTE}
SELECT movie_id, title, n, place FROM most_rated LEFT JOIN movies USING (movie_id)"""

MOST_RATED_MOVIE_RATINGS = f"""
WITH {USABLE_RATINGS_CTE}, {_MOST_RATED_CTE}
SELECT * FROM usable WHERE movie_id IN (SELECT movie_id FROM most_rated)"""

POPULARITY_CONCENTRATION = f"""
WITH {USABLE_RATINGS_CTE}
SELECT movie_id, n, row_number() OVER popularity AS place,
    sum(n) OVER popularity / sum(n) OVER () AS cumulative_share
FROM (SELECT movie_id, count(*) AS n FROM usable GROUP BY movie_id)
WINDOW popularity AS (ORDER BY n DESC, movie_id)"""

ACTIVE_USER_RATINGS = f"""
WITH {USABLE_RATINGS_CTE} SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM usable QUALIFY n >= 100"""

ACTIVE_USER_MEANS = f"""
WITH {USABLE_RATINGS_CTE}
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM usable
GROUP BY user_id HAVING n >= 100"""

MOVIE_POPULARITY_HISTOGRAM = build_histogram_query(
    "SELECT log10(count(*)) AS x FROM usable GROUP BY movie_id", 30, log_scale=True
)

USER_ACTIVITY_HISTOGRAM = build_histogram_query(
    "SELECT log10(count(*)) AS x FROM usable GROUP BY user_id", 30, log_scale=True
)

USER_MEAN_HISTOGRAM = build_histogram_query(
    "SELECT avg(rating) AS x FROM usable GROUP BY user_id HAVING count(*) >= 100", 30
)

SAMPLE_USERS = (
    f"WITH {USABLE_RATINGS_CTE}, {_SAMPLED_USERS_CTE} SELECT * FROM sampled_users"
)

SPARSITY_SAMPLE = f"""
WITH {USABLE_RATINGS_CTE}, {_SAMPLED_USERS_CTE},
pairs AS (
    SELECT DISTINCT user_id, movie_id, 1 AS one FROM usable JOIN sampled_users USING (user_id)),
sampled_movies AS (
    SELECT movie_id FROM pairs GROUP BY movie_id ORDER BY md5('1:movies:' || movie_id) LIMIT 100)
SELECT movie_id, user_id, coalesce(one, 0) AS rated
FROM sampled_movies CROSS JOIN sampled_users LEFT JOIN pairs USING (user_id, movie_id)"""

RATING_PIVOT = f"""
WITH {USABLE_RATINGS_CTE}, {_MOST_RATED_CTE},
cells AS (
    SELECT user_id, movie_id, count(*) AS n,
        first(rating ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rating
    FROM usable WHERE user_id BETWEEN 34 AND 38 AND movie_id IN (SELECT movie_id FROM most_rated)
    GROUP BY ALL)
SELECT user_id, movie_id, title, rating, coalesce(n, 0) AS n
FROM (SELECT DISTINCT user_id FROM cells) CROSS JOIN (SELECT DISTINCT movie_id FROM cells)
LEFT JOIN cells USING (user_id, movie_id) LEFT JOIN movies USING (movie_id)"""

RATING_CUBE = f"""
WITH {USABLE_RATINGS_CTE},
facts AS (
    SELECT *, year({RATED_DAY})::INT AS rating_year,
        pow(10, floor(log10(count(*) OVER (PARTITION BY user_id) + 0.5)))::BIGINT AS activity_band
    FROM usable LEFT JOIN movies USING (movie_id))
SELECT grouping(genres, rating_year, activity_band)::INT AS subtotal_code,
    genres, rating_year, activity_band, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM facts GROUP BY CUBE (genres, rating_year, activity_band) HAVING count(*) > 0"""
