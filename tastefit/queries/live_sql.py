"""DuckDB SQL that computes the final results of the queries in :mod:`tastefit.queries.live`."""

from tastefit.queries.inputs_sql import (
    FEED_CTE,
    LOGGED_DAY,
    RATED_DAY,
    USABLE_RATINGS_CTE,
    fit,
)

_PREDICTED_CTES = f"""{USABLE_RATINGS_CTE}, {FEED_CTE}, {fit("usable", 3)},
predicted AS (
    SELECT feed.*, mu + b_i + b_u AS pred
    FROM feed LEFT JOIN usable_movies USING (movie_id) LEFT JOIN usable_users USING (user_id))"""
_MERGED_CTES = f"{USABLE_RATINGS_CTE}, {FEED_CTE}, merged AS (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM feed)"

STREAM_LATEST_RATINGS = f"""
WITH {FEED_CTE}
SELECT user_id, movie_id, event_id, rating, rated_at FROM feed
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1"""

STREAM_MOVIE_EFFECTS = f"""
WITH {_MERGED_CTES}
SELECT movie_id, count(*) AS n_i, count(event_id) AS n_streamed,
    sum(rating - mu) / (n_i + 3) AS b_i, mu
FROM merged, (SELECT avg(rating) AS mu FROM merged) GROUP BY movie_id, mu"""

STREAM_DAILY_RMSE = f"""
WITH {_PREDICTED_CTES}
SELECT coalesce({RATED_DAY}, {LOGGED_DAY}) AS rating_day, count(*) AS n_events,
    count(pred) AS n_scored, sqrt(avg(pow(rating - pred, 2))) AS rmse
FROM predicted GROUP BY rating_day"""

STREAM_TRENDING_MOVIES = f"""
WITH {FEED_CTE}
SELECT first_day, movie_id, count(*) AS n,
    rank() OVER (PARTITION BY first_day ORDER BY count(*) DESC)::INT AS place
FROM (SELECT {LOGGED_DAY} - range::INT AS first_day, movie_id FROM feed, range(7))
GROUP BY first_day, movie_id QUALIFY place <= 5"""

STREAM_ACTIVE_USERS = f"""
WITH {_MERGED_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY logged_at NULLS FIRST, event_id) AS k
    FROM merged)
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating,
    max(event_id) FILTER (k = 100) AS activating_event,
    make_timestamp(max(epoch_us(logged_at)) FILTER (k = 100)) AS activated_at
FROM numbered GROUP BY user_id HAVING n >= 100 AND count(event_id) > 0"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {_PREDICTED_CTES}
SELECT request_id, event_id, user_id, movie_id, pred, rating
FROM score_requests JOIN predicted USING (user_id, movie_id)
WHERE epoch_us(logged_at) - epoch_us(requested_at) BETWEEN 0 AND 168 * 3600000000"""
