"""DuckDB SQL equivalents of the queries in :mod:`tastefit.queries.upkeep`."""

from tastefit.queries.inputs_sql import (
    FEED_CTE,
    LAMBDA_GRID_CTE,
    LOGGED_DAY,
    PARSED_RATINGS_CTES,
    RATING_COLUMNS,
    USABLE_RATINGS_CTE,
    fit,
    rmse,
)
from tastefit.queries.recommendations_sql import RECOMMEND_UNRATED_MOVIES

UPSERT_RATING_FEED = f"""
WITH {USABLE_RATINGS_CTE}, {FEED_CTE}
SELECT {RATING_COLUMNS},
    CASE WHEN NOT from_feed THEN 'kept'
        WHEN bool_and(from_feed) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM (
    SELECT *, false AS from_feed, 0 AS event_id FROM usable
    UNION ALL SELECT {RATING_COLUMNS}, true, event_id FROM feed)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, from_feed DESC, event_id DESC, rating DESC) = 1"""

REFRESH_MODEL = f"""
WITH {USABLE_RATINGS_CTE}, {FEED_CTE}, {fit("usable", 3)},
merged AS (SELECT * FROM usable UNION ALL SELECT {RATING_COLUMNS} FROM feed), {fit("merged", 3)}
SELECT 'movie' AS kind, movie_id AS entity_id, m.n_i AS n, u.b_i AS old_effect, m.b_i AS new_effect
FROM merged_movies AS m LEFT JOIN usable_movies AS u USING (movie_id)
UNION ALL SELECT 'user', user_id, m.n_u, u.b_u, m.b_u
FROM merged_users AS m LEFT JOIN usable_users AS u USING (user_id)"""

BATCH_SCORE_REQUESTS = f"""
WITH {USABLE_RATINGS_CTE}, {fit("usable", 3)}
SELECT request_id, user_id, movie_id, n_u IS NOT NULL AS known_user, n_i IS NOT NULL AS known_movie,
    mu + b_i + b_u AS pred,
    (SELECT avg(rating) FROM usable) + coalesce(b_i, 0) + coalesce(b_u, 0) AS fallback_pred
FROM score_requests
LEFT JOIN usable_movies USING (movie_id) LEFT JOIN usable_users USING (user_id)"""

POINT_IN_TIME_SCORES = f"""
WITH {USABLE_RATINGS_CTE}, {FEED_CTE}, {fit("usable", 3)},
evidence AS MATERIALIZED (
    SELECT user_id, logged_at, rating - (SELECT avg(rating) FROM usable) - coalesce(b_i, 0) AS e
    FROM (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM feed)
    LEFT JOIN usable_movies USING (movie_id))
SELECT request_id, r.user_id, movie_id, count(known.user_id) - count(logged_at) AS n_stored,
    count(logged_at) AS n_events,
    (SELECT avg(rating) FROM usable) + coalesce(b_i, 0)
        + coalesce(sum(e), 0) / (count(known.user_id) + 3) AS pred
FROM score_requests AS r LEFT JOIN usable_movies USING (movie_id)
LEFT JOIN evidence AS known
    ON known.user_id = r.user_id AND coalesce(logged_at < requested_at, true)
GROUP BY request_id, r.user_id, movie_id, b_i"""


def _build_fallback_error_ctes(
    holdout: str, source: str, lam: float | None = None
) -> str:
    """Build ``<source>_errors``: the RMSE on ``holdout`` per ``lam``, with 0 for unseen effects."""
    pred = f"(SELECT avg(rating) FROM {source}) + coalesce(b_i, 0) + coalesce(b_u, 0)"
    return f"""{fit(source, lam)},
{source}_errors AS MATERIALIZED (
    SELECT lam, {rmse(pred)} AS rmse
    FROM (SELECT * FROM {holdout}, grid)
    LEFT JOIN {source}_movies USING (movie_id, lam) LEFT JOIN {source}_users USING (user_id, lam)
    GROUP BY lam)"""


def build_promotion_query(tuning_start: str, holdout_start: str) -> str:
    """Build the query comparing the incumbent and challenger models for the given split dates."""
    return f"""
WITH {USABLE_RATINGS_CTE}, {FEED_CTE}, {LAMBDA_GRID_CTE},
dated AS (SELECT *, DATE '0001-01-01' AS day FROM usable
    UNION ALL SELECT {RATING_COLUMNS}, {LOGGED_DAY} FROM feed),
early AS (SELECT * FROM dated WHERE day < '{tuning_start}'),
merged AS (SELECT * FROM dated WHERE day < '{holdout_start}'),
tuning AS (SELECT * FROM merged WHERE day >= '{tuning_start}'),
gate AS (SELECT * FROM dated WHERE day >= '{holdout_start}'),
{_build_fallback_error_ctes("tuning", "early")},
{_build_fallback_error_ctes("gate", "merged")},
{_build_fallback_error_ctes("gate", "usable", 3)},
chosen AS (
    SELECT coalesce(first(lam ORDER BY round(rmse, 9), lam), 3) AS lam
    FROM early_errors WHERE rmse IS NOT NULL),
models AS (
    SELECT 'incumbent' AS model, 3::DOUBLE AS lam, (SELECT count(*) FROM usable) AS n_fit,
        (SELECT rmse FROM usable_errors WHERE usable_errors.lam = 3) AS rmse
    UNION ALL SELECT 'challenger', lam, (SELECT count(*) FROM merged), rmse
    FROM chosen LEFT JOIN merged_errors USING (lam))
SELECT model, lam, n_fit, (SELECT count(*) FROM gate) AS n_gate, rmse,
    CASE WHEN count(rmse) OVER () < 2 THEN model = 'incumbent'
        ELSE row_number() OVER (ORDER BY round(rmse, 9), model DESC) = 1 END AS serving
FROM models"""


RETRAIN_AND_PROMOTE = build_promotion_query("2025-02-12", "2025-02-19")

RATING_VERSION_HISTORY = f"""
WITH {USABLE_RATINGS_CTE}, {FEED_CTE},
versions AS (
    SELECT *, CASE WHEN rated_at BETWEEN 0 AND 253402300799 THEN rated_at END AS known_at
    FROM (SELECT DISTINCT * FROM usable UNION ALL BY NAME SELECT * FROM feed))
SELECT user_id, movie_id, row_number() OVER pair AS version_no, event_id, rating, rated_at,
    lag(rating) OVER pair AS previous_rating, known_at - lag(known_at) OVER pair AS gap_seconds,
    lead(rated_at) OVER pair AS replaced_at, lead(rating) OVER pair IS NULL AS is_current
FROM versions
WINDOW pair AS (
    PARTITION BY user_id, movie_id ORDER BY rated_at NULLS FIRST, event_id NULLS FIRST, rating)"""

RECONCILE_RATING_EXPORT = f"""
WITH {USABLE_RATINGS_CTE}, {PARSED_RATINGS_CTES},
exported AS (SELECT {RATING_COLUMNS} FROM parsed_ratings WHERE problem IS NULL),
sides AS (
    SELECT *, 'stored' AS side FROM usable UNION ALL SELECT *, 'exported' FROM exported
    UNION ALL SELECT *, 'both' FROM (FROM usable INTERSECT ALL FROM exported))
SELECT user_id, movie_id, count(*) FILTER (side = 'stored') AS n_stored,
    count(*) FILTER (side = 'exported') AS n_exported, count(*) FILTER (side = 'both') AS n_matched,
    CASE WHEN n_exported = 0 THEN 'only_stored' WHEN n_stored = 0 THEN 'only_exported'
        WHEN n_stored = n_matched AND n_exported = n_matched THEN 'equal'
        ELSE 'different' END AS status
FROM sides GROUP BY user_id, movie_id"""


def _build_recommendations_query(include_feed: bool) -> str:
    """Build the top-10 recommendations query on the current ratings, with or without the feed."""
    return f"""
WITH rating_feed AS (FROM main.rating_feed WHERE {include_feed}),
current_ratings AS MATERIALIZED ({UPSERT_RATING_FEED})
FROM (WITH ratings AS (FROM current_ratings) FROM ({RECOMMEND_UNRATED_MOVIES}))"""


PUBLISH_RECOMMENDATION_RELEASE = f"""
WITH earlier AS ({_build_recommendations_query(False)}), later AS ({_build_recommendations_query(True)})
SELECT user_id, movie_id, earlier.place AS old_place, later.place AS new_place,
    CASE WHEN old_place IS NULL THEN 'added' WHEN new_place IS NULL THEN 'removed'
        ELSE 'moved' END AS outcome
FROM earlier FULL JOIN later USING (user_id, movie_id)
WHERE old_place IS DISTINCT FROM new_place"""
