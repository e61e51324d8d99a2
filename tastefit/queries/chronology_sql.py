"""DuckDB reference SQL for :mod:`tastefit.queries.chronology`."""

from tastefit.queries.inputs_sql import FEED_CTE, RATED_DAY, USABLE_RATINGS_CTE

_TIMED_CTE = f"{USABLE_RATINGS_CTE}, timed AS (SELECT *, {RATED_DAY} AS day FROM usable WHERE day IS NOT NULL)"

RATING_SESSIONS = f"""
WITH {_TIMED_CTE},
marked AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
    FROM timed),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY rated_at)
        AS session_no
    FROM marked)
SELECT user_id, session_no, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n,
    count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM numbered GROUP BY ALL"""

MOVIE_TRAILING_MEANS = f"""
WITH {_TIMED_CTE}
SELECT DISTINCT ON (movie_id, rated_at)
    movie_id, rated_at, count(*) OVER span AS n, avg(rating) OVER span AS mean_rating
FROM timed
WINDOW span AS (PARTITION BY movie_id ORDER BY rated_at RANGE 2591999 PRECEDING)"""

MOVIE_TURNING_POINTS = f"""
WITH {_TIMED_CTE},
sides AS (
    SELECT movie_id, rated_at,
        count(*) OVER earlier AS n_before, avg(rating) OVER earlier AS mean_before,
        min(rating) OVER earlier AS lowest_before, max(rating) OVER earlier AS highest_before,
        count(*) OVER later AS n_after, avg(rating) OVER later AS mean_after,
        min(rating) OVER later AS lowest_after, max(rating) OVER later AS highest_after
    FROM timed
    WINDOW along AS (PARTITION BY movie_id ORDER BY rated_at),
        earlier AS (along RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING),
        later AS (along RANGE BETWEEN CURRENT ROW AND 2591999 FOLLOWING))
SELECT *, (mean_after - mean_before) * sqrt(n_before * n_after / (n_before + n_after)) AS strength
FROM sides WHERE n_before > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY movie_id ORDER BY round(abs(strength), 9) DESC, rated_at)"""


def _last_event_cte(entity: str) -> str:
    return f"""
of_{entity} AS (
    SELECT request_id, event_id AS {entity}_event_id, rating AS {entity}_rating,
        (epoch_us(requested_at) - epoch_us(logged_at)) / 1e6 AS {entity}_idle_seconds
    FROM score_requests AS asked ASOF LEFT JOIN (
        FROM feed QUALIFY event_id = max(event_id) OVER (PARTITION BY {entity}_id, logged_at)
    ) AS seen ON asked.{entity}_id = seen.{entity}_id AND requested_at > logged_at)"""


REQUEST_CONTEXT = f"""
WITH {FEED_CTE}, {_last_event_cte("user")}, {_last_event_cte("movie")}
FROM (SELECT request_id, user_id, movie_id FROM score_requests)
JOIN of_user USING (request_id) JOIN of_movie USING (request_id)"""

_SURGES_CTE = f"""{_TIMED_CTE},
days AS (SELECT day, count(*) AS n FROM timed GROUP BY day),
busy AS (
    SELECT day, day - row_number() OVER (ORDER BY day)::INT AS run FROM days AS today
    WHERE day >= (SELECT min(day) + 28 FROM days) AND 28 * n > 1.25 * (
        SELECT coalesce(sum(n), 0) FROM days WHERE day BETWEEN today.day - 28 AND today.day - 1)),
surges AS (
    SELECT day, min(day) OVER (PARTITION BY run) AS surge_start,
        max(day) OVER (PARTITION BY run) AS surge_end
    FROM busy)"""

DEBUT_SURGE_OVERLAPS = f"""
WITH {_SURGES_CTE},
debuts AS (
    SELECT movie_id, first_day, first_day + range::INT AS day
    FROM (SELECT movie_id, min(day) AS first_day FROM timed GROUP BY movie_id), range(30))
SELECT movie_id, surge_start, surge_end, first_day, count(DISTINCT day)::INT AS shared_days,
    count(rating) AS n
FROM debuts JOIN surges USING (day) LEFT JOIN timed USING (movie_id, day) GROUP BY ALL"""

SURGE_MOVERS = f"""
WITH {_SURGES_CTE},
gains AS (
    SELECT surge_start, surge_end, movie_id, count(*) FILTER (day >= surge_start) AS n,
        count(*) FILTER (day < surge_start) AS n_before,
        (28 * n - n_before * (surge_end - surge_start + 1)) / 28 AS excess
    FROM (SELECT DISTINCT surge_start, surge_end FROM surges)
    JOIN timed ON day BETWEEN surge_start - 28 AND surge_end
    GROUP BY surge_start, surge_end, movie_id)
SELECT *, row_number() OVER (PARTITION BY surge_start ORDER BY excess DESC, movie_id)::INT AS place
FROM gains WHERE excess > 0 QUALIFY place <= 5"""
