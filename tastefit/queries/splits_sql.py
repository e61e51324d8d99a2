"""DuckDB SQL equivalents of the queries in :mod:`tastefit.queries.splits`."""

from tastefit.queries.inputs_sql import (
    FEED_CTE,
    RATING_COLUMNS,
    SPLIT_CTES,
    USABLE_RATINGS_CTE,
    IS_WARM_HOLDOUT,
)

_DEV_SUBSETS = f"""
SELECT {RATING_COLUMNS},
    CASE WHEN NOT held THEN 'train' WHEN {IS_WARM_HOLDOUT} THEN 'test' ELSE 'dropped' END AS subset
FROM second_draw"""
_ALL_SUBSETS = f"{_DEV_SUBSETS} UNION ALL SELECT *, 'validation' FROM validation"

VALIDATION_SPLIT = f"""
WITH {SPLIT_CTES}
SELECT {RATING_COLUMNS}, title, genres,
    CASE WHEN {IS_WARM_HOLDOUT} THEN 'validation' ELSE 'dev' END AS subset,
    held AND NOT ({IS_WARM_HOLDOUT}) AS returned
FROM first_draw LEFT JOIN movies USING (movie_id)"""

HOLDOUT_SPLIT = f"WITH {SPLIT_CTES} {_ALL_SUBSETS}"

RESTORE_COLD_ROWS = f"WITH {SPLIT_CTES} SELECT * FROM dev"

TRAIN_TEST_SPLIT = f"WITH {SPLIT_CTES} {_DEV_SUBSETS}"

COLD_ROWS = f"""
WITH {SPLIT_CTES}
SELECT draw, {RATING_COLUMNS},
    CASE WHEN user_seen THEN 'movie' WHEN movie_seen THEN 'user' ELSE 'both' END AS unseen
FROM (SELECT 'validation' AS draw, * FROM first_draw UNION ALL SELECT 'test', * FROM second_draw)
WHERE held AND NOT ({IS_WARM_HOLDOUT})"""

SPLIT_BALANCE = f"""
WITH {SPLIT_CTES}
SELECT subset, rating, n, n / sum(n) OVER (PARTITION BY subset) AS share,
    sum(n) OVER (PARTITION BY rating) / sum(n) OVER () AS overall_share
FROM (SELECT subset, rating, count(*) AS n FROM ({_ALL_SUBSETS}) GROUP BY ALL)"""

WARM_ROWS = f"""
WITH {USABLE_RATINGS_CTE}, {FEED_CTE}
SELECT event_id, {RATING_COLUMNS} FROM feed
WHERE user_id IN (SELECT user_id FROM usable) AND movie_id IN (SELECT movie_id FROM usable)"""
