"""Shared DuckDB CTEs and SQL fragments for the ``*_sql`` modules.

The SQL is a deliberately naive reference implementation (sorting entire strata, refitting for
every lambda, joining all pairs) and shares no optimizations with the Spark code it validates.
"""

IS_VALID_RATING = "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"
RATING_COLUMNS = "user_id, movie_id, rating, rated_at"
RATED_DAY = """CASE WHEN rated_at BETWEEN 0 AND 253402300799
    THEN DATE '1970-01-01' + (rated_at // 86400)::INT END"""
LOGGED_DAY = "make_timestamp(epoch_us(logged_at))::DATE"

USABLE_RATINGS_CTE = (
    f"usable AS (SELECT {RATING_COLUMNS} FROM ratings WHERE {IS_VALID_RATING})"
)
FEED_CTE = f"feed AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID_RATING})"
LAMBDA_GRID_CTE = "grid AS (SELECT range::DOUBLE / 2 AS lam FROM range(21))"

PARSED_RATINGS_CTES = """
split_ratings AS (
    SELECT file_name, raw_line, [trim(field, ' ') FOR field IN string_split(raw_line, '::')] AS f,
        CASE WHEN len(f) != 4 THEN 'fields'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
            WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'movie_id'
            WHEN NOT regexp_full_match(f[3], '-?[0-9]{1,18}([.][0-9]+)?') THEN 'rating'
            WHEN NOT regexp_full_match(f[4], '[0-9]{0,18}') THEN 'rated_at' END AS problem
    FROM rating_lines),
parsed_ratings AS MATERIALIZED (
    SELECT file_name, raw_line, good[1]::BIGINT AS user_id, good[2]::BIGINT AS movie_id,
        good[3]::DOUBLE AS rating, nullif(good[4], '')::BIGINT AS rated_at, problem
    FROM (SELECT *, CASE WHEN problem IS NULL THEN f END AS good FROM split_ratings))"""


def snap_to_zero_sql(expr: str, alias: str | None = None) -> str:
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END AS {alias or expr}"


def build_strata_ctes(name: str, source: str) -> str:
    """Build the CTE ``name``, which adds a rating-quartile ``stratum`` column to ``source``."""
    return f"""
{name}_cuts AS (
    SELECT DISTINCT cut
    FROM (SELECT unnest(quantile_cont(rating, [0.25, 0.5, 0.75])) AS cut FROM {source})
    WHERE cut > (SELECT min(rating) FROM {source})),
{name} AS (
    SELECT *, (SELECT count(*) FROM {name}_cuts WHERE cut < rating)::INT AS stratum
    FROM {source})"""


def _build_holdout_ctes(name: str, source: str, salt: str, divisor: int) -> str:
    return f"""{build_strata_ctes(f"{name}_strata", source)},
{name}_flags AS MATERIALIZED (
    SELECT {RATING_COLUMNS},
        row_number() OVER (
            PARTITION BY stratum
            ORDER BY md5(concat_ws(':', '{salt}', user_id, movie_id)), rating, rated_at NULLS FIRST
        ) <= (count(*) OVER (PARTITION BY stratum) + {divisor - 1}) // {divisor} AS held
    FROM {name}_strata),
{name} AS MATERIALIZED (
    SELECT *,
        user_id IN (SELECT user_id FROM {name}_flags WHERE NOT held) AS user_seen,
        movie_id IN (SELECT movie_id FROM {name}_flags WHERE NOT held) AS movie_seen
    FROM {name}_flags)"""


IS_WARM_HOLDOUT = "held AND user_seen AND movie_seen"


def build_split_ctes(
    seed: int = 1, validation_divisor: int = 10, test_divisor: int = 5
) -> str:
    """Build CTEs for both holdout splits and ``validation``, ``dev``, ``test`` and ``train``."""
    return f"""{USABLE_RATINGS_CTE},
{_build_holdout_ctes("first_draw", "usable", f"{seed}:validation", validation_divisor)},
validation AS (SELECT {RATING_COLUMNS} FROM first_draw WHERE {IS_WARM_HOLDOUT}),
dev AS (SELECT {RATING_COLUMNS} FROM first_draw WHERE NOT ({IS_WARM_HOLDOUT})),
{_build_holdout_ctes("second_draw", "dev", f"{seed}:test", test_divisor)},
test AS (SELECT {RATING_COLUMNS} FROM second_draw WHERE {IS_WARM_HOLDOUT}),
train AS (SELECT {RATING_COLUMNS} FROM second_draw WHERE NOT held)"""


SPLIT_CTES = build_split_ctes()


def fit(source: str, lam: float | None = None) -> str:
    """Build the ``<source>_movies`` and ``<source>_users`` effect CTEs.

    Effects are fitted for ``lam``, or for every lambda in ``grid`` if ``lam`` is None.
    """
    lambda_table = "grid" if lam is None else f"(SELECT {lam}::DOUBLE AS lam)"
    return f"""
{source}_movies AS MATERIALIZED (
    SELECT lam, mu, movie_id, count(*) AS n_i, fsum(rating - mu) AS s, s / (n_i + lam) AS b_i
    FROM {source}, (SELECT avg(rating) AS mu FROM {source}), {lambda_table}
    GROUP BY lam, mu, movie_id),
{source}_users AS MATERIALIZED (
    SELECT lam, user_id, count(*) AS n_u, fsum(rating - mu - b_i) / (n_u + lam) AS b_u
    FROM {source} JOIN {source}_movies USING (movie_id)
    GROUP BY lam, user_id)"""


def build_scored_ctes(eval_set: str, source: str, lam: float | None = None) -> str:
    """Build ``<eval_set>_scored`` with a model fitted on ``source``, excluding cold-start rows."""
    return f"""{fit(source, lam)},
{eval_set}_with_movie AS MATERIALIZED (SELECT * FROM {eval_set} JOIN {source}_movies USING (movie_id)),
{eval_set}_scored AS (
    SELECT *, mu + b_i + b_u AS pred
    FROM {eval_set}_with_movie JOIN {source}_users USING (user_id, lam))"""


def rmse(prediction_expr: str) -> str:
    return f"sqrt(avg(pow(rating - ({prediction_expr}), 2)))"


def build_histogram_query(values_query: str, bins: int, log_scale: bool = False) -> str:
    """Build a complete histogram query for column ``x`` of a subquery over ``usable``."""
    edge_template = "pow(10, origin + {} * w)" if log_scale else "origin + {} * w"
    return f"""
WITH {USABLE_RATINGS_CTE}, points AS MATERIALIZED ({values_query}),
layout AS (
    SELECT CASE WHEN max(x) - min(x) > 1e-9 THEN (max(x) - min(x)) / {bins - 1} ELSE 0 END AS w,
        min(x) - w / 2 AS origin
    FROM points HAVING count(*) > 0),
counts AS (
    SELECT CASE WHEN w = 0 THEN 1 ELSE ceil((x - origin) / w - 1e-8) END AS bin, count(*) AS n
    FROM points, layout GROUP BY ALL)
SELECT bin::INT AS bin, {edge_template.format("(bin - 1)")} AS lower_edge,
    {edge_template.format("bin")} AS upper_edge, coalesce(n, 0) AS n
FROM layout, range(1, {bins + 1}) AS bins(bin) LEFT JOIN counts USING (bin)
WHERE w > 0 OR bin = 1"""
