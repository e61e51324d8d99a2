"""DuckDB SQL equivalents of the queries in :mod:`tastefit.queries.tuning`."""

from tastefit.queries.inputs_sql import (
    LAMBDA_GRID_CTE,
    SPLIT_CTES,
    USABLE_RATINGS_CTE,
    rmse,
    build_scored_ctes,
    build_split_ctes,
)


def _curve(held: str, source: str) -> str:
    return f"""{build_scored_ctes(held, source)},
{held}_curve AS MATERIALIZED (
    SELECT lam, count(rating) AS n_scored, {rmse("mu")} AS mean_rmse,
        {rmse("mu + b_i")} AS movie_rmse, {rmse("pred")} AS rmse
    FROM grid LEFT JOIN {held}_scored USING (lam) GROUP BY lam)"""


def best(curve: str, metric_col: str = "rmse") -> str:
    """Build a subquery that selects the row of ``curve`` with the lowest ``metric_col``."""
    return f"""(
    SELECT CASE WHEN c.{metric_col} IS NOT NULL THEN c.lam END AS lam, n_scored, c.{metric_col} AS rmse
    FROM {curve} AS c ORDER BY round(c.{metric_col}, 9), c.lam LIMIT 1)"""


TEST_CURVE = f"{SPLIT_CTES}, {LAMBDA_GRID_CTE}, {_curve('test', 'train')}"
VALIDATION_CURVE = f"{SPLIT_CTES}, {LAMBDA_GRID_CTE}, {_curve('validation', 'dev')}"
_BOTH_CURVES = f"{TEST_CURVE}, {_curve('validation', 'dev')}"


def _build_model_comparison_query(tunable: str = "true") -> str:
    test_curve, validation_curve = (
        f"(FROM {eval_set}_curve WHERE {tunable})"
        for eval_set in ("test", "validation")
    )
    return f"""
SELECT 1 AS step, 'Just the average' AS method, 'test' AS eval_set, NULL::DOUBLE AS lam,
    n_scored, mean_rmse AS rmse FROM test_curve WHERE test_curve.lam = 0
UNION ALL SELECT 2, 'MovieEffectModel', 'test', lam, n_scored, movie_rmse
    FROM test_curve WHERE lam = 0
UNION ALL SELECT 3, 'Movie + User Effects Model', 'test', lam, n_scored, rmse
    FROM test_curve WHERE lam = 0
UNION ALL SELECT 4, 'Regularized Movie Effect Model', 'test', lam, n_scored, movie_rmse
    FROM test_curve WHERE lam = 3
UNION ALL SELECT 5, 'Regularized Movie + User Effect Model', 'test', * FROM {best(test_curve)}
UNION ALL SELECT 6, 'Regularized Movie + User Effect Model', 'validation', *
    FROM {best(validation_curve)}"""


def _build_analysis_run_query(
    run_number: int, split: str, grid_cte: str = LAMBDA_GRID_CTE, tunable: str = "true"
) -> str:
    curve_ctes = (
        f"{split}, {grid_cte}, {_curve('test', 'train')}, {_curve('validation', 'dev')}"
    )
    return f"SELECT {run_number} AS run, * FROM (WITH {curve_ctes} {_build_model_comparison_query(tunable)})"


MODEL_COMPARISON = f"WITH {_BOTH_CURVES} {_build_model_comparison_query()}"

_COARSE_GRID = "grid AS (SELECT unnest([0, 3, 5, 10, 20, 40])::DOUBLE AS lam)"

COMPARE_ANALYSIS_RUNS = f"""
{_build_analysis_run_query(1, SPLIT_CTES)}
UNION ALL {_build_analysis_run_query(2, build_split_ctes(seed=755))}
UNION ALL {_build_analysis_run_query(3, build_split_ctes(2, 5, 4), _COARSE_GRID, tunable="lam >= 5")}"""

TUNE_LAMBDA = f"""
WITH {_BOTH_CURVES}
SELECT 'movie' AS sweep, lam, rmse FROM {best("test_curve", "movie_rmse")}
UNION ALL SELECT 'movie_user', lam, rmse FROM {best("test_curve")}
UNION ALL SELECT 'validation', lam, rmse FROM {best("validation_curve")}"""

LAMBDA_SWEEP_MOVIE = (
    f"WITH {TEST_CURVE} SELECT lam, n_scored, movie_rmse AS rmse FROM test_curve"
)

LAMBDA_SWEEP_MOVIE_USER = (
    f"WITH {TEST_CURVE} SELECT lam, n_scored, rmse FROM test_curve"
)

BEST_LAMBDA = f"WITH {TEST_CURVE} SELECT lam, rmse FROM {best('test_curve')}"

LAMBDA_SWEEP_VALIDATION = f"""
WITH {VALIDATION_CURVE} SELECT lam, n_scored, rmse FROM validation_curve"""

CLEAN_VALIDATION_SCORE = f"""
WITH {_BOTH_CURVES}
SELECT lam, chosen.rmse AS test_rmse, validation_curve.rmse AS validation_rmse,
    (SELECT count(*) FROM validation) AS n_scored
FROM {best("test_curve")} AS chosen LEFT JOIN validation_curve USING (lam)"""

KFOLD_LAMBDA_SWEEP = f"""
WITH {USABLE_RATINGS_CTE}, {LAMBDA_GRID_CTE},
folded AS MATERIALIZED (
    SELECT *, ('0x' || md5(concat_ws(':', '1:fold', user_id, movie_id))[:8])::BIGINT % 5 AS fold
    FROM usable),
fitting AS MATERIALIZED (
    SELECT range AS fold, user_id, movie_id, rating, avg(rating) OVER (PARTITION BY range) AS mu
    FROM folded, range(5) WHERE folded.fold != range),
fold_movies AS MATERIALIZED (
    SELECT fold, lam, movie_id, any_value(mu) + sum(rating - mu) / (count(*) + lam) AS base
    FROM fitting, grid GROUP BY fold, lam, movie_id),
fold_users AS (
    SELECT fold, lam, user_id, sum(rating - base) / (count(*) + lam) AS b_u
    FROM fitting JOIN fold_movies USING (fold, movie_id) GROUP BY fold, lam, user_id),
held AS MATERIALIZED (SELECT * FROM folded JOIN fold_movies USING (fold, movie_id)),
fold_errors AS (
    SELECT fold, lam, count(*) AS n, {rmse("base + b_u")} AS rmse
    FROM held JOIN fold_users USING (fold, lam, user_id) GROUP BY fold, lam)
SELECT lam, coalesce(sum(n), 0)::BIGINT AS n_scored, avg(rmse) AS mean_rmse,
    stddev_samp(rmse) AS sd_rmse,
    mean_rmse IS NOT NULL AND row_number() OVER (ORDER BY round(avg(rmse), 9), lam) = 1 AS best
FROM grid LEFT JOIN fold_errors USING (lam) GROUP BY lam"""

TWO_LAMBDA_SWEEP = f"""
WITH {SPLIT_CTES}, {LAMBDA_GRID_CTE}, {build_scored_ctes("test", "train")},
user_grid AS (SELECT lam AS lam_user FROM grid),
surface AS (
    SELECT lam, lam_user, {rmse("mu + b_i + b_u * (n_u + lam) / (n_u + lam_user)")} AS rmse
    FROM test_scored, user_grid GROUP BY ALL)
SELECT lam AS lam_movie, lam_user, rmse,
    rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 9), lam, lam_user) = 1 AS best
FROM grid CROSS JOIN user_grid LEFT JOIN surface USING (lam, lam_user)"""
