"""DuckDB SQL equivalents of the queries in :mod:`tastefit.queries.recommendations`."""

from tastefit.queries.inputs_sql import (
    SPLIT_CTES,
    USABLE_RATINGS_CTE,
    fit,
    build_scored_ctes,
)

RECOMMEND_UNRATED_MOVIES = f"""
WITH {USABLE_RATINGS_CTE}, {fit("usable", 3)},
ranking AS (
    SELECT *, row_number() OVER (ORDER BY round(b_i, 9) DESC, movie_id) AS rank FROM usable_movies),
candidates AS (SELECT user_id, b_u, unnest(range(1, n_u + 11)) AS rank FROM usable_users)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rank)::INT AS place, movie_id,
    mu + b_i + b_u AS pred
FROM candidates JOIN ranking USING (rank) ANTI JOIN usable USING (user_id, movie_id)
QUALIFY place <= 10"""

RECOMMENDATION_QUALITY = f"""
WITH {SPLIT_CTES}, {fit("train", 3)},
liked AS MATERIALIZED (
    SELECT user_id, movie_id FROM test WHERE rating >= 4
    EXCEPT SELECT user_id, movie_id FROM train),
audience AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id),
ranking AS (
    SELECT 'popularity' AS ranker, movie_id, row_number() OVER (ORDER BY n_i DESC, movie_id) AS rank
    FROM train_movies
    UNION ALL SELECT 'effect', movie_id, row_number() OVER (ORDER BY round(b_i, 9) DESC, movie_id)
    FROM train_movies),
lists AS (
    SELECT ranker, user_id, movie_id
    FROM (SELECT user_id, unnest(range(1, n_u + 11)) AS rank FROM train_users)
    JOIN ranking USING (rank) ANTI JOIN train USING (user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY ranker, user_id ORDER BY rank) <= 10),
found AS (
    SELECT ranker, user_id, count(*) AS n FROM lists JOIN liked USING (user_id, movie_id)
    GROUP BY ALL),
rankers AS (SELECT unnest(['popularity', 'effect']) AS ranker),
outcomes AS (
    SELECT ranker, user_id, n_liked, coalesce(n, 0) AS hits
    FROM rankers CROSS JOIN audience LEFT JOIN found USING (ranker, user_id))
SELECT ranker, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10,
    avg(hits / n_liked) AS recall_at_10, avg((hits > 0)::INT) AS hit_rate
FROM rankers LEFT JOIN outcomes USING (ranker) GROUP BY ranker"""

SIMILAR_MOVIES = f"""
WITH {USABLE_RATINGS_CTE}, {build_scored_ctes("usable", "usable", 3)},
residuals AS MATERIALIZED (
    SELECT user_id, movie_id, avg(rating - pred) AS e FROM usable_scored GROUP BY ALL),
pairs AS (
    SELECT x.movie_id, y.movie_id AS neighbour_id, count(*) AS n_common,
        sum(x.e * y.e) / sqrt(sum(x.e * x.e) * sum(y.e * y.e)) AS similarity
    FROM residuals AS x JOIN residuals AS y ON x.user_id = y.user_id AND x.movie_id != y.movie_id
    GROUP BY x.movie_id, y.movie_id
    HAVING n_common >= 20 AND sum(x.e * x.e) > 0 AND sum(y.e * y.e) > 0)
SELECT movie_id, row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS place,
    neighbour_id, n_common, similarity
FROM pairs QUALIFY place <= 10"""

NEIGHBOUR_MODEL_PREDICTIONS = f"""
WITH {SPLIT_CTES}, {build_scored_ctes("test", "train", 3)},
residuals AS MATERIALIZED (
    SELECT user_id, movie_id, avg(rating - mu - b_i - b_u) AS e
    FROM train JOIN train_movies USING (movie_id) JOIN train_users USING (user_id) GROUP BY ALL),
pairs AS MATERIALIZED (
    SELECT x.movie_id, y.movie_id AS neighbour_id,
        sum(x.e * y.e) / sqrt(sum(x.e * x.e) * sum(y.e * y.e)) AS similarity
    FROM residuals AS x JOIN residuals AS y ON x.user_id = y.user_id AND x.movie_id != y.movie_id
    GROUP BY x.movie_id, y.movie_id
    HAVING count(*) >= 20 AND sum(x.e * x.e) > 0 AND sum(y.e * y.e) > 0),
neighbours AS (
    SELECT user_id, movie_id, similarity, e
    FROM (SELECT DISTINCT user_id, movie_id FROM test)
    JOIN (SELECT user_id, movie_id AS neighbour_id, e FROM residuals) USING (user_id)
    JOIN pairs USING (movie_id, neighbour_id)
    WHERE round(similarity, 9) > 0
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY round(similarity, 9) DESC, neighbour_id) <= 20),
shifts AS (
    SELECT user_id, movie_id, count(*) AS n, sum(similarity * e) / (1 + sum(similarity)) AS shift
    FROM neighbours GROUP BY ALL)
SELECT user_id, movie_id, rating, rated_at, coalesce(n, 0)::INT AS n_neighbours,
    test_scored.pred AS baseline, test_scored.pred + coalesce(shift, 0) AS pred
FROM test_scored LEFT JOIN shifts USING (user_id, movie_id)"""
