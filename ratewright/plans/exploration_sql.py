"""DuckDB SQL equivalents of the exploration jobs."""

from ratewright.plans.common_sql import (
    RATING_IN_RANGE,
    join_movies_sql,
    valid_ratings_sql,
    explode_genres_sql,
)

_VALID_RATINGS = valid_ratings_sql("ratings")


def _top_genres_sql(relation: str) -> str:
    return f"""(
        SELECT genre, count(*) AS n_ratings, rank() OVER (ORDER BY count(*) DESC)::INTEGER AS place
        FROM {explode_genres_sql(relation)}
        GROUP BY genre
        QUALIFY place <= 10
    )"""


def _histogram_sql(key_col: str, count_col: str) -> str:
    return f"""
    WITH counts AS (SELECT count(*) AS n, log10(count(*)) AS x FROM ratings GROUP BY {key_col}),
    scaled AS (SELECT *, (max(x) OVER () - min(x) OVER ()) / 14 AS w FROM counts),
    placed AS (SELECT *, if(w = 0, 0, ceil((x - 1e-9) / w - 0.5))::BIGINT AS k FROM scaled),
    bins AS (SELECT unnest(range(min(k), max(k) + 1)) AS k, min(k) AS lowest, min(w) AS w, min(n) AS n FROM placed)
    SELECT (k - lowest)::INTEGER AS bin,
           if(w = 0, n, pow(10, (k - 0.5) * w)) AS lower_edge,
           if(w = 0, n, pow(10, (k + 0.5) * w)) AS upper_edge,
           (SELECT count(*) FROM placed WHERE placed.k = bins.k) AS {count_col}
    FROM bins
    """


EXPLORATION_REPORT_SQL = f"""
WITH rated AS {join_movies_sql(_VALID_RATINGS)}
SELECT 'size' AS section,
       unnest(['rows', 'users', 'items', 'incomplete']) AS label,
       unnest([count(*), count(DISTINCT user_id), count(DISTINCT item_id),
               count(*) FILTER (rated_at IS NULL OR title IS NULL OR genres IS NULL)])::DOUBLE AS amount
FROM rated
UNION ALL
SELECT 'rating',
       unnest(['min', 'q1', 'median', 'mean', 'q3', 'max']),
       unnest([min(rating), quantile_cont(rating, 0.25), quantile_cont(rating, 0.5), avg(rating),
               quantile_cont(rating, 0.75), max(rating)])
FROM rated
UNION ALL
SELECT 'year', release_year::VARCHAR, avg(rating) FROM rated GROUP BY release_year
UNION ALL
SELECT 'genre', genre, n_ratings FROM {_top_genres_sql(_VALID_RATINGS)}
"""

ITEM_RATING_STATS_SQL = f"""
SELECT item_id,
       any_value(title) AS title,
       count(rating_id) AS n_rows,
       count(*) FILTER ({RATING_IN_RANGE}) AS n_ratings,
       count(DISTINCT user_id) FILTER ({RATING_IN_RANGE}) AS n_users,
       avg(rating) FILTER ({RATING_IN_RANGE}) AS mean_rating,
       stddev_samp(rating) FILTER ({RATING_IN_RANGE}) AS sd_rating
FROM ratings FULL JOIN movies USING (item_id)
GROUP BY item_id
"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       quantile_cont(rating, 0.5) AS median_rating, rank() OVER (ORDER BY count(*) DESC) AS activity_rank
FROM {_VALID_RATINGS}
GROUP BY user_id
"""

ITEM_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("item_id", "n_items")

USER_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("user_id", "n_users")

TOP_GENRES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n_ratings, genre NULLS FIRST)::INTEGER AS chart_pos
FROM {_top_genres_sql("ratings")}
"""

TOP_K_WITH_TIES_SQL = f"""
SELECT item_id, title, release_year, count(*) AS n_ratings,
       rank() OVER (PARTITION BY release_year ORDER BY count(*) DESC)::INTEGER AS place
FROM {join_movies_sql("ratings")}
GROUP BY item_id, title, release_year
QUALIFY place <= 10
"""

RATING_BY_YEAR_SQL = f"""
SELECT release_year, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM {join_movies_sql(_VALID_RATINGS)}
GROUP BY release_year
"""

BEST_ITEMS_PER_GENRE_SQL = f"""
WITH scores AS (
    SELECT item_id, count(*) AS n_ratings,
           (sum(rating) + 3.75 * (SELECT avg(rating) FROM {_VALID_RATINGS})) / (count(*) + 3.75) AS score
    FROM {_VALID_RATINGS}
    GROUP BY item_id
)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, item_id)::INTEGER AS place,
       item_id, n_ratings, score
FROM (SELECT DISTINCT genre, item_id, n_ratings, score FROM {explode_genres_sql("scores")})
QUALIFY place <= 10
"""
