"""DuckDB reference queries for the final results of the streaming aggregations."""

from ratewright.plans.common_sql import VALID_EVENTS, explode_genres_sql

STREAM_GENRE_DAILY_SQL = f"""
SELECT rated_at::DATE AS rated_on, genre, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM {explode_genres_sql(VALID_EVENTS)}
GROUP BY rated_on, genre
"""

STREAM_ITEM_EFFECTS_SQL = f"""
SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating, sum(rating - mu) / (count(*) + 3.75) AS effect
FROM (SELECT *, avg(rating) OVER () AS mu FROM {VALID_EVENTS})
GROUP BY item_id
"""

STREAM_CURRENT_ITEM_MEANS_SQL = f"""
WITH marked AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1
               AS is_current
    FROM {VALID_EVENTS}
)
SELECT item_id, count(*) FILTER (is_current) AS n_users, avg(rating) FILTER (is_current) AS mean_rating,
       count(*) FILTER (NOT is_current) AS n_replaced
FROM marked
GROUP BY item_id
"""
