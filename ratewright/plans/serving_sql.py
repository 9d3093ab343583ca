"""DuckDB SQL equivalents of the serving jobs."""

from ratewright.plans.common_sql import (
    four_effect_prediction_ctes,
    id_effect_prediction_ctes,
    valid_ratings_sql,
)

PREDICT_RATINGS_SQL = f"""
WITH {four_effect_prediction_ctes(valid_ratings_sql("probe_ratings"))}
SELECT rating_id, genre_pos, rating, item_effect, user_effect, genre_effect, year_effect,
       mu + item_effect + user_effect + genre_effect + year_effect AS prediction
FROM predicted
"""

SCORE_REQUEST_BATCH_SQL = f"""
WITH {four_effect_prediction_ctes("(SELECT DISTINCT * FROM score_requests)")}
SELECT request_id, user_id, item_id, avg(prediction) AS prediction FROM predicted GROUP BY ALL
"""

# A user with n rows has rated at most n items, so the top n + 10 items include their top 10 unrated items.
RECOMMEND_TOP_ITEMS_SQL = f"""
WITH {four_effect_prediction_ctes(f"(SELECT DISTINCT item_id, NULL::BIGINT AS user_id FROM {valid_ratings_sql('ratings')})")},
scores AS (
    SELECT item_id, avg(prediction) AS score, lag(score) OVER (ORDER BY score DESC) - score AS gap
    FROM predicted
    GROUP BY item_id
),
tied AS (SELECT *, count(*) FILTER (gap > 1e-12) OVER (ORDER BY score DESC) AS tie_group FROM scores),
items AS (SELECT item_id, score, row_number() OVER (ORDER BY tie_group, item_id) AS pos FROM tied),
candidates AS (SELECT * FROM user_effects JOIN items ON pos <= user_rows + 10)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY pos)::INTEGER AS place,
       item_id, score + user_effect AS prediction
FROM candidates ANTI JOIN {valid_ratings_sql("ratings")} USING (user_id, item_id)
QUALIFY place <= 10
"""

RECOMMENDATION_HIT_RATE_SQL = f"""
SELECT place, count(*) AS n_recommended, count(rating) AS n_rated, count(*) FILTER (rating >= 4) AS n_liked,
       avg(rating) AS mean_rating
FROM ({RECOMMEND_TOP_ITEMS_SQL})
LEFT JOIN (SELECT user_id, item_id, avg(rating) AS rating FROM {valid_ratings_sql("audit_ratings")} GROUP BY ALL)
    USING (user_id, item_id)
GROUP BY place
"""

SIMILAR_ITEMS_SQL = f"""
WITH {id_effect_prediction_ctes(valid_ratings_sql("ratings"))},
entries AS (SELECT user_id, item_id, avg(rating - prediction) AS value FROM predicted GROUP BY ALL),
units AS (
    SELECT user_id, item_id, sqrt(sum(value * value) OVER (PARTITION BY item_id)) AS length, value / length AS part
    FROM entries
    QUALIFY length >= 1e-9
),
pairs AS (
    SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS n_users, sum(a.part * b.part) AS similarity
    FROM units AS a JOIN units AS b ON a.user_id = b.user_id AND a.item_id != b.item_id
    GROUP BY ALL
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id)::INTEGER AS place,
       similar_item_id, n_users, similarity
FROM pairs
WHERE n_users >= 5 AND round(similarity, 9) > 0
QUALIFY place <= 10
"""
