"""DuckDB SQL equivalents of the exact (non-approximate) evaluation jobs."""

from ratewright.plans.common_sql import (
    ALL_TERMS,
    ID_TERMS,
    drawn,
    four_effect_prediction_ctes,
    id_effect_prediction_ctes,
    known_ids_condition,
    valid_ratings_sql,
    explode_genres_sql,
    predicted,
    rmse,
    cross_join_variants_sql,
)

_VALIDATION_CTES = four_effect_prediction_ctes(valid_ratings_sql("audit_ratings"))
_FINAL_SCORE = f"""
SELECT (SELECT avg(rating) FROM step_mu) AS mu, (SELECT count(*) FROM step_mu) AS train_rows,
       count(*) AS scored_rows, {rmse()} AS rmse
FROM scored
"""

FINAL_HOLDOUT_RMSE_SQL = f"WITH {_VALIDATION_CTES} {_FINAL_SCORE}"

REPRODUCIBLE_HOLDOUT_RMSE_SQL = f"""
WITH first_draw AS {drawn(valid_ratings_sql("ratings"), "'1:' || rating_id", 10)},
holdout AS (
    SELECT * EXCLUDE (band, drawn), drawn AND {known_ids_condition("first_draw WHERE NOT drawn")} AS held FROM first_draw
),
dev AS {explode_genres_sql("(SELECT * FROM holdout WHERE NOT held)")},
validation AS {explode_genres_sql("(SELECT * FROM holdout WHERE held)")},
train AS (SELECT * FROM {drawn("dev", "'2:' || rating_id || '|' || genre_pos", 5)} WHERE NOT drawn),
{predicted(cross_join_variants_sql("train"), cross_join_variants_sql("validation"), ALL_TERMS)}
{_FINAL_SCORE}
"""

SPLIT_LEAKAGE_SQL = f"""
WITH expanded AS {explode_genres_sql(valid_ratings_sql("ratings"))},
split AS {drawn("expanded", "'2:' || rating_id || '|' || genre_pos", 5)},
train AS (SELECT * FROM split WHERE NOT drawn),
test AS (SELECT *, rating_id IN (SELECT rating_id FROM train) AS leaked FROM split WHERE drawn),
{predicted(cross_join_variants_sql("train"), cross_join_variants_sql("test"), ALL_TERMS)}
SELECT leaked, count(*) AS scored_rows, {rmse()} AS rmse FROM scored GROUP BY leaked
"""

_BACKTEST_TRAIN_ROWS = (
    "(SELECT dated.* REPLACE (years.v AS v) FROM dated JOIN years ON dated.v < years.v)"
)

YEARLY_BACKTEST_SQL = f"""
WITH dated AS (SELECT *, year(rated_at)::INTEGER AS v FROM {valid_ratings_sql("ratings")} WHERE rated_at IS NOT NULL),
years AS (SELECT v, count(*) AS year_rows FROM dated GROUP BY v),
{predicted(_BACKTEST_TRAIN_ROWS, "dated", ID_TERMS, "3.75")},
errors AS (SELECT v, count(*) AS n, {rmse()} AS rmse FROM scored GROUP BY v)
SELECT v AS rated_year, coalesce(train_rows, 0) AS train_rows, year_rows, coalesce(n, 0) AS scored_rows, rmse
FROM years LEFT JOIN means USING (v) LEFT JOIN errors USING (v)
"""

RMSE_BY_GENRE_SQL = f"""
WITH {_VALIDATION_CTES}
SELECT genre, count(*) AS scored_rows, {rmse()} AS rmse, avg(abs(rating - prediction)) AS mae,
       {rmse("mu")} AS baseline_rmse
FROM scored
GROUP BY genre
"""

RMSE_BY_SUPPORT_SQL = f"""
WITH {id_effect_prediction_ctes(valid_ratings_sql("probe_ratings"), "[0, 3.75::DOUBLE]")}
SELECT pow(10, floor(log10(item_rows + 0.5)))::BIGINT AS item_support,
       pow(10, floor(log10(user_rows + 0.5)))::BIGINT AS user_support,
       count(*) FILTER (v = 0) AS scored_rows,
       {rmse("if(v = 0, prediction, NULL)")} AS plain_rmse,
       {rmse("if(v > 0, prediction, NULL)")} AS shrunken_rmse
FROM scored
GROUP BY item_support, user_support
"""

PREDICTION_CALIBRATION_SQL = f"""
WITH {_VALIDATION_CTES}
SELECT floor(2 * prediction + 0.5) / 2 AS stars, count(*) AS scored_rows,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
       {rmse()} AS rmse, {rmse("least(greatest(prediction, 0), 5)")} AS clamped_rmse
FROM scored
GROUP BY stars
"""

LARGEST_ERRORS_SQL = f"""
WITH {_VALIDATION_CTES},
per_rating AS (SELECT rating_id, user_id, item_id, rating, avg(prediction) AS prediction FROM scored GROUP BY ALL)
SELECT row_number() OVER (ORDER BY round(abs(rating - prediction), 9) DESC, rating_id)::INTEGER AS place, *
FROM per_rating
QUALIFY place <= 100
"""
