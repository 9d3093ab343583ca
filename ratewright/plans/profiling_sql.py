"""DuckDB SQL equivalents of the exact profiling jobs."""

from ratewright.plans.common_sql import join_movies_sql, valid_ratings_sql

_PROFILED_COLUMNS = [
    ("user_id", "bigint", "user_id IS NULL", "user_id"),
    ("item_id", "bigint", "item_id IS NULL", "item_id"),
    (
        "rating",
        "double",
        "rating IS NULL OR isnan(rating)",
        "if(isnan(rating), NULL, rating)",
    ),
    ("rated_at", "timestamp_ntz", "rated_at IS NULL", "epoch(rated_at)"),
    ("title", "string", "title IS NULL", "NULL"),
    ("genres", "string", "genres IS NULL", "NULL"),
]

PROFILE_SUMMARY_SQL = "UNION ALL".join(
    f"""
    SELECT '{name}' AS column_name, {pos} AS pos, '{data_type}' AS data_type,
           count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {missing_expr} AS missing, ({numeric_expr})::DOUBLE AS x FROM {join_movies_sql("ratings")})
    """
    for pos, (name, data_type, missing_expr, numeric_expr) in enumerate(
        _PROFILED_COLUMNS, 1
    )
)

DISTINCT_COUNTS_SQL = f"""
SELECT count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items,
       count(DISTINCT [user_id, item_id]) AS n_pairs,
       count(DISTINCT [title]) AS n_titles,
       count(DISTINCT [genres]) AS n_genre_lists,
       n_pairs / nullif(n_users::DOUBLE * n_items, 0) AS density
FROM {join_movies_sql("ratings")}
"""

MISSING_VALUES_SQL = f"""
SELECT rating_id,
       rating IS NULL OR isnan(rating) AS rating_missing,
       rated_at IS NULL AS rated_at_missing,
       title IS NULL AS title_missing,
       genres IS NULL AS genres_missing,
       rating_missing::INTEGER + rated_at_missing::INTEGER + title_missing::INTEGER + genres_missing::INTEGER
           AS n_missing
FROM {join_movies_sql("ratings")}
WHERE n_missing > 0
"""

_FAILURE_CONDITIONS = {
    "missing_rating": "rating IS NULL OR isnan(rating)",
    "off_scale": "NOT isnan(rating) AND (rating < 0 OR rating > 5)",
    "missing_time": "rated_at IS NULL",
    "unknown_item": "item_id NOT IN (SELECT item_id FROM movies)",
    "repeated_pair": "rating_id > min(rating_id) OVER (PARTITION BY user_id, item_id)",
}

RATING_CHECKS_SQL = "UNION ALL".join(
    f"""
    SELECT '{source}' AS source, '{check_name}' AS check_name,
           count(*) AS n_rows, count(*) FILTER (fails) AS n_failed, n_failed = 0 AS passed
    FROM (SELECT {failure_condition} AS fails FROM {source})
    """
    for source in ("ratings", "probe_ratings", "audit_ratings")
    for check_name, failure_condition in _FAILURE_CONDITIONS.items()
)

COLD_START_COVERAGE_SQL = f"""
WITH wanted AS (
    SELECT 'probe_ratings' AS source, user_id, item_id FROM probe_ratings
    UNION ALL SELECT 'audit_ratings', user_id, item_id FROM audit_ratings
    UNION ALL SELECT 'score_requests', user_id, item_id FROM (SELECT DISTINCT * FROM score_requests)
),
flagged AS (
    SELECT *,
           coalesce(user_id IN (SELECT user_id FROM {valid_ratings_sql("ratings")}), false) AS user_known,
           coalesce(item_id IN (SELECT item_id FROM {valid_ratings_sql("ratings")}), false) AS item_known
    FROM wanted
)
SELECT source, user_known, item_known,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM flagged
GROUP BY source, user_known, item_known
"""
