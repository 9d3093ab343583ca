"""DuckDB SQL equivalents of the loading jobs."""

from ratewright.plans.common_sql import RELEASE_YEAR, VALID_EVENTS, valid_ratings_sql

_LINE_VALIDATION_CTES = r"""
fields AS (
    SELECT *,
           row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
           list_transform(string_split(line, '::'), lambda field: trim(field, ' ')) AS f
    FROM rating_lines
),
checked AS (
    SELECT *,
           CASE WHEN trim(line, ' ') = '' THEN 'blank'
                WHEN len(f) != 4 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
                WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'item_id'
                WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'rating'
                WHEN TRY_CAST(f[3] AS DOUBLE) > 5 THEN 'rating'
                WHEN NOT regexp_full_match(f[4], '[0-9]{1,10}') THEN 'rated_at'
           END AS reason
    FROM fields
)"""

QUARANTINE_RATING_LINES_SQL = f"""
WITH {_LINE_VALIDATION_CTES}
SELECT line_id, file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

LOAD_RATING_FILES_SQL = f"""
WITH {_LINE_VALIDATION_CTES},
typed AS (
    SELECT file_name,
           reason,
           CASE WHEN reason IS NULL THEN f[3]::DOUBLE END AS rating,
           CASE WHEN reason IS NULL THEN make_timestamp(f[4]::BIGINT * 1000000) END AS rated_at
    FROM checked
)
SELECT file_name, count(*) AS n_lines, count(rating) AS loaded, count(reason) AS rejected,
       avg(rating) AS mean_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM typed
GROUP BY file_name
"""

MERGE_RATING_FEED_SQL = f"""
WITH offered AS (
    SELECT user_id, item_id, rating, rated_at, false AS from_feed, rating_id AS id FROM {valid_ratings_sql("ratings")}
    UNION ALL
    SELECT user_id, item_id, rating, rated_at, true, event_id FROM {VALID_EVENTS}
)
SELECT user_id, item_id, rating, rated_at,
       CASE WHEN NOT from_feed THEN 'kept'
            WHEN bool_and(from_feed) OVER (PARTITION BY user_id, item_id) THEN 'inserted'
            ELSE 'updated'
       END AS outcome
FROM offered
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, from_feed DESC, id DESC
) = 1
"""

MERGE_MOVIE_UPDATES_SQL = f"""
WITH deciding AS (
    SELECT * FROM movie_updates
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, update_id DESC) = 1
),
remaining AS (
    SELECT item_id, title, genres, 'kept' AS outcome FROM movies ANTI JOIN deciding USING (item_id)
    UNION ALL
    SELECT item_id, title, genres, if(item_id IN (SELECT item_id FROM movies), 'updated', 'inserted')
    FROM deciding
    WHERE NOT withdrawn
)
SELECT item_id, title, genres, {RELEASE_YEAR} AS release_year, outcome FROM remaining
"""
