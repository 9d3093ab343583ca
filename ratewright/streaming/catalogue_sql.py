"""DuckDB reference queries for the final results of the catalogue streaming jobs."""

from ratewright.plans.loading_sql import MERGE_MOVIE_UPDATES_SQL

STREAM_MOVIE_UPDATES_SQL = MERGE_MOVIE_UPDATES_SQL

STREAM_CATALOGUE_AS_OF_SQL = """
SELECT event_id, user_id, e.item_id, rating, received_at, update_id,
       CASE WHEN update_id IS NULL THEN m.title WHEN NOT withdrawn THEN u.title END AS title,
       CASE WHEN update_id IS NULL THEN m.genres WHEN NOT withdrawn THEN u.genres END AS genres,
       CASE WHEN withdrawn THEN 'withdrawn'
            WHEN update_id IS NOT NULL THEN 'updated'
            WHEN m.item_id IS NOT NULL THEN 'original'
            ELSE 'unknown'
       END AS status
FROM rating_feed AS e
LEFT JOIN movie_updates AS u ON u.item_id = e.item_id AND changed_at <= received_at
LEFT JOIN movies AS m ON m.item_id = e.item_id
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, update_id DESC) = 1
"""
