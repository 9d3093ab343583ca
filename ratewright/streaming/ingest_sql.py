"""DuckDB reference query for the final result of the feed ingestion job."""

STREAM_INGEST_FEED_SQL = """
SELECT event_id, user_id, item_id, rating, rated_at, title, genres,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN item_id IS NULL THEN 'no_item'
            WHEN rating IS NULL OR isnan(rating) THEN 'no_rating'
            WHEN rating < 0 OR rating > 5 THEN 'off_scale'
            ELSE 'ok'
       END AS status
FROM (SELECT DISTINCT * FROM rating_feed) LEFT JOIN movies USING (item_id)
"""
