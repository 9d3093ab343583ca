"""DuckDB SQL equivalents of the preparation jobs."""

from ratewright.plans.common_sql import (
    TITLE_WITHOUT_YEAR,
    RELEASE_YEAR,
    known_ids_condition,
    valid_ratings_sql,
    explode_genres_sql,
)

JOIN_ITEMS_SQL = """
SELECT ratings.*, title, genres, movies.item_id IS NOT NULL AS in_catalogue
FROM ratings LEFT JOIN movies ON movies.item_id = ratings.item_id
"""

EXTRACT_RELEASE_YEAR_SQL = f"""
SELECT item_id, {TITLE_WITHOUT_YEAR} AS title, release_year, string_split(genres, '|') AS genre_list
FROM (SELECT *, {RELEASE_YEAR} AS release_year FROM movies)
"""

BUILD_MODEL_ROWS_SQL = f"""
SELECT rating_id, genre_pos, user_id, item_id, rating, rated_at, {TITLE_WITHOUT_YEAR} AS title, genre, release_year
FROM {explode_genres_sql(valid_ratings_sql("ratings"))}
"""

HEAD_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY rating_id, genre_pos)::INTEGER AS pos, * EXCLUDE (genre_pos)
FROM ({BUILD_MODEL_ROWS_SQL})
QUALIFY pos <= 6
"""

SEMI_JOIN_KNOWN_SQL = (
    f"SELECT * FROM probe_ratings WHERE {known_ids_condition('ratings')}"
)

ANTI_JOIN_NATURAL_SQL = """
SELECT * FROM rating_feed AS feed
WHERE NOT EXISTS (
    SELECT 1 FROM ratings
    WHERE ratings.user_id IS NOT DISTINCT FROM feed.user_id
      AND ratings.item_id IS NOT DISTINCT FROM feed.item_id
      AND ratings.rating IS NOT DISTINCT FROM feed.rating
      AND ratings.rated_at IS NOT DISTINCT FROM feed.rated_at
)
"""
