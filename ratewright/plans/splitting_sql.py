"""DuckDB SQL equivalents of the splitting jobs whose sampling is reproducible across engines."""

from ratewright.plans.common_sql import (
    assign_bands_sql,
    drawn,
    known_ids_condition,
    valid_ratings_sql,
)

SEEDED_ORDER_SQL = """
SELECT rating_id, md5('1:' || rating_id) AS draw, row_number() OVER (ORDER BY draw, rating_id) AS pos FROM ratings
"""

SAMPLE_N_SQL = (
    "SELECT * FROM ratings ORDER BY md5('3:' || rating_id), rating_id LIMIT 10000"
)

RATING_STRATA_SQL = f"""
SELECT band, edges[band] AS lower_edge, coalesce(edges[band + 1], edges[band]) AS upper_edge,
       count(*) AS n_rows, (count(*) + 9) // 10 AS quota_10, (count(*) + 4) // 5 AS quota_20
FROM {assign_bands_sql(valid_ratings_sql("ratings"))}
GROUP BY band, edges
"""

STRATIFIED_SPLIT_SQL = f"""
SELECT rating_id, user_id, item_id, rating, band, if(drawn, 'test', 'train') AS split
FROM {drawn(valid_ratings_sql("ratings"), "'1:' || rating_id", 5)}
"""

RETURN_COLD_ROWS_SQL = f"""
SELECT 'ratings' AS source, *, 'dev' AS split FROM {valid_ratings_sql("ratings")}
UNION ALL
SELECT 'audit_ratings', *, if({known_ids_condition(valid_ratings_sql("ratings"))}, 'validation', 'dev')
FROM {valid_ratings_sql("audit_ratings")}
"""
