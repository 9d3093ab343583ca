"""DuckDB reference queries for the final results of the model serving and monitoring streams."""

from ratewright.plans.common_sql import (
    ID_TERMS,
    VALID_EVENTS,
    four_effect_prediction_ctes,
    id_effect_prediction_ctes,
    valid_ratings_sql,
    rmse,
)

STREAM_SCORE_REQUESTS_SQL = f"""
WITH {id_effect_prediction_ctes("(SELECT DISTINCT * FROM score_requests)")}
SELECT request_id, user_id, item_id, user_rows IS NOT NULL AS user_known, item_rows IS NOT NULL AS item_known,
       prediction
FROM predicted
"""

STREAM_DAILY_RMSE_SQL = f"""
WITH {four_effect_prediction_ctes(VALID_EVENTS)}
SELECT received_at::DATE AS received_on, count(*) AS scored_rows, {rmse()} AS rmse FROM scored GROUP BY received_on
"""

STREAM_COLD_KEYS_SQL = "UNION ALL".join(f"""
    SELECT '{term}' AS term, {key} AS key_id, count(*) AS n_events,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM {VALID_EVENTS} ANTI JOIN {valid_ratings_sql("ratings")} USING ({key})
    GROUP BY {key}
    """ for term, key in ID_TERMS.items())
