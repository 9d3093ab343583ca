"""DuckDB SQL equivalents of the fitting jobs."""

from ratewright.plans.common_sql import (
    ALL_TERMS,
    ID_TERMS,
    VALID_EVENTS,
    fit_effects_ctes,
    valid_ratings_sql,
    explode_genres_sql,
    cross_join_variants_sql,
)


def _model_effects_sql(relation: str) -> str:
    term_queries = (
        f"SELECT '{term}', {key}::VARCHAR, {term}_rows, {term}_effect FROM {term}_effects"
        for term, key in ALL_TERMS.items()
    )
    return f"""
    WITH {fit_effects_ctes(cross_join_variants_sql(explode_genres_sql(relation)), ALL_TERMS)}
    SELECT 'mu' AS term, NULL::VARCHAR AS key_text, count(*) AS n_rows, avg(rating) AS effect FROM step_mu
    UNION ALL {" UNION ALL ".join(term_queries)}
    """


FIT_REGULARIZED_EFFECTS_SQL = _model_effects_sql(valid_ratings_sql("ratings"))

REFRESH_EFFECTS_SQL = _model_effects_sql(f"""(
    SELECT user_id, item_id, rating FROM {valid_ratings_sql("ratings")}
    UNION ALL
    SELECT user_id, item_id, rating FROM {VALID_EVENTS}
)""")

_EFFECT_COMPARISON = " UNION ALL ".join(f"""
    SELECT '{term}' AS term, {key} AS key_id, any_value({term}_rows) AS n_rows,
           any_value({term}_effect) FILTER (v = 0) AS plain_effect,
           any_value({term}_effect) FILTER (v > 0) AS shrunken_effect
    FROM {term}_effects
    GROUP BY {key}
    """ for term, key in ID_TERMS.items())

EFFECT_SHRINKAGE_SQL = f"""
WITH {fit_effects_ctes(cross_join_variants_sql(valid_ratings_sql("ratings"), "[0, 3.75::DOUBLE]"), ID_TERMS)}
{_EFFECT_COMPARISON}
"""

STORE_TRAINING_RESIDUALS_SQL = f"""
WITH {fit_effects_ctes(cross_join_variants_sql(explode_genres_sql(valid_ratings_sql("ratings"))), ALL_TERMS)}
SELECT rating_id, genre_pos, user_id, item_id, rating,
       left_item AS after_item, left_user AS after_user, left_genre AS after_genre, left_year AS after_year
FROM step_year
"""
