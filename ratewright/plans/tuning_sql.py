"""DuckDB SQL equivalents of the tuning jobs. The input rows are replicated for each model fit."""

from ratewright.plans.common_sql import (
    ALL_TERMS,
    PENALTY_GRID,
    four_effect_prediction_ctes,
    join_movies_sql,
    valid_ratings_sql,
    explode_genres_sql,
    predicted,
    rmse,
    cross_join_variants_sql,
)

_HISTORY = valid_ratings_sql("ratings")
_TEST = valid_ratings_sql("probe_ratings")

_INCREMENTAL_MODEL_ERRORS = " UNION ALL ".join(f"""
    SELECT {n_effects} AS n_effects, count(*) AS scored_rows,
           {rmse(" + ".join(["mu", *(f"{term}_effect" for term in list(ALL_TERMS)[:n_effects])]))} AS rmse
    FROM scored
    """ for n_effects in range(len(ALL_TERMS) + 1))


def _variant_errors_sql(eval_relation: str, variants: str, penalty: str = "v") -> str:
    return f"""(
        WITH {four_effect_prediction_ctes(eval_relation, variants, penalty)}
        SELECT v, {rmse()} AS rmse FROM (SELECT unnest({variants}) AS v) LEFT JOIN scored USING (v) GROUP BY v
    )"""


BASELINE_MODEL_LADDER_SQL = (
    f"WITH {four_effect_prediction_ctes(_TEST, '[0]')} {_INCREMENTAL_MODEL_ERRORS}"
)

GENRE_COMBINATION_MODEL_SQL = f"""
WITH {predicted(cross_join_variants_sql(join_movies_sql(_HISTORY)), cross_join_variants_sql(join_movies_sql(_TEST)), ALL_TERMS | {"genre": "genres"})}
{_INCREMENTAL_MODEL_ERRORS}
"""

LAMBDA_SWEEP_SQL = f"""
SELECT v AS lam, rmse, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse NULLS LAST, v) = 1 AS is_best
FROM {_variant_errors_sql(_TEST, PENALTY_GRID)}
"""

TUNE_AND_VALIDATE_SQL = f"""
SELECT any_value(lam) AS lam, any_value(curve.rmse) AS probe_rmse, any_value(validation.rmse) AS audit_rmse
FROM ({LAMBDA_SWEEP_SQL}) AS curve
JOIN {_variant_errors_sql(valid_ratings_sql("audit_ratings"), PENALTY_GRID)} AS validation ON validation.v = lam
WHERE is_best
"""

# Variant v holds out fold v % 5 and uses the penalty at grid index v // 5.
_FOLD_ROWS = cross_join_variants_sql(explode_genres_sql(_HISTORY), "range(5 * 41)")
_IS_HELD_OUT = "(rating_id % 5 + 5) % 5 = v % 5"
_FOLD_SETS = (
    f"(SELECT * FROM {_FOLD_ROWS} WHERE NOT {_IS_HELD_OUT})",
    f"(SELECT * FROM {_FOLD_ROWS} WHERE {_IS_HELD_OUT})",
)

KFOLD_LAMBDA_CV_SQL = f"""
WITH {predicted(*_FOLD_SETS, ALL_TERMS, "(v // 5) / 4")},
folds AS (SELECT (v // 5) / 4 AS lam, {rmse()} AS rmse FROM scored GROUP BY v)
SELECT lam, avg(rmse) AS mean_rmse, min(rmse) AS min_rmse, max(rmse) AS max_rmse
FROM (SELECT unnest({PENALTY_GRID}) AS lam) LEFT JOIN folds USING (lam)
GROUP BY lam
"""

_SEPARATE_PENALTIES = "CASE '{term}' WHEN 'item' THEN v // 5 * 2.5 WHEN 'user' THEN v % 5 * 2.5 ELSE 3.75 END"

GRID_EVALUATE_SQL = f"""
SELECT v // 5 * 2.5::DOUBLE AS item_lam, v % 5 * 2.5::DOUBLE AS user_lam, rmse
FROM {_variant_errors_sql(_TEST, "range(25)", _SEPARATE_PENALTIES)}
"""

EFFECT_ABLATION_SQL = f"""
SELECT v AS left_out, rmse
FROM {_variant_errors_sql(_TEST, str(["none", *ALL_TERMS]), "if(v = '{term}', 'infinity'::DOUBLE, 3.75)")}
"""
