"""Persist a model together with its training data, in a layout optimised for repeated queries.

Only the user effects table grows too large to broadcast, so it is co-bucketed with the training rows. Later joins
to the user effects then don't need to shuffle the training rows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from ratewright.functions.vectors import sql_double
from ratewright.models.effects import EffectModel
from ratewright.models.saved import read_model, write_model
from ratewright.models.terms import ID_KEYS, join_terms, term_name
from ratewright.operators.colocation import BucketLayout, colocated_join
from ratewright.operators.sizing import with_size_statistics
from ratewright.session import run_concurrently
from ratewright.sources.store import Commit

ROWS_TABLE = "training_rows"
USERS_TABLE = "user_effects_by_bucket"
FEATURES_TABLE = "item_features"


def write_training(
    commit: Commit, model: EffectModel, ratings: DataFrame, features: DataFrame
) -> None:
    """Write the model, the item features, and the co-bucketed ratings and user effects to ``commit``."""
    user_term = model.term("user_id")
    layout = BucketLayout.plan(user_term.table, "user_id", "user_id_rows")
    user_effects = user_term.table.selectExpr(
        "user_id", f"{user_term.effects[0]} AS user_id_effect"
    )
    run_concurrently(
        commit.spark,
        lambda: write_model(commit, model),
        lambda: commit.write(FEATURES_TABLE, features),
        lambda: layout.write_rows(commit, ROWS_TABLE, ratings),
        lambda: layout.write_lookup(commit, USERS_TABLE, user_effects),
    )


def staged_residuals(commit: Commit) -> DataFrame:
    """Return the stored training rows, exploded by genre, with the residual after each term in ``after_<term>``."""
    model = read_model(commit)
    ratings = colocated_join((commit, ROWS_TABLE), (commit, USERS_TABLE))
    # Join the features along with the item effects, after the last shuffle, to keep them out of the shuffled rows.
    item_term = model.term("item_id")
    item_term = replace(
        item_term,
        table=with_size_statistics(
            item_term.table.join(commit.read(FEATURES_TABLE), "item_id", "left")
        ),
    )
    joined = join_terms(
        ratings,
        [item_term, *(term for term in model.terms if term.key not in ID_KEYS)],
        False,
        None,
    )
    residual_expr = f"rating - {sql_double(model.mu)}"
    residual_cols = []
    for term in model.terms:
        residual_expr += f" - {term.effects[0]}"
        residual_cols.append(f"{residual_expr} AS after_{term_name(term.key)}")
    return joined.selectExpr("*", *residual_cols)
