"""Fit item and user effects jointly, so that the result does not depend on the fitting order.

Given the item effects, the user effects have a closed form, which leaves a linear system in the item effects. It is
solved by the conjugate gradient method, preconditioned by the row counts. Each iteration scans the ratings twice,
like alternating least squares, but convergence doesn't stall when one user and one item share many of the rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ratewright.functions.vectors import sql_double
from ratewright.models.effects import PENALTY, EffectModel, fit_effects
from ratewright.models.terms import Term
from ratewright.operators.blocks import BlockPartitionedLookup
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)


def fit_jointly(
    ratings: DataFrame,
    penalty: float = PENALTY,
    tolerance: float = 5e-4,
    most_steps: int = 1000,
) -> EffectModel:
    """Fit the effects that minimise the squared error plus ``penalty`` times the squared effects, with mu fixed.

    The fit converges when every effect is within ``tolerance`` of its optimal value given all the others.
    """
    initial_model = fit_effects(ratings, ["item_id"], penalty)
    with BlockPartitionedLookup(ratings, "user_id", "item_id", ["rating"]) as blocks:
        solver = _Solver(
            blocks, f"rating - {sql_double(initial_model.mu)}", sql_double(penalty)
        )
        state, steps = solver.begin(initial_model.term("item_id")), 0
        while state.largest_gap > tolerance:
            if steps == most_steps:
                raise RuntimeError(
                    f"effects are still {state.largest_gap:g} off after {steps} steps"
                )
            state, steps = solver.step(state), steps + 1
        users = solver.user_means(state.items, "effect", f"{solver.centred} - effect")

    items = state.items.selectExpr("item_id", "item_id_rows", "effect AS item_id_mean")
    terms = (
        Term("item_id", items, ("item_id_mean",)),
        Term("user_id", users, ("user_id_mean",)),
    )
    return EffectModel(
        initial_model.mu,
        initial_model.n_rows,
        terms,
        ({"item_id": penalty, "user_id": penalty},),
    )


@dataclass(frozen=True)
class _SolverState:
    """Conjugate gradient state: each item's ``effect``, search ``direction`` and ``gap``.

    ``gap`` is the preconditioned residual, i.e. how much a refit would change the effect.
    """

    items: DataFrame
    # The scratch table from which ``items`` is derived.
    stored: DataFrame
    largest_gap: float
    squared_gaps: float


@dataclass(frozen=True)
class _Solver:
    """Conjugate gradient solver. ``centred`` (the rating minus mu) and ``penalty`` are SQL expressions."""

    ratings: BlockPartitionedLookup
    centred: str
    penalty: str

    def begin(self, initial_term: Term) -> _SolverState:
        items = initial_term.table.selectExpr(
            "item_id", "item_id_rows", f"{initial_term.effects[0]} AS effect"
        )
        users = self.user_means(items, "effect", f"{self.centred} - effect")
        refitted = self._with_item_means(items, users, f"{self.centred} - user_id_mean")
        items = refitted.selectExpr(
            *items.columns, "item_id_mean - effect AS gap", "gap AS direction"
        )
        items, norms = materialize_with_metrics(items, **self._gap_sizes())
        release_scratch_tables(users)
        return _SolverState(items, items, **norms)

    def step(self, state: _SolverState) -> _SolverState:
        # A unit step reduces each item's residual by its direction, minus the part offset by the user effects.
        users = self.user_means(state.items, "direction", "direction")
        items = self._with_item_means(state.items, users, "user_id_mean")
        reduction = "(direction - item_id_mean)"
        items, metrics = materialize_with_metrics(
            items, curvature=self._inner_product("direction", reduction)
        )
        release_scratch_tables(users, state.stored)

        step_size = sql_double(state.squared_gaps / metrics["curvature"])
        updates = {
            "effect": expr(f"effect + {step_size} * direction"),
            "gap": expr(f"gap - {step_size} * {reduction}"),
        }
        materialized = items
        items = items.withColumns(updates).drop("item_id_mean")
        max_residual, squared_norm = items.agg(*self._gap_sizes().values()).first()
        direction = expr(
            f"gap + {sql_double(squared_norm / state.squared_gaps)} * direction"
        )
        return _SolverState(
            items.withColumn("direction", direction),
            materialized,
            max_residual,
            squared_norm,
        )

    def user_means(self, items: DataFrame, item_col: str, value_expr: str) -> DataFrame:
        """Compute each user's regularised mean of ``value_expr``, which may reference ``item_col`` from ``items``."""
        joined = self.ratings.join(item_id=items.select("item_id", item_col))
        means = joined.groupBy("user_id").agg(
            expr("count(*) AS user_id_rows"), self._mean("user_id", value_expr)
        )
        return materialize(means)

    def _with_item_means(
        self, items: DataFrame, users: DataFrame, value_expr: str
    ) -> DataFrame:
        joined = self.ratings.join(user_id=users.select("user_id", "user_id_mean"))
        return (
            joined.groupBy("item_id")
            .agg(self._mean("item_id", value_expr))
            .join(items, "item_id")
        )

    def _mean(self, key: str, value_expr: str) -> Column:
        return expr(f"sum({value_expr}) / (count(*) + {self.penalty}) AS {key}_mean")

    def _inner_product(self, left: str, right: str) -> Column:
        return expr(f"sum({left} * {right} * (item_id_rows + {self.penalty}))")

    def _gap_sizes(self) -> dict[str, Column]:
        return {
            "largest_gap": expr("coalesce(max(abs(gap)), 0D)"),
            "squared_gaps": self._inner_product("gap", "gap"),
        }
