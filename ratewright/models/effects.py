"""Additive effects model: predicts a rating as the global mean, mu, plus one effect per key.

The effects are fitted sequentially in key order, each once, on the residuals of the previous effects::

    effect(value) = sum(rating - mu - earlier effects) / (rows with that value + penalty)

A penalty of 0 gives unregularised means; a larger penalty shrinks the effects of rarely rated values towards 0. A
model can have several variants, which use different penalties and share every pass over the ratings.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratewright.functions.vectors import sql_double
from ratewright.models.terms import (
    ID_KEYS,
    Residuals,
    Term,
    copies,
    expanded,
    join_terms,
)
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.sizing import with_size_statistics
from ratewright.sources.scratch import materialize, materialize_with_metrics

ITEM_AND_USER = ("item_id", "user_id")
FOUR_EFFECTS = ("item_id", "user_id", "genre", "release_year")
# Regularisation penalty used by the final model.
PENALTY = 3.75

# Partial aggregates per user or item hold one value per variant. In a very large table, few rows in a task share an
# id, so map-side aggregation barely reduces the row count, and with many variants each shuffled row is many times
# the size of a rating. At or above this number of variants, the fit shuffles the raw ratings instead.
MANY_VARIANTS_THRESHOLD = 8

Penalty = float | Mapping[str, float]


@dataclass(frozen=True)
class EffectModel:
    """A fitted model with one variant per entry in ``penalties``. ``mu`` is ``None`` if the training set is empty."""

    mu: float | None
    n_rows: int
    terms: tuple[Term, ...]
    penalties: tuple[Mapping[str, float], ...]
    # Item features to join before the terms; None if the first term's table already includes them.
    features: DataFrame | None = None

    def term(self, key: str) -> Term:
        """Return the term for ``key``."""
        return {term.key: term for term in self.terms}[key]

    def variant(self, index: int) -> Self:
        """Return a single-variant model, equivalent to a separate fit with that variant's penalties."""
        terms = tuple(term.variant(index) for term in self.terms)
        return replace(self, terms=terms, penalties=(self.penalties[index],))

    def join_effects(
        self,
        df: DataFrame,
        known_only: bool,
        origin: DataFrame | None = None,
        alike: bool = False,
    ) -> DataFrame:
        """Join all term columns onto rows with the training schema, exploding by genre if the training data was.

        ``known_only`` drops rows whose user or item was not seen in training. For ``origin``, see
        :func:`~ratewright.operators.joins.skew_aware_join`. Set ``alike`` if ``df`` has the same hot keys as the
        training data.
        """
        origin = df if origin is None else origin
        if self.features is not None:
            df = skew_aware_join(df, self.features, "item_id", origin=origin)
        return expanded(
            join_terms(df, self.terms, known_only, None if alike else origin)
        )

    def prediction(self, variant: int = 0, n_effects: int | None = None) -> str:
        """Return a SQL expression for mu plus the first ``n_effects`` effects.

        The expression uses the columns added by :meth:`join_effects`. Unseen values contribute 0.
        """
        effects = (
            f"coalesce({term.effects[variant]}, 0D)" for term in self.terms[:n_effects]
        )
        return f"({' + '.join([sql_double(self.mu), *effects])})"

    def predict(
        self, df: DataFrame, known_only: bool = True, origin: DataFrame | None = None
    ) -> DataFrame:
        """Apply :meth:`join_effects` and add the first variant's ``prediction``, not clamped to the rating scale."""
        return self.join_effects(df, known_only, origin).withColumn(
            "prediction", expr(self.prediction())
        )


def fit_effects(
    ratings: DataFrame,
    keys: Sequence[str] = ITEM_AND_USER,
    penalty: Penalty = PENALTY,
    features: DataFrame | None = None,
) -> EffectModel:
    """Fit one effect per key, in the order of ``keys``.

    :param ratings: rows with non-null ``rating`` and ids. In other key columns, null is treated as its own category.
    :param keys: columns of ``ratings`` or ``features``; ``genre`` refers to the elements of ``genre_list``.
    :param penalty: a single penalty for all keys, or one per key. An infinite penalty disables the effect.
    :param features: one row per ``item_id``, such as the output of ``item_features``. If it includes genres, each
        rating is counted once per genre of its item.
    """
    return fit_variants(ratings, keys, [penalty], features)


def fit_variants(
    ratings: DataFrame,
    keys: Sequence[str],
    penalties: Sequence[Penalty],
    features: DataFrame | None = None,
    *,
    weight: str = "1",
    first_totals: DataFrame | None = None,
    origin: DataFrame | None = None,
) -> EffectModel:
    """Fit one variant per penalty, in the same number of passes as a single :func:`fit_effects` call.

    The four-effect model takes three passes: one for items, one for users and one for all remaining keys.

    :param weight: SQL expression for the number of ratings a row represents; the row's ``rating`` is their mean.
    :param first_totals: precomputed :func:`rating_totals` by the first key or a finer grain; skips the first pass.
    :param origin: a DataFrame with the same hot keys, so that fits on its subsets run hot key detection only once.
    """
    if not keys or len(set(keys)) < len(keys):
        raise ValueError(f"a model needs one or more distinct keys: {keys}")
    if features is not None and keys[0] != "item_id":
        enriched = expanded(skew_aware_join(ratings, features, "item_id"))
        return replace(
            fit_variants(enriched, keys, penalties, weight=weight), features=features
        )

    totals = (
        rating_totals(ratings, keys[:1], weight)
        if first_totals is None
        else summed(first_totals, keys[:1])
    )
    model = _fit_first_term(
        totals,
        keys[0],
        tuple(_resolve_penalties(penalty, keys) for penalty in penalties),
        features,
    )
    centred = Residuals.around(ratings, model.mu, len(penalties), weight)
    centred = centred if origin is None else replace(centred, origin=origin)
    remaining_keys = list(keys[1:])
    with centred.in_blocks(keys) as centred:
        while ID_KEYS.intersection(remaining_keys):
            model = _add_term(model, centred, remaining_keys.pop(0))
        return (
            _add_last_terms(model, centred, remaining_keys) if remaining_keys else model
        )


def rating_totals(
    ratings: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return the rating count ``n`` and sum ``total``, grouped by ``keys``."""
    return summed(
        ratings.selectExpr(*keys, f"{weight} AS n", f"{weight} * rating AS total"), keys
    )


def summed(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the output of :func:`rating_totals` by ``keys``."""
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def _resolve_penalties(penalty: Penalty, keys: Sequence[str]) -> dict[str, float]:
    penalties = {
        key: float(penalty[key] if isinstance(penalty, Mapping) else penalty)
        for key in keys
    }
    if not all(value >= 0 for value in penalties.values()):
        raise ValueError(f"penalties must not be negative: {penalty}")
    return penalties


def _fit_first_term(
    totals: DataFrame,
    key: str,
    penalties: tuple[dict[str, float], ...],
    features: DataFrame | None,
) -> EffectModel:
    """Compute mu and the first effect from per-value counts and sums, which are sufficient for any penalty."""
    if features is not None:
        # Keep unrated items so that a single join can look up both an item's features and its effect.
        totals = totals.join(features, "item_id", "full")
    weight = copies(totals)
    count_col = f"{key}_rows"
    total_col = f"{key}_total"
    totals = totals.selectExpr(
        "* EXCEPT (n, total)",
        f"n * {weight} AS {count_col}",
        f"total * {weight} AS {total_col}",
    )
    table, metrics = materialize_with_metrics(
        totals, n=F.sum(count_col), mu=expr(f"sum({total_col}) / sum({count_col})")
    )

    residual = f"({total_col} - {count_col} * {sql_double(metrics['mu'])})"
    effects = tuple(
        f"({residual} / ({count_col} + {sql_double(penalty[key])}))"
        for penalty in penalties
    )
    return EffectModel(
        metrics["mu"], metrics["n"] or 0, (Term(key, table, effects),), penalties
    )


def _has_many_variants(model: EffectModel) -> bool:
    return len(model.penalties) >= MANY_VARIANTS_THRESHOLD


def _add_term(model: EffectModel, centred: Residuals, key: str) -> EffectModel:
    """Fit the next term in one pass over the ratings."""
    residuals = centred.less(model.terms)
    if key in ID_KEYS and _has_many_variants(model):
        residuals = residuals.gathered(key)
    term = residuals.fit(key, [penalty[key] for penalty in model.penalties])
    return replace(
        model, terms=(*model.terms, replace(term, table=materialize(term.table)))
    )


def _add_last_terms(
    model: EffectModel, centred: Residuals, keys: Sequence[str]
) -> EffectModel:
    """Fit all terms after the last id key in one pass, using mean residuals grouped by ``keys``."""
    residuals, terms = centred, model.terms
    if not _has_many_variants(model):
        # Only the user effects must be joined to individual ratings. The others can be subtracted once per item.
        residuals = residuals.less([term for term in terms if term.key == "user_id"])
        terms = [term for term in terms if term.key != "user_id"]
        required_keys = [*(term.key for term in terms), *keys]
        residuals = residuals.rolled_up(
            [key for key in required_keys if key in centred.rows.columns]
        )
    cells = residuals.less(terms).rolled_up(keys).stored()

    new_terms: list[Term] = []
    for key in keys:
        term = cells.less(new_terms).fit(
            key, [penalty[key] for penalty in model.penalties]
        )
        new_terms.append(replace(term, table=with_size_statistics(term.table)))
    return replace(model, terms=(*model.terms, *new_terms))
