"""Building blocks of effect models: effect tables and the residuals they are fitted to.

With item features, a rating counts once per genre of its item. That count is carried as a weight, and rows are
exploded only when the genre is needed, after the large joins. This keeps the exploded rows out of the shuffles.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratewright.functions.vectors import sql_double, vector
from ratewright.operators.blocks import BlockPartitionedLookup
from ratewright.operators.features import explode_genres
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.salting import plan_salting
from ratewright.sources.scratch import materialize

# Non-null keys whose cardinality grows with the number of ratings.
ID_KEYS = frozenset({"item_id", "user_id"})
# Display names of terms in reports. Other terms default to their key.
_TERM_NAMES = {"item_id": "item", "user_id": "user", "release_year": "year"}


def term_name(key: str) -> str:
    """Return the name used in reports for this key's term."""
    return _TERM_NAMES.get(key, key)


@dataclass(frozen=True)
class Term:
    """The fitted effects for one key.

    ``table`` has one row per key value, with its training row count in ``<key>_rows``.
    ``effects`` holds one SQL expression per model variant, which computes the effect from the table's columns.
    """

    key: str
    table: DataFrame
    effects: tuple[str, ...]

    def seen(self) -> DataFrame:
        """Filter the table to key values that occur in the training data."""
        return self.table.filter(f"{self.key}_rows IS NOT NULL")

    def variant(self, index: int) -> Self:
        """Select a single variant, pruning the other variants' effects so that joins don't shuffle them."""
        effects_col = f"{self.key}_effects"
        if effects_col not in self.table.columns:
            return replace(self, effects=(self.effects[index],))
        table = self.table.withColumn(effects_col, vector([self.effects[index]]))
        return replace(self, table=table, effects=(f"get({effects_col}, 0)",))


def expanded(rows: DataFrame) -> DataFrame:
    """Explode to one row per genre if the rows still have a ``genre_list`` column."""
    return explode_genres(rows) if "genre_list" in rows.columns else rows


def copies(rows: DataFrame) -> str:
    """Return a SQL expression for the number of rows :func:`expanded` would produce per input row."""
    return "coalesce(n_genres, 1)" if "genre_list" in rows.columns else "1"


def join_terms(
    rows: DataFrame, terms: Sequence[Term], known_only: bool, origin: DataFrame | None
) -> DataFrame:
    """Join each term's table to the rows. With ``known_only``, drop rows with an id unseen in training.

    Hot keys are detected in ``origin``. Training rows don't need it, since the terms already hold their counts.
    """
    for term in terms:
        if term.key == "genre":
            rows = expanded(rows)
        is_id = term.key in ID_KEYS
        table, how = (
            (term.seen(), "inner") if is_id and known_only else (term.table, "left")
        )
        skew_args = (
            {"origin": term.table, "count": f"{term.key}_rows"}
            if origin is None
            else {"origin": origin}
        )
        rows = skew_aware_join(
            rows, table, term.key, how, null_safe=not is_id, **skew_args
        )
    return rows


@dataclass(frozen=True)
class Residuals:
    """The residuals left by the terms fitted so far.

    Each row in ``rows`` represents ``weight`` ratings. ``means`` holds SQL for their mean residual in each variant.
    """

    rows: DataFrame
    weight: str
    means: tuple[str, ...]
    origin: DataFrame
    # Joins the user and item tables. Only set while the rows are unaggregated ratings with no terms joined yet.
    blocks: BlockPartitionedLookup | None = None

    @classmethod
    def around(
        cls, ratings: DataFrame, mu: float | None, variants: int, weight: str = "1"
    ) -> Self:
        """Create residuals by subtracting the global mean from each rating."""
        return cls(
            ratings, weight, (f"rating - {sql_double(mu)}",) * variants, origin=ratings
        )

    @contextmanager
    def in_blocks(self, keys: Sequence[str]) -> Iterator[Self]:
        """Block-partition the residuals of :meth:`around`, so fitting all these keys shuffles them at most once."""
        if not ID_KEYS.issubset(keys):
            yield self
            return
        required_cols = {"rating", "genre_list", "n_genres", *keys} - ID_KEYS
        columns = [
            *(name for name in self.rows.columns if name in required_cols),
            f"{self.weight} AS _ratings",
        ]
        with BlockPartitionedLookup(
            self.rows, "user_id", "item_id", columns, self.origin
        ) as blocks:
            yield replace(self, rows=blocks.join(), weight="_ratings", blocks=blocks)

    def less(self, terms: Sequence[Term]) -> Self:
        """Subtract the effects of these terms from the residuals."""
        means = (
            " - ".join([mean, *(term.effects[index] for term in terms)])
            for index, mean in enumerate(self.means)
        )
        rows, remaining = self.rows, terms
        if self.blocks is not None:
            rows = self.blocks.join(
                **{term.key: term.seen() for term in terms if term.key in ID_KEYS}
            )
            remaining = [term for term in terms if term.key not in ID_KEYS]
        return replace(
            self,
            rows=join_terms(rows, remaining, True, None),
            means=tuple(means),
            blocks=None,
        )

    def rolled_up(self, keys: Sequence[str]) -> Self:
        """Aggregate the residuals to one row per combination of key values."""
        rows, means = self._shrunken_means(
            keys, [0.0] * len(self.means), "n", "residuals"
        )
        return replace(self, rows=rows, weight="n", means=means, blocks=None)

    def gathered(self, key: str) -> Self:
        """Repartition the residuals by ``key``, salting hot keys across several partitions."""
        if key == "user_id" and "_block" in self.rows.columns:
            return self
        salted = plan_salting(self.origin, key).salt(self.rows)
        return replace(self, rows=salted.repartition(key, "_salt").drop("_salt"))

    def stored(self) -> Self:
        """Materialize the residuals for reuse."""
        return replace(self, rows=materialize(self.rows))

    def fit(self, key: str, penalties: Sequence[float]) -> Term:
        """Fit the effect of each key value as residual sum / (row count + penalty), with one penalty per variant."""
        return Term(
            key,
            *self._shrunken_means([key], penalties, f"{key}_rows", f"{key}_effects"),
        )

    def _shrunken_means(
        self,
        keys: Sequence[str],
        penalties: Sequence[float],
        count_col: str,
        means_col: str,
    ) -> tuple[DataFrame, tuple[str, ...]]:
        rows = expanded(self.rows) if "genre" in keys else self.rows
        rows = rows.selectExpr("*", f"{self.weight} * {copies(rows)} AS _weight")
        means = vector(
            f"sum(_weight * ({mean})) / (sum(_weight) + {sql_double(penalty)})"
            for mean, penalty in zip(self.means, penalties, strict=True)
        )
        table = rows.groupBy(*keys).agg(
            expr(f"sum(_weight) AS {count_col}"), means.alias(means_col)
        )
        return table, tuple(
            f"get({means_col}, {variant})" for variant in range(len(penalties))
        )
