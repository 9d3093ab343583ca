"""Backfitting: iteratively refit each of the four effects to the residuals of the other three, tracking the RMSE.

Genre and year are item attributes, so a sweep scans the ratings only twice: once to fit the user effects, and once
to aggregate the residuals per item. The other three effects and the train and test RMSE derive from these aggregates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ratewright.functions.draws import id_columns
from ratewright.functions.vectors import sql_double
from ratewright.models.effects import PENALTY, fit_effects
from ratewright.operators.blocks import BlockPartitionedLookup
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.sizing import with_size_statistics
from ratewright.operators.unions import union_labelled
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

_SPLITS = ("train", "test")


def learning_curve(
    train: DataFrame,
    test: DataFrame,
    features: DataFrame,
    n_sweeps: int,
    penalty: float = PENALTY,
) -> list[tuple[float | None, float | None]]:
    """Return the train and test RMSE after each sweep over the item, user, genre and year effects, initialised to 0."""
    initial_model = fit_effects(train, ["item_id"], penalty, features)
    if initial_model.mu is None:
        return [(None, None)] * n_sweeps
    [item_term] = initial_model.terms
    items = item_term.seen().selectExpr(
        "item_id",
        "release_year",
        "genre_list",
        "coalesce(n_genres, 1) AS copies",
        "0D AS year_effect",
        f"{item_term.effects[0]} AS item_effect",
        f"{item_term.effects[0]} AS item_side",
    )

    ratings = union_labelled("part", train=train, test=test).select(
        "part", *id_columns(train), "rating"
    )
    curve = []
    with BlockPartitionedLookup(
        ratings, "user_id", "item_id", ["part", "rating"]
    ) as blocks:
        steps = _BackfitSteps(blocks, sql_double(initial_model.mu), sql_double(penalty))
        for _ in range(n_sweeps):
            items, errors = steps.sweep(items)
            curve.append(errors)
    return curve


@dataclass(frozen=True)
class _BackfitSteps:
    """The steps of a backfitting sweep over the train and test ratings. ``mu`` and ``penalty`` are SQL literals."""

    ratings: BlockPartitionedLookup
    mu: str
    penalty: str

    def sweep(
        self, items: DataFrame
    ) -> tuple[DataFrame, tuple[float | None, float | None]]:
        """Run one sweep from the given item effects. Return the next item effects and this sweep's train and test RMSE."""
        users = materialize(self.refit_users(items))
        item_attributes = items.select(
            "item_id", "release_year", "genre_list", "item_effect", "year_effect"
        )
        totals = materialize(
            self.totals_per_item(users).join(item_attributes, "item_id")
        )
        # Floating-point error can make a zero sum of squares slightly negative.
        rmse_exprs = {
            split: expr(f"sqrt(abs(sum({split}_squares)) / sum({split}_n))")
            for split in _SPLITS
        }
        updated_items, errors = materialize_with_metrics(
            self.refit_items(totals), **rmse_exprs
        )
        release_scratch_tables(items, users, totals)
        return updated_items, (errors["train"], errors["test"])

    def refit_users(self, items: DataFrame) -> DataFrame:
        """Refit the user effects. ``item_side`` sums the item, genre and year effects, averaged over the item's genres."""
        train_rows = self.ratings.join(
            item_id=items.select("item_id", "copies", "item_side")
        ).filter("part = 'train'")
        effect_sql = f"sum(copies * (rating - {self.mu} - item_side)) / (sum(copies) + {self.penalty})"
        return train_rows.groupBy("user_id").agg(expr(f"{effect_sql} AS user_effect"))

    def totals_per_item(self, users: DataFrame) -> DataFrame:
        """Compute the count, sum and sum of squares of ``rating - mu - user_effect`` per item, for both splits."""
        residuals = _expand_for_splits(
            f"if(part = '{{part}}', rating - {self.mu} - user_effect, NULL) AS {{part}}"
        )
        rows = self.ratings.join(user_id=users).select("item_id", *residuals)
        aggregates = (
            "count({part}) AS {part}_n",
            "sum({part}) AS {part}_sum",
            "sum({part} * {part}) AS {part}_squares",
        )
        return rows.groupBy("item_id").agg(*_expand_for_splits(*aggregates))

    def refit_cells(self, item_genres: DataFrame) -> DataFrame:
        """Refit the genre effect and then the year effect for each ``cell``, a (genre, release year) pair."""
        cells = item_genres.groupBy("cell").agg(
            expr("sum(train_n) AS n"),
            expr("sum(train_sum - train_n * item_effect) AS total"),
            expr("max(year_effect) AS year_effect"),
        )

        def refit_effect(key: str, other_effect: str) -> Column:
            # A window partition holds one row per year or per genre, regardless of the number of ratings.
            window_sql = f"OVER (PARTITION BY cell.{key})"
            return expr(
                f"sum(total - n * {other_effect}) {window_sql} / (sum(n) {window_sql} + {self.penalty})"
            )

        cells = cells.withColumn("genre_effect", refit_effect("genre", "year_effect"))
        cells = cells.withColumn(
            "year_effect", refit_effect("release_year", "genre_effect")
        )
        return cells.select("cell", "genre_effect", "year_effect")

    def refit_items(self, totals: DataFrame) -> DataFrame:
        """Refit genre and year, compute each item's squared errors, and refit the item effects for the next sweep."""
        item_genres = totals.selectExpr("*", "explode_outer(genre_list) AS genre")
        item_genres = item_genres.selectExpr("*", "struct(genre, release_year) AS cell")
        rows = skew_aware_join(
            item_genres.drop("year_effect"),
            with_size_statistics(self.refit_cells(item_genres)),
            "cell",
            "inner",
        )
        rows = rows.selectExpr(
            "*", "genre_effect + year_effect AS shared", "item_effect + shared AS taken"
        )
        effect_sql = (
            f"sum(train_sum - train_n * shared) / (sum(train_n) + {self.penalty})"
        )
        sse_template = "sum({part}_squares - 2 * taken * {part}_sum + {part}_n * taken * taken) AS {part}_squares"
        return rows.groupBy("item_id", "release_year", "genre_list").agg(
            expr("count(*) AS copies"),
            expr("max(year_effect) AS year_effect"),
            expr(f"{effect_sql} AS item_effect"),
            expr(f"{effect_sql} + avg(shared) AS item_side"),
            *_expand_for_splits("sum({part}_n) AS {part}_n", sse_template),
        )


def _expand_for_splits(*templates: str) -> list[Column]:
    return [
        expr(template.format(part=split)) for split in _SPLITS for template in templates
    ]
