"""Expanding-window backtest of the item and user model: score each year with a model trained on all earlier years."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, get

from ratewright.functions.metrics import rmse
from ratewright.functions.vectors import get_element, sql_double, vector
from ratewright.models.effects import PENALTY
from ratewright.operators.blocks import BlockPartitionedLookup
from ratewright.sources.scratch import materialize
from ratewright.sources.tables import literal_table

# Each year needs two aggregates per key, and Spark's whole-stage codegen is limited to 100 columns.
YEARS_PER_FIT = 40


class _YearStats(NamedTuple):
    """A calendar year's row count, plus the row count and mean rating of all earlier years."""

    year: int
    train_rows: int
    year_rows: int
    mu: float | None


def backtest_by_year(ratings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Return one row per ``rated_at`` year, with its row counts and the RMSE of a model fitted on all earlier years.

    The yearly models are fitted together, one per array element, so no rows are duplicated.
    """
    rows = ratings.filter("rated_at IS NOT NULL").withColumn("year", F.year("rated_at"))
    year_stats = _build_year_stats(rows)
    scores = {}
    with BlockPartitionedLookup(
        rows, "user_id", "item_id", ["rating", "year"]
    ) as blocks:
        # Skip the first year, which has no training data.
        for start in range(1, len(year_stats), YEARS_PER_FIT):
            batch = year_stats[start : start + YEARS_PER_FIT]
            scores |= {
                year: score
                for year, *score in _score_years(blocks, batch, penalty).collect()
            }
    return literal_table(
        ratings.sparkSession,
        (
            (
                stats.year,
                stats.train_rows,
                stats.year_rows,
                *scores.get(stats.year, (0, None)),
            )
            for stats in year_stats
        ),
        "rated_year int, train_rows bigint, year_rows bigint, scored_rows bigint, rmse double",
    )


def _build_year_stats(rows: DataFrame) -> list[_YearStats]:
    year_stats, train_rows, train_sum = [], 0, 0.0
    for year, n_rows, rating_sum in sorted(
        rows.groupBy("year").agg(count("*"), F.sum("rating")).collect()
    ):
        year_stats.append(
            _YearStats(
                year, train_rows, n_rows, train_sum / train_rows if train_rows else None
            )
        )
        train_rows = train_rows + n_rows
        train_sum = train_sum + rating_sum
    return year_stats


def _effects(
    rows: DataFrame,
    key: str,
    year_stats: Sequence[_YearStats],
    residuals: Sequence[str],
    penalty: float,
) -> DataFrame:
    """Fit one effect per key and year from that year's residual expression; null if the key has no earlier rows."""
    effect_exprs = (
        f"sum({residual}) FILTER (WHERE year < {stats.year}) / (count_if(year < {stats.year}) + {sql_double(penalty)})"
        for stats, residual in zip(year_stats, residuals, strict=True)
    )
    return materialize(
        rows.groupBy(key).agg(vector(effect_exprs).alias(f"{key}_effects"))
    )


def _score_years(
    ratings: BlockPartitionedLookup, year_stats: Sequence[_YearStats], penalty: float
) -> DataFrame:
    """Return the scored row count and RMSE per year, omitting years with no scored rows."""
    centred = [f"rating - {sql_double(stats.mu)}" for stats in year_stats]
    item_effects = _effects(ratings.join(), "item_id", year_stats, centred, penalty)
    residuals = [
        f"{residual} - get(item_id_effects, {index})"
        for index, residual in enumerate(centred)
    ]
    user_effects = _effects(
        ratings.join(item_id=item_effects), "user_id", year_stats, residuals, penalty
    )

    year_index = (
        array_position(
            vector(str(stats.year) for stats in year_stats), col("year")
        ).cast("int")
        - 1
    )
    item_prediction = get_element((stats.mu for stats in year_stats), "slot") + get(
        "item_id_effects", "slot"
    )
    scored = (
        ratings.join(item_id=item_effects, user_id=user_effects)
        .withColumn("slot", year_index)
        .filter("slot >= 0")
    )
    scored = scored.withColumn(
        "prediction", item_prediction + get("user_id_effects", "slot")
    )
    return (
        scored.filter("prediction IS NOT NULL").groupBy("year").agg(count("*"), rmse())
    )
