"""Cross-validate all folds and penalties with a single shuffle by user, for models whose first keys are item and user.

Each rating is joined with its item's counts and sums, which determine the item effect for any fold and penalty. A
task that holds all of a user's ratings can then compute the user effects locally, so they are never stored or
shuffled. Tasks emit partial aggregates per *cell* (a combination of values of the remaining keys), from which the
remaining effects and the RMSE are computed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from ratewright.functions.draws import id_columns
from ratewright.functions.vectors import get_element, vector
from ratewright.models import fold_sums
from ratewright.models.fold_sums import CELL_SUMS, HotUsers, cell_sums, user_sums
from ratewright.models.terms import copies
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.salting import plan_salting
from ratewright.operators.unions import union_all
from ratewright.session import share
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)
from ratewright.sources.tables import literal_table

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(fold_sums)

# Approximate number of ratings a task holds in memory at a time.
GROUP_ROWS = 2**18


def rmse_by_fold(
    ratings: DataFrame,
    n_folds: int,
    extra_keys: Sequence[str],
    penalties: Sequence[float],
    features: DataFrame | None,
) -> DataFrame:
    """Return the ``rmse`` per penalty ``lam`` for each ``fold`` with scored rows, plus null placeholder rows."""
    if not all(penalty >= 0 for penalty in penalties):
        raise ValueError(f"penalties must not be negative: {penalties}")
    items, n_rows, mus = _item_totals(ratings, n_folds, features)
    joined = skew_aware_join(
        ratings.filter("user_id IS NOT NULL"),
        items,
        "item_id",
        "inner",
        count="item_id_rows",
    )
    is_hot = f"{plan_salting(ratings, 'user_id').sql} > 1"
    group_hash = f"if({is_hot}, xxhash64({', '.join(['item_id', *id_columns(ratings)])}), xxhash64(user_id))"
    key_exprs = (
        {"genre": "nvl(genre_list, array(string(NULL))) AS genre_list"}
        if "genre_list" in joined.columns
        else {}
    )
    columns = [
        f"pmod({group_hash}, {n_rows // GROUP_ROWS + 1}) AS _group",
        "bigint(user_id) AS user_id",
        f"{copies(joined)} AS copies",
        *("fold", "rating", "item_n", "item_total"),
        *(key_exprs.get(key, key) for key in extra_keys),
    ]
    hot_users = share(
        ratings.sparkSession,
        _aggregate_hot_users(
            joined.filter(is_hot).selectExpr(*columns), mus, penalties
        ),
    )

    def aggregate_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from cell_sums(
            pa.concat_batches(list(batches)),
            mus,
            penalties,
            extra_keys,
            hot_users.value,
        )

    types = (
        {"genre": "string"} | dict(joined.dtypes) | dict.fromkeys(CELL_SUMS, "double")
    )
    schema = ", ".join(
        [
            "fold int, variant int",
            *(f"{name} {types[name]}" for name in (*extra_keys, *CELL_SUMS)),
        ]
    )
    partial_sums = (
        joined.selectExpr(*columns)
        .groupBy("_group")
        .applyInArrow(aggregate_group, schema)
    )
    cells = partial_sums.groupBy("fold", "variant", *extra_keys).agg(
        *(F.sum(name).alias(name) for name in CELL_SUMS)
    )
    scores = materialize(_rmse_from_cells(cells, extra_keys, penalties))
    release_scratch_tables(items)
    placeholders = [(float(penalty), None) for penalty in penalties]
    return union_all(
        scores,
        literal_table(ratings.sparkSession, placeholders, "lam double, rmse double"),
    )


def _item_totals(
    ratings: DataFrame, n_folds: int, features: DataFrame | None
) -> tuple[DataFrame, int, list[float]]:
    """Return per-item features with out-of-fold counts and sums, the total rating count, and mu for each fold."""
    items = ratings.groupBy("item_id").agg(
        count("*").alias("item_id_rows"),
        vector(f"count_if(fold != {fold})" for fold in range(n_folds)).alias("item_n"),
        vector(f"sum(if(fold != {fold}, rating, 0D))" for fold in range(n_folds)).alias(
            "item_total"
        ),
    )
    items = items if features is None else items.join(features, "item_id", "left")
    weight = copies(items)
    mus = (
        f"try_divide(sum({weight} * item_total[{fold}]), sum({weight} * item_n[{fold}]))"
        for fold in range(n_folds)
    )
    items, metrics = materialize_with_metrics(
        items, n=F.sum("item_id_rows"), mus=vector(mus)
    )
    return items, metrics["n"] or 0, [mu or 0.0 for mu in metrics["mus"]]


def _aggregate_hot_users(
    hot_rows: DataFrame, mus: Sequence[float], penalties: Sequence[float]
) -> HotUsers:
    """Collect the global sums of the hot users to the driver. There are at most ``MAX_HOT_KEYS`` such users."""

    def aggregate_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from user_sums(pa.concat_batches(list(batches)), mus, penalties)

    keys = ["user_id", "fold", "variant"]
    partial_sums = (
        hot_rows.groupBy("_group")
        .applyInArrow(aggregate_group, fold_sums.USER_SCHEMA)
        .groupBy(*keys)
    )
    table = partial_sums.agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    ).toArrow()
    table = table.sort_by([(key, "ascending") for key in keys])
    n, total = (
        table[name].to_numpy().reshape(-1, len(mus), len(penalties))
        for name in ("n", "total")
    )
    return HotUsers(np.unique(table["user_id"].to_numpy()), n, total)


def _rmse_from_cells(
    cells: DataFrame, keys: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Fit the effects for ``keys`` in order and compute the RMSE per fold and penalty.

    ``taken`` holds the running sum of the fitted effects. Values not seen in training contribute 0.
    """
    cells = cells.repartition("fold", "variant").withColumns(
        {"lam": get_element(penalties, "variant"), "taken": lit(0.0)}
    )
    for key in keys:
        window = f"OVER (PARTITION BY fold, variant, {key})"
        effect = f"try_divide(sum(total - n * taken) {window}, sum(n) {window} + lam)"
        cells = cells.withColumn("taken", expr(f"taken + coalesce({effect}, 0D)"))
    # Floating-point error can make a zero sum of squares slightly negative, hence abs().
    sse = "abs(sum(test_squares - 2 * taken * test_total + test_n * taken * taken))"
    errors = cells.groupBy("fold", "variant", "lam").agg(
        expr(f"sqrt(try_divide({sse}, sum(test_n))) AS rmse")
    )
    return errors.select("lam", "rmse")
