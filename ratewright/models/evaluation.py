"""Evaluate an effects model on held-out ratings whose user and item were both seen in training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lit,
    percentile,
    pmod,
    posexplode,
    xxhash64,
)

from ratewright.functions.vectors import vector
from ratewright.models.effects import EffectModel
from ratewright.operators.unions import cross_join_single_rows
from ratewright.sources.scratch import materialize

BOOTSTRAP_BUCKETS = 2048
BOOTSTRAP_RESAMPLES = 1000


def compute_rmse(
    model: EffectModel,
    test_df: DataFrame,
    predictions: Sequence[str],
    index_col: str,
    alike: bool = False,
) -> DataFrame:
    """Compute ``scored_rows`` and ``rmse`` for each expression in ``predictions``, indexed from 0, in one pass."""
    rmses = vector(
        f"sqrt(sum(pow(rating - {prediction}, 2)) / count(*))"
        for prediction in predictions
    )
    scored = model.join_effects(test_df, known_only=True, alike=alike)
    metrics = scored.agg(count("*").alias("scored_rows"), rmses.alias("all"))
    return metrics.select("*", posexplode("all").alias(index_col, "rmse")).select(
        index_col, "scored_rows", "rmse"
    )


def cumulative_predictions(model: EffectModel, variant: int = 0) -> list[str]:
    """Return prediction expressions for mu alone, mu plus the first effect, and so on up to the full model."""
    return [
        model.prediction(variant, n_effects)
        for n_effects in range(len(model.terms) + 1)
    ]


def variant_predictions(model: EffectModel) -> list[str]:
    """Return the prediction expression for each variant."""
    return [model.prediction(variant) for variant in range(len(model.penalties))]


def rmse_by_effect_count(model: EffectModel, test_df: DataFrame) -> DataFrame:
    """Compute the RMSE using only the first ``n_effects`` effects, for every value of ``n_effects``.

    A single fit is enough because later effects never change earlier ones.
    """
    return compute_rmse(model, test_df, cumulative_predictions(model), "n_effects")


def rmse_by_variant(
    model: EffectModel, test_df: DataFrame, alike: bool = False
) -> DataFrame:
    """Compute the RMSE of each ``variant``. For ``alike``, see :meth:`EffectModel.join_effects`."""
    return compute_rmse(model, test_df, variant_predictions(model), "variant", alike)


def bootstrap_rmse(
    predictions_df: DataFrame, id_col: str, seed: int, confidence_level: float = 0.95
) -> DataFrame:
    """Return one row with ``scored_rows``, the exact ``rmse`` and its bootstrap interval (``ci_low``, ``ci_high``).

    Rows are hashed into random buckets, and the buckets are resampled with replacement. This has the same variance
    as resampling individual rows, but scans the input only once regardless of the number of resamples.
    """
    bucket = pmod(xxhash64(lit(seed), id_col), lit(BOOTSTRAP_BUCKETS)).alias("bucket")
    aggregates = [
        expr("count(*) AS n"),
        expr("sum(pow(rating - prediction, 2)) AS squares"),
    ]
    buckets = materialize(predictions_df.groupBy(bucket).agg(*aggregates))
    pooled_rmse = expr("sqrt(sum(squares) / sum(n)) AS rmse")

    samples = predictions_df.sparkSession.range(
        BOOTSTRAP_RESAMPLES * BOOTSTRAP_BUCKETS
    ).selectExpr(
        f"id div {BOOTSTRAP_BUCKETS} AS resample",
        f"pmod(xxhash64(id, {seed}), {BOOTSTRAP_BUCKETS}) AS bucket",
    )
    # Safe to broadcast: at most BOOTSTRAP_BUCKETS rows.
    resampled = (
        samples.join(broadcast(buckets), "bucket").groupBy("resample").agg(pooled_rmse)
    )
    interval = resampled.agg(
        percentile("rmse", (1 - confidence_level) / 2).alias("ci_low"),
        percentile("rmse", (1 + confidence_level) / 2).alias("ci_high"),
    )
    return cross_join_single_rows(
        buckets.agg(expr("coalesce(sum(n), 0) AS scored_rows"), pooled_rmse), interval
    )
