"""Gradient-boosted trees that score candidate PII spans, trained with MLlib and evaluated as a SQL expression."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ratewright.functions.vectors import sql_double
from ratewright.llm.calibration import Calibration, fit_calibration
from ratewright.llm.pii.arrays import let
from ratewright.llm.pii.candidates import FEATURE_VECTOR, candidate_spans_sql
from ratewright.llm.pii.examples import generate_labelled_examples
from ratewright.sources.scratch import materialize_with_metrics, release_scratch_tables

DEFAULT_EXAMPLES = 3000
# Texts are hashed into this many folds, one of which is held out from training for calibration.
_CALIBRATION_FOLDS = 4
_SPANS_PER_TASK = 25_000
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SpanModel:
    """The SQL expression for the ensemble's ``margin`` over a ``features`` array, and its calibration."""

    margin: str
    calibration: Calibration

    def probability(self) -> str:
        """Return SQL for the probability that ``candidate`` is a PII span with the correct kind, start and end."""
        return let(self.calibration.probability(self.margin), features=FEATURE_VECTOR)


def fit_span_model(
    labelled_df: DataFrame,
    max_spans: int = 200_000,
    trees: int = 20,
    max_depth: int = 6,
) -> SpanModel:
    """Train a span model on ``text`` and its ground-truth ``spans``, each with a ``kind``, ``start`` and ``end``.

    A candidate is a positive example if it exactly matches a ground-truth span. At most ``max_spans`` candidates are
    sampled by hash, and training is deterministic for the same rows. Null texts produce no candidates, and a null
    ``spans`` array is treated as empty.
    """
    candidates = labelled_df.filter("text IS NOT NULL").selectExpr(
        "xxhash64(text) AS digest",
        "spans",
        f"explode({candidate_spans_sql('text')}) AS candidate",
    )
    match_sql = " AND ".join(
        f"span.{field} = candidate.{field}" for field in ("kind", "start", "end")
    )
    features_df = candidates.filter("NOT candidate.certain").selectExpr(
        "xxhash64(digest, candidate) AS draw",
        f"pmod(digest, {_CALIBRATION_FOLDS}) = 0 AS held_back",
        f"double(coalesce(exists(spans, span -> {match_sql}), false)) AS label",
        f"{FEATURE_VECTOR} AS features",
    )
    sample, metrics = materialize_with_metrics(
        features_df.orderBy("draw", "label").limit(max_spans),
        n=expr("count_if(NOT held_back)"),
    )
    if not metrics["n"]:
        raise ValueError("the labelled texts hold no candidate spans to learn from")

    # MLlib samples per partition, so the partitioning must depend only on the data for reproducible results.
    train_df = sample.filter("NOT held_back").coalesce(
        math.ceil(metrics["n"] / _SPANS_PER_TASK)
    )
    gbt = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.5, minInstancesPerNode=3, seed=1
    )
    margin = _ensemble_to_sql(
        gbt.fit(train_df.select("label", array_to_vector("features").alias("features")))
    )
    # A lambda forces interpreted evaluation. With codegen, the trees would exceed the JVM method size limit.
    holdout = sorted(
        sample.filter("held_back")
        .selectExpr(let(margin, features="features"), "label")
        .collect()
    )
    release_scratch_tables(sample)
    return SpanModel(
        margin,
        fit_calibration([row[0] for row in holdout], [row[1] for row in holdout]),
    )


@cache
def default_span_model(spark: SparkSession) -> SpanModel:
    """Train a model on :func:`~ratewright.llm.pii.examples.generate_labelled_examples`, cached per session."""
    return fit_span_model(generate_labelled_examples(spark, DEFAULT_EXAMPLES))


def _ensemble_to_sql(model: GBTClassificationModel) -> str:
    dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return " + ".join(
        _subtree_to_sql(lines, weight)
        for lines, weight in zip(dumps, model.treeWeights, strict=True)
    )


def _subtree_to_sql(lines: Iterator[str], weight: float) -> str:
    """Convert the next subtree in MLlib's debug string, either a leaf prediction or an if/else split, to SQL."""
    line = next(lines).strip()
    if not (split := _SPLIT_PATTERN.fullmatch(line)):
        return sql_double(weight * float(line.removeprefix("Predict: ")))
    left_sql = _subtree_to_sql(lines, weight)
    _ = next(lines)
    right_sql = _subtree_to_sql(lines, weight)
    return f"if(features[{split[1]}] <= {split[2]}D, {left_sql}, {right_sql})"
