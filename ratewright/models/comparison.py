"""Evaluate and compare the eight models of the study."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, expr

from ratewright.functions.draws import fast_random_order
from ratewright.functions.metrics import rmse
from ratewright.functions.vectors import sql_double
from ratewright.models.effects import FOUR_EFFECTS, PENALTY, EffectModel, fit_variants
from ratewright.models.evaluation import (
    compute_rmse,
    cumulative_predictions,
    rmse_by_variant,
    variant_predictions,
)
from ratewright.models.forest import ID_FEATURES, fit_forest
from ratewright.models.trees import ForestSettings
from ratewright.models.tuning import PENALTY_GRID
from ratewright.operators.sampling import sample_rows
from ratewright.operators.splits import train_test_split
from ratewright.session import run_concurrently
from ratewright.sources.scratch import materialize_with_metrics
from ratewright.sources.store import Commit
from ratewright.sources.tables import literal_table

# Model labels, in the order of the results table.
MODEL_LABELS = (
    "Just the average",
    "Movie effect",
    "Movie + user effect",
    "Movie + user + genre effect",
    "Movie + user + genre + year effect",
    "Regularized movie + user + genre + year cv test",
    "Regularized movie + user + genre + year validation final",
    "Random Forest Test",
)
FOREST_SAMPLE_ROWS = 10_000
# Above this many random draws per rating, prefiltering costs more than the shuffle for the genre join.
_MAX_GENRES_TRIED = 64
_SAMPLE_SPLITS = ("train", "test", "dropped")


class Score(NamedTuple):
    """A model's regularisation penalty (if any), scored row count and RMSE."""

    lam: float | None
    scored_rows: int
    rmse: float | None


class EffectModelResults(NamedTuple):
    """The scores of the first seven models, the score of every penalty tried, and the final model."""

    scores: list[Score]
    curve: list[Score]
    final_model: EffectModel


class ForestResults(NamedTuple):
    """The sample's split sizes, the RMSE of the mean baseline and of the forest, and the feature importances."""

    sample_rows: int
    train_rows: int
    test_rows: int
    dropped_rows: int
    baseline_rmse: float | None
    rmse: float | None
    item_importance: float
    user_importance: float

    def score(self) -> Score:
        """Return the forest's score for the results table."""
        return Score(None, self.test_rows, self.rmse)


def evaluate_effect_models(
    train: DataFrame,
    test: DataFrame,
    validation: DataFrame,
    features: DataFrame | None = None,
) -> EffectModelResults:
    """Score the five unregularised models and every penalty on ``test``, and the final model on ``validation``.

    All of them are variants of a single fit, since the grid contains both 0 and the final penalty.
    """
    model = fit_variants(train, FOUR_EFFECTS, PENALTY_GRID, features)
    final_model = model.variant(PENALTY_GRID.index(PENALTY))
    step_predictions = cumulative_predictions(model, PENALTY_GRID.index(0.0))
    penalties = [None, *[0.0] * len(FOUR_EFFECTS), *PENALTY_GRID]
    test_results, [validation_result] = run_concurrently(
        train.sparkSession,
        lambda: compute_rmse(
            model, test, step_predictions + variant_predictions(model), "index"
        ).collect(),
        lambda: rmse_by_variant(final_model, validation).collect(),
    )
    scores = [Score(penalties[index], *score) for index, *score in sorted(test_results)]
    step_scores = scores[: len(step_predictions)]
    curve = scores[len(step_predictions) :]
    best_score = (
        min(curve, key=lambda score: score.rmse)
        if curve[0].scored_rows
        else Score(None, 0, None)
    )
    final_score = Score(
        PENALTY, validation_result["scored_rows"], validation_result["rmse"]
    )
    return EffectModelResults(
        [*step_scores, best_score, final_score], curve, final_model
    )


def evaluate_forest(
    commit: Commit,
    df: DataFrame,
    row_ids: Sequence[str],
    n_ratings: int,
    settings: ForestSettings,
    sample_size: int = FOREST_SAMPLE_ROWS,
    max_genres: int | None = None,
) -> ForestResults:
    """Sample the per-genre rows of ``n_ratings`` ratings, split the sample, and score a forest on item and user id.

    The ``row_ids`` columns identify a row. The sample is written as ``forest_sample``, with its split and test
    predictions. If no tree has a split, both features get equal importance. ``max_genres`` is an upper bound on
    ``genre_pos``; if given, only ratings that could be sampled at some position need to be joined to their genres.
    """
    projected = df.select(*row_ids, *ID_FEATURES, "rating")
    sample_order = fast_random_order(settings.seed, "sample", *row_ids)
    lower_bound = "0"
    if max_genres is not None and max_genres <= _MAX_GENRES_TRIED:
        ids_by_pos = (
            [str(pos + 1) if name == "genre_pos" else name for name in row_ids]
            for pos in range(max_genres)
        )
        fractions = (
            fast_random_order(settings.seed, "sample", *ids).fraction
            for ids in ids_by_pos
        )
        lower_bound = f"least(1D, {', '.join(fractions)})"
    sample = sample_rows(
        projected, sample_size, sample_order, population=n_ratings, floor=lower_bound
    )
    sample, metrics = materialize_with_metrics(
        train_test_split(
            sample, fast_random_order(settings.seed, "sample test", *row_ids)
        ),
        sizes=array(
            count("*"), *(count_if(col("split") == split) for split in _SAMPLE_SPLITS)
        ),
        mean=expr("avg(if(split = 'train', rating, NULL))"),
    )

    forest = fit_forest(
        sample.filter("split = 'train'"), ID_FEATURES, settings, row_ids
    )
    predictions = forest.predict(sample).withColumn(
        "prediction", expr("if(split = 'test', prediction, NULL)")
    )
    stored = commit.write("forest_sample", predictions)

    test_errors = (
        stored.filter("split = 'test'")
        .agg(rmse(sql_double(metrics["mean"])), rmse())
        .first()
    )
    importances = (
        1 / len(ID_FEATURES) if value is None else value
        for value in forest.importances().values()
    )
    return ForestResults(*metrics["sizes"], *test_errors, *importances)


def results_table(spark: SparkSession, scores: list[Score]) -> DataFrame:
    """Build the results table from the eight scores, adding each model's position and label."""
    rows = [
        (pos, label, *score)
        for pos, (label, score) in enumerate(zip(MODEL_LABELS, scores, strict=True), 1)
    ]
    return literal_table(
        spark,
        rows,
        "pos int, model string, lam double, scored_rows bigint, rmse double",
    )
