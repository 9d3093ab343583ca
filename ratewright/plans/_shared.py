"""Input and model-fitting steps shared by several job modules."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.effects import FOUR_EFFECTS, EffectModel, Penalty, fit_variants
from ratewright.operators.features import item_features
from ratewright.sources.tables import read_valid_ratings, read_table


def read_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings used to tune and compare models."""
    return read_valid_ratings(spark, data_dir, "probe_ratings")


def read_validation_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings used for the final evaluation of the selected model."""
    return read_valid_ratings(spark, data_dir, "audit_ratings")


def read_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the release year and genres of every catalogue item."""
    return item_features(read_table(spark, data_dir, "movies"))


def fit_four_effect_model(
    spark: SparkSession, data_dir: str, *penalties: Penalty
) -> EffectModel:
    """Fit item, user, genre and year effects on the rating history, with one model variant per penalty."""
    train_df = read_valid_ratings(spark, data_dir)
    return fit_variants(
        train_df, FOUR_EFFECTS, penalties, read_item_features(spark, data_dir)
    )
