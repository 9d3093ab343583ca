"""The exploratory analysis report: a profile of the ratings and the source tables for its charts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratewright.operators.charts import (
    activity_histogram,
    top_genres_by_rating_count,
    yearly_means,
    yearly_trend,
)
from ratewright.operators.features import parse_catalogue
from ratewright.operators.profile import missing_check, profile_columns
from ratewright.operators.unions import union_all, union_labelled
from ratewright.session import run_concurrently
from ratewright.sources.store import Commit
from ratewright.sources.text import RATING_COLUMNS


def write_report(commit: Commit, ratings: DataFrame, items: DataFrame) -> None:
    """Write all report tables. ``items`` must be the ``item_totals`` of the same ratings."""
    items = commit.write("item_totals", items)

    def write_profile() -> None:
        profile = profile_columns(
            ratings.select(*RATING_COLUMNS),
            items.select("title", "genres", "n_ratings"),
        )
        commit.write("profile", profile)
        commit.write("missing_check", missing_check(profile))

    def write_yearly_tables() -> None:
        means = commit.write("yearly_means", yearly_means(parse_catalogue(items)))
        commit.write("yearly_trend", yearly_trend(means))

    run_concurrently(
        commit.spark,
        write_profile,
        write_yearly_tables,
        lambda: commit.write(
            "item_histogram", activity_histogram(ratings, "item_id", "n_items")
        ),
        lambda: commit.write(
            "user_histogram", activity_histogram(ratings, "user_id", "n_users")
        ),
        lambda: commit.write("top_genres", top_genres_by_rating_count(items)),
    )


def read_summary_metrics(report: Commit) -> DataFrame:
    """Return the summary metrics of a stored report as ``section``, ``label`` and ``amount``."""

    def sum_metric(table: str, label: str, amount_sql: str) -> DataFrame:
        return report.read(table).selectExpr(
            f"'{label}' AS label", f"coalesce(sum({amount_sql}), 0) AS amount"
        )

    size_metrics = union_all(
        sum_metric("item_totals", "rows", "n_ratings"),
        sum_metric("user_histogram", "users", "n_users"),
        sum_metric("item_histogram", "items", "n_items"),
        sum_metric(
            "item_totals",
            "incomplete",
            "if(title IS NULL OR genres IS NULL, n_ratings, n_undated)",
        ),
    )
    rating_profile = report.read("profile").filter("column_name = 'rating'")
    rating_profile = rating_profile.withColumnsRenamed(
        {"min_value": "min", "max_value": "max"}
    )
    metrics = union_labelled(
        "section",
        size=size_metrics,
        rating=rating_profile.unpivot(
            [], ["min", "q1", "median", "mean", "q3", "max"], "label", "amount"
        ),
        year=report.read("yearly_means").selectExpr(
            "string(release_year) AS label", "mean_rating AS amount"
        ),
        genre=report.read("top_genres").selectExpr(
            "genre AS label", "n_ratings AS amount"
        ),
    )
    return metrics.withColumn("amount", col("amount").cast("double"))
