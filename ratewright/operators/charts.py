"""Aggregations for the exploration charts.

They all start from totals per item, so titles are parsed and genres exploded once per item, not per rating.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, count, expr, row_number

from ratewright.operators.features import explode_genres, parse_catalogue
from ratewright.operators.loess import fit_loess_by_series
from ratewright.operators.ranking import top_k_per_group

HISTOGRAM_BINS = 15
TOP_GENRES = 10
# A logarithm within this tolerance of a bin edge is treated as lying on the edge.
_EDGE_TOLERANCE = 1e-9


def item_totals(ratings: DataFrame, movies: DataFrame | None = None) -> DataFrame:
    """Return each rated item's ``title``, ``genres``, ``n_ratings``, ``rating_sum`` and ``n_undated``.

    Without ``movies``, ``ratings`` must already have the title and genres columns.
    """
    totals = [
        expr("count(*) AS n_ratings"),
        expr("sum(rating) AS rating_sum"),
        expr("count_if(rated_at IS NULL) AS n_undated"),
    ]
    if movies is None:
        return ratings.groupBy("item_id", "title", "genres").agg(*totals)
    return ratings.groupBy("item_id").agg(*totals).join(movies, "item_id", "left")


def activity_histogram(
    ratings: DataFrame, key: str, count_col: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of row counts per key, with equal-width bins on a log scale, including empty bins.

    Bins are centred on multiples of their width and closed on the right. If all keys have the same row count
    there is a single bin. The windows only process the distinct counts: fewer than sqrt(2n) for n rows.
    """
    counts = (
        ratings.groupBy(key)
        .agg(count("*").alias("n"))
        .groupBy("n")
        .agg(count("*").alias("keys"))
    )
    with_width = counts.selectExpr(
        "*", f"(log10(max(n) OVER ()) - log10(min(n) OVER ())) / {bins - 1} AS width"
    )
    bin_index = expr(
        f"if(width = 0, 0, ceil((log10(n) - {_EDGE_TOLERANCE}D) / width - 0.5D)) AS occupied"
    )
    non_empty_bins = with_width.groupBy(bin_index, "width").agg(
        F.sum("keys").alias("keys"), F.min("n").alias("n")
    )
    bin_ranges = non_empty_bins.selectExpr(
        "*",
        "min(occupied) OVER () AS lowest",
        "coalesce(lead(occupied) OVER (ORDER BY occupied) - 1, occupied) AS until",
    )
    return bin_ranges.selectExpr(
        "*", "explode(sequence(occupied, until)) AS k"
    ).selectExpr(
        "int(k - lowest) AS bin",
        "if(width = 0, n, pow(10, (k - 0.5D) * width)) AS lower_edge",
        "if(width = 0, n, pow(10, (k + 0.5D) * width)) AS upper_edge",
        f"if(k = occupied, keys, 0) AS {count_col}",
    )


def top_genres_by_rating_count(items: DataFrame, k: int = TOP_GENRES) -> DataFrame:
    """Return the ``k`` most-rated genres in :func:`item_totals`, including ties. ``chart_pos`` ascends by count."""
    counts = (
        explode_genres(parse_catalogue(items))
        .groupBy("genre")
        .agg(F.sum("n_ratings").alias("n_ratings"))
    )
    chart_pos = row_number().over(Window.orderBy("n_ratings", asc_nulls_first("genre")))
    return top_k_per_group(counts, "n_ratings", k).withColumn("chart_pos", chart_pos)


def yearly_means(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate item totals into counts and a mean rating per ``release_year``."""
    return items.groupBy(*by, "release_year").agg(
        expr("sum(n_ratings) AS n_ratings"),
        expr("count(DISTINCT item_id) AS n_items"),
        expr("sum(rating_sum) / sum(n_ratings) AS mean_rating"),
    )


def yearly_trend(means: DataFrame) -> DataFrame:
    """Fit a LOESS curve with a 95% confidence band to :func:`yearly_means`, weighting all years equally."""
    return fit_loess_by_series(means, "release_year", "mean_rating", band=True).drop(
        "n_points"
    )
