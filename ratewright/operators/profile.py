"""Column profiling, and data quality checks of the ratings against the models' assumptions."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    posexplode,
    when,
)
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from ratewright.functions.ratings import is_missing, is_rating_in_range
from ratewright.functions.times import epoch_seconds
from ratewright.operators.quantiles import compute_distributions, quantile_ranks
from ratewright.session import run_concurrently
from ratewright.sources.tables import literal_table

QUARTILES = (0.25, 0.5, 0.75)
_SUMMARY_SCHEMA = (
    "column_name string, pos int, data_type string, n_rows bigint, n_missing bigint,"
    " min_value double, q1 double, median double, mean double, q3 double, max_value double"
)


class _ColumnSummary(NamedTuple):
    data_type: str
    n_rows: int
    n_missing: int
    min_value: float | None = None
    q1: float | None = None
    median: float | None = None
    mean: float | None = None
    q3: float | None = None
    max_value: float | None = None


def numeric_columns_as_double(rows: DataFrame) -> dict[str, Column]:
    """Return each numeric column cast to double, with NaN as null. Timestamps are converted to epoch seconds."""

    def to_double(field: StructField) -> Column:
        if isinstance(field.dataType, TimestampNTZType):
            return epoch_seconds(col(field.name))
        return F.expr(f"nanvl(double({field.name}), NULL)")

    numeric_fields = (
        field
        for field in rows.schema
        if isinstance(field.dataType, NumericType | TimestampNTZType)
    )
    return {field.name: to_double(field) for field in numeric_fields}


def profile_columns(rows: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
    """Return one row per column with its type, missing count and, if numeric, min, max, exact quartiles and mean.

    ``attributes`` profiles additional text columns without joining them to every row. It contains their values
    and, in ``n_ratings``, the number of rows with those values.
    """
    tasks = [partial(_summarize_columns, rows)]
    if attributes is not None:
        tasks.append(partial(_summarize_attributes, attributes))
    summaries = [
        summary
        for result in run_concurrently(rows.sparkSession, *tasks)
        for summary in result.items()
    ]
    records = [
        (name, pos, *summary) for pos, (name, summary) in enumerate(summaries, 1)
    ]
    return literal_table(rows.sparkSession, records, _SUMMARY_SCHEMA)


def _summarize_attributes(attributes: DataFrame) -> dict[str, _ColumnSummary]:
    fields = attributes.drop("n_ratings").schema
    counts = [
        col("n_ratings"),
        *(when(is_missing(field), col("n_ratings")) for field in fields),
    ]
    n_rows, *missing_counts = (
        total or 0 for total in attributes.agg(*map(F.sum, counts)).first()
    )
    return {
        field.name: _ColumnSummary(field.dataType.simpleString(), n_rows, n_missing)
        for field, n_missing in zip(fields, missing_counts, strict=True)
    }


def _summarize_columns(rows: DataFrame) -> dict[str, _ColumnSummary]:
    numeric_columns = numeric_columns_as_double(rows)
    n_rows, missing_counts, stats = rows.agg(
        count("*"),
        array(*(count_if(is_missing(field)) for field in rows.schema)),
        array(
            *(
                array(F.min(column), F.max(column), avg(column))
                for column in numeric_columns.values()
            )
        ),
    ).first()
    summaries = {
        name: _ColumnSummary(data_type, n_rows, n_missing)
        for (name, data_type), n_missing in zip(
            rows.dtypes, missing_counts, strict=True
        )
    }

    values = rows.select(
        posexplode(array(*numeric_columns.values())).alias("series", "value")
    ).dropna()
    bounds = {
        series: (low, high)
        for series, (low, high, _) in enumerate(stats)
        if low is not None
    }
    for series, dist in compute_distributions(
        values, bounds, lambda _, size: quantile_ranks(size, QUARTILES)
    ).items():
        name, (low, high, mean) = list(numeric_columns)[series], stats[series]
        q1, median, q3 = map(dist.quantile, QUARTILES)
        summaries[name] = _ColumnSummary(
            *summaries[name][:3], low, q1, median, mean, q3, high
        )
    return summaries


def missing_check(counts: DataFrame) -> DataFrame:
    """Sum per-column or per-row ``n_missing`` counts into one row with the total and an ``any_missing`` flag."""
    total = counts.selectExpr("coalesce(sum(n_missing), 0) AS n_missing")
    return total.selectExpr("n_missing", "n_missing > 0 AS any_missing")


def check_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per data quality rule that the models rely on, with the number of rows that violate it."""
    is_rating_missing = is_missing(ratings.schema["rating"])
    row_violations = {
        "missing_rating": is_rating_missing,
        "off_scale": ~is_rating_missing & ~is_rating_in_range(),
        "missing_time": isnull("rated_at"),
    }
    per_item = ratings.groupBy("item_id").agg(
        count("*").alias("n"),
        count_distinct("user_id").alias("n_pairs"),
        *(
            count_if(condition).alias(name)
            for name, condition in row_violations.items()
        ),
    )
    failure_exprs = {name: name for name in row_violations}
    failure_exprs |= {
        "unknown_item": "if(listed, 0, n)",
        "repeated_pair": "n - n_pairs",
    }
    totals = per_item.join(
        movies.selectExpr("item_id", "true AS listed"), "item_id", "left"
    ).selectExpr(
        *(
            f"coalesce(sum({expr}), 0) AS {name}"
            for name, expr in {"n_rows": "n", **failure_exprs}.items()
        )
    )
    checks = totals.unpivot("n_rows", list(failure_exprs), "check_name", "n_failed")
    return checks.selectExpr(
        "check_name", "n_rows", "n_failed", "n_failed = 0 AS passed"
    )
