"""Smooth series of any length with penalised splines, choosing the penalty by cross-validation.

A series is never collected into a single task. Its knots come from a distributed ranking, and its normal equations
reduce to a few sums per knot interval. Only those are solved in a UDF; the fit is then evaluated as a SQL expression.
"""

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)

from ratewright.functions.vectors import vector
from ratewright.operators import spline_fit
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.ranking import with_row_number
from ratewright.operators.spline_fit import FIT_TYPE, N_SHAPES, fit_spline
from ratewright.sources.scratch import materialize, release_scratch_tables

# Pickle the module by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(spline_fit)

KNOTS = 10
PENALTIES = tuple(float(f"1e{power}") for power in range(-8, 3))
# The z-score of a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96
# The four basis functions at relative position t within a knot interval.
_BASIS_FUNCTIONS = (
    "(1 - t)",
    "t",
    "(t * (1 - t) * (t - 2))",
    "(t * (t - 1) * (t + 1))",
)


def with_spline_fit(
    df: DataFrame,
    x: str,
    y: str,
    group_cols: Sequence[str] = (),
    num_knots: int = KNOTS,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Fit a spline to each series, and add the fitted value ``fit`` and a 95% confidence band to each row.

    Each row also gets its series' penalty ``lam`` and effective degrees of freedom ``edf``.

    ``x`` and ``y`` are non-null numeric SQL expressions, and ``x`` must be unique within a series. Knots are placed
    at evenly spaced quantiles of ``x``. A series with fewer than two points per knot gets nulls.
    """
    if num_knots < 3 or not penalties:
        raise ValueError(
            f"a spline needs three knots or more, and a penalty to try: {num_knots}, {penalties}"
        )
    series_key = f"struct({', '.join(group_cols or ['0'])}) AS series"
    points_df = materialize(
        df.selectExpr(
            "struct(*) AS row", series_key, f"double({x}) AS x", f"double({y}) AS y"
        )
    )
    summary_df = materialize(_summarize_series(points_df, num_knots))

    # Centre each series on its mean to avoid losing precision in the residual sum of squares.
    sums_df = (
        _assign_knot_intervals(points_df, summary_df, "inner")
        .groupBy("series", "stretch")
        .agg(
            count("*").alias("n"),
            expr("sum(pow(y - level, 2)) AS squares"),
            array(
                *(
                    vector(
                        f"sum({basis_i} * {basis_j})" for basis_j in _BASIS_FUNCTIONS
                    )
                    for basis_i in _BASIS_FUNCTIONS
                )
            ).alias("products"),
            vector(f"sum({basis} * (y - level))" for basis in _BASIS_FUNCTIONS).alias(
                "targets"
            ),
        )
    )
    equations_df = sums_df.groupBy("series").agg(
        collect_list(struct(*sums_df.columns[1:])).alias("intervals")
    )

    @arrow_udf(
        "lam double, edf double, weights array<double>, covariances array<double>"
    )
    def fit_spline_udf(knots: pa.Array, intervals: pa.Array) -> pa.Array:
        series_inputs = zip(knots.to_pylist(), intervals.to_pylist(), strict=True)
        return pa.array(
            [fit_spline(*series, penalties) for series in series_inputs], FIT_TYPE
        )

    solved_df = summary_df.join(equations_df, "series").withColumn(
        "f", fit_spline_udf("knots", "intervals")
    )
    splines_df = materialize(solved_df.drop("intervals"))
    release_scratch_tables(summary_df)

    terms = (
        f"f.weights[{N_SHAPES} * stretch + {i}] * {basis}"
        for i, basis in enumerate(_BASIS_FUNCTIONS)
    )
    basis_pairs = enumerate(itertools.product(_BASIS_FUNCTIONS, repeat=2))
    variance = " + ".join(
        f"f.covariances[{N_SHAPES**2} * stretch + {i}] * {a} * {b}"
        for i, (a, b) in basis_pairs
    )
    fitted_df = _assign_knot_intervals(points_df, splines_df, "left").selectExpr(
        "row",
        "f",
        f"level + {' + '.join(terms)} AS fit",
        f"{CONFIDENCE_Z_SCORE}D * sqrt(abs({variance})) AS margin",
    )
    return fitted_df.selectExpr(
        "row.*",
        "f.lam",
        "f.edf",
        "fit",
        "fit - margin AS band_low",
        "fit + margin AS band_high",
    )


def _summarize_series(points_df: DataFrame, num_knots: int) -> DataFrame:
    """Return ``n_points``, the mean (``level``) and the ``knots`` of each series with at least two points per knot."""
    stats_df = points_df.groupBy("series").agg(
        count("*").alias("n_points"), avg("y").alias("level")
    )
    knot_ranks_df = stats_df.filter(col("n_points") >= 2 * num_knots).selectExpr(
        "*", f"explode(sequence(0, {num_knots - 1})) AS knot"
    )
    knot_ranks_df = knot_ranks_df.selectExpr(
        "*", f"1 + (n_points - 1) * knot / {num_knots - 1} AS place"
    )
    adjacent_ranks_df = knot_ranks_df.selectExpr(
        "*", "explode(sequence(floor(place), ceil(place))) AS pos"
    )
    adjacent_points_df = adjacent_ranks_df.join(
        with_row_number(points_df.select("series", "x"), ["x"], by=["series"]),
        ["series", "pos"],
    )
    knots_df = adjacent_points_df.groupBy(*stats_df.columns, "place").agg(
        expr("min(x) + place % 1 * (max(x) - min(x)) AS x")
    )
    return knots_df.groupBy(*stats_df.columns).agg(
        sort_array(collect_list("x")).alias("knots")
    )


def _assign_knot_intervals(
    points_df: DataFrame, series_df: DataFrame, how: str
) -> DataFrame:
    """Join each point to its series, and add its knot interval index ``stretch`` and relative position ``t`` in it."""
    joined_df = skew_aware_join(
        points_df, series_df, "series", how, count="n_points", identity=["x"]
    )
    joined_df = joined_df.selectExpr(
        "*",
        "size(filter(slice(knots, 2, size(knots) - 2), knot -> knot <= x)) AS stretch",
    )
    return joined_df.selectExpr(
        "*", "(x - knots[stretch]) / (knots[stretch + 1] - knots[stretch]) AS t"
    )
