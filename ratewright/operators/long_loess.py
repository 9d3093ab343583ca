"""Distributed LOESS smoothing of one long series, using local quadratic regression with tricube weights at each point.

A range join pairs each point with the neighbours in its window, and Spark aggregates their weighted moments. These
encode the point's row of the smoother matrix L as four numbers: a bandwidth and three coefficients. The confidence
band also needs the trace of MM, where M = (I - L)'(I - L). It is summed over matrix tiles, each rebuilt from those
numbers, so L is never fully materialized. The trace is exact, and its cost is cubic in the number of points.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, count, sort_array, sqrt

from ratewright.functions.vectors import vector
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.local_fit import (
    CONFIDENCE,
    SPAN,
    solve_moments,
    student_t_critical_value,
    tile_squares,
)
from ratewright.operators.loess import MIN_POINTS
from ratewright.operators.ranking import with_row_number
from ratewright.operators.sizing import get_shuffle_partitions
from ratewright.operators.unions import union_all
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# Number of consecutive points per block. A block is both one key of the range join and one side of a tile.
BLOCK_POINTS = 512
_FIT_COLUMNS = ("fit", "se", "band_low", "band_high")


def with_loess_fit(points: DataFrame, x: str, y: str) -> DataFrame:
    """Add the LOESS ``fit``, its standard error ``se``, and the 95% confidence limits ``band_low`` and ``band_high``.

    ``x`` and ``y`` are non-null numeric SQL expressions, and ``x`` must be unique. The added columns are null if
    there are too few points.
    """
    series = materialize(
        points.selectExpr("struct(*) AS row", f"double({x}) AS x", f"double({y}) AS y")
    )
    numbered = with_row_number(series, ["x"]).withColumn("block", F.expr(_block("pos")))
    numbered, metrics = materialize_with_metrics(numbered, n=count("*"))
    if metrics["n"] < MIN_POINTS:
        return numbered.selectExpr(
            "row.*", *(f"double(NULL) AS {name}" for name in _FIT_COLUMNS)
        )

    n_blocks = math.ceil(metrics["n"] / BLOCK_POINTS)
    windows = materialize(_neighbor_windows(numbered, int(SPAN * metrics["n"])))
    fitted, metrics = materialize_with_metrics(
        numbered.join(_compute_local_fits(windows, numbered), "pos"),
        residual_squares=F.expr("sum(pow(y - fit, 2))"),
        trace=F.expr("sum(1 - 2 * coefficients[0] + squares)"),
    )
    release_scratch_tables(series, numbered, windows)

    se = sqrt(col("squares") * metrics["residual_squares"] / metrics["trace"])
    margin = se * student_t_critical_value(
        CONFIDENCE, metrics["trace"] ** 2 / _trace_of_square(fitted, n_blocks)
    )
    fit_exprs = col("fit"), se, col("fit") - margin, col("fit") + margin
    return fitted.select(
        "row.*",
        *(expr.alias(name) for name, expr in zip(_FIT_COLUMNS, fit_exprs, strict=True)),
    )


def _block(position: str) -> str:
    return f"({position} - 1) div {BLOCK_POINTS}"


def _neighbor_windows(points: DataFrame, size: int) -> DataFrame:
    """Return the ``first`` and ``last`` positions of each point's nearest neighbours, and the bandwidth ``h``.

    ``h`` is the distance to the farthest neighbour. A window advances by one at the midpoint between its first point
    and the first point after it. Sorting these midpoints together with the points gives the number of midpoints
    before each point, which is the offset of its window.
    """
    shifted = points.selectExpr(f"pos - {size} AS pos", "x AS beyond")
    midpoints = points.join(shifted, "pos").selectExpr(
        "-pos AS pos", "x / 2 + beyond / 2 AS x"
    )
    merged = with_row_number(
        union_all(points.select("pos", "x"), midpoints), ["x", "pos"], name="place"
    )
    windows = merged.filter("pos > 0").selectExpr(
        "pos", "x", "place - pos + 1 AS first", f"first + {size - 1} AS last"
    )
    for bound in ("first", "last"):
        windows = skew_aware_join(
            windows,
            points.selectExpr(f"pos AS {bound}", f"x AS {bound}_x"),
            bound,
            "inner",
        )
    return windows.selectExpr(
        "pos", "x", "first", "last", "greatest(x - first_x, last_x - x) AS h"
    )


def _compute_local_fits(windows: DataFrame, points: DataFrame) -> DataFrame:
    exploded = windows.selectExpr(
        "pos",
        "x",
        "h",
        f"explode(sequence({_block('first')}, {_block('last')})) AS block",
    )
    # These rows are small but expensive to process, so stop Spark from coalescing the partitions by size.
    exploded = exploded.repartition(get_shuffle_partitions(exploded), "pos")
    others = points.selectExpr("block", "pos AS other_pos", "x AS other_x", "y")
    pairs = skew_aware_join(
        exploded, others, "block", "inner", unique=False
    ).selectExpr("*", "(other_x - x) / h AS u")
    pairs = pairs.filter("abs(u) < 1").selectExpr(
        "*", "1 - abs(u * u * u) AS root", "root * root * root AS w"
    )

    def sum_moments(weight: str, n_moments: int) -> Column:
        return vector(
            f"sum({' * '.join([weight, *'u' * power])})" for power in range(n_moments)
        )

    sums = pairs.groupBy("pos", "h").agg(
        sum_moments("w", 5).alias("weights"),
        sum_moments("w * y", 3).alias("targets"),
        sum_moments("w * w", 5).alias("squared"),
    )
    solve_udf = arrow_udf(
        solve_moments, "coefficients array<double>, fit double, squares double"
    )
    return sums.withColumn("solved", solve_udf("weights", "targets", "squared")).select(
        "pos", "h", "solved.*"
    )


def _trace_of_square(fitted: DataFrame, n_blocks: int) -> float:
    """Return the squared Frobenius norm of (I - L)(I - L)'. By symmetry, only upper-triangular tiles are computed."""
    block_rows = sort_array(
        collect_list(F.expr("concat(array(x, h), coefficients)"))
    ).alias("rows")
    blocks = materialize(fitted.groupBy("block").agg(block_rows))
    last = n_blocks - 1
    tiles = blocks.selectExpr("block AS a", f"explode(sequence(block, {last})) AS b")
    inputs = skew_aware_join(
        tiles.selectExpr("*", f"explode(sequence(0L, {last})) AS block"),
        blocks,
        "block",
        "inner",
    )
    columns = (
        "a",
        "b",
        "transform(rows, row -> row[0]) AS x",
        "if(block IN (a, b), rows, NULL) AS rows",
    )
    by_tile = (
        inputs.selectExpr(*columns)
        .repartition(get_shuffle_partitions(inputs), "a", "b")
        .groupBy("a", "b")
    )
    [total] = (
        by_tile.applyInArrow(tile_squares, "squares double")
        .agg(F.sum("squares"))
        .first()
    )
    release_scratch_tables(blocks)
    return total
