"""LOESS smoothing of many short series in one job, using local quadratic regression with tricube weights."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.operators import local_fit

# With fewer points, a local quadratic just interpolates the data.
MIN_POINTS = 8

# Serialize the module with the tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(local_fit)


def fit_loess_by_series(
    points: DataFrame, x: str, y: str, by: Sequence[str] = (), band: bool = False
) -> DataFrame:
    """Return each series' ``fit`` at 80 evenly spaced ``x`` values, numbered in ``pos``, and its ``n_points``.

    If ``band`` is true, also return ``se``, ``band_low`` and ``band_high``. Series with too few points are omitted.

    ``points`` must be aggregated to one row per series and ``x``. Each series is fitted in a single task, so ``x``
    must have low cardinality, e.g. years.
    """
    curve_columns = (
        ["x", "fit", "se", "band_low", "band_high"] if band else ["x", "fit"]
    )
    ddl_fields = [
        "pos int",
        "n_points int",
        *(f"{name} double" for name in curve_columns),
    ]
    schema = StructType(
        [*points.select(*by).schema, *StructType.fromDDL(", ".join(ddl_fields))]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_series(series: pa.Table) -> pa.Table:
        if len(series) < MIN_POINTS:
            return arrow_schema.empty_table()
        series, size = series.sort_by("x"), local_fit.CURVE_POINTS
        fitted = local_fit.fit_loess_curve(
            series["x"].to_numpy(), series["y"].to_numpy(), band
        )
        keys = {name: pa.repeat(series[name][0], size) for name in by}
        return pa.table(
            keys
            | {"pos": range(1, size + 1), "n_points": [len(series)] * size}
            | fitted,
            arrow_schema,
        )

    series = points.selectExpr(*by, f"double({x}) AS x", f"double({y}) AS y").dropna(
        subset=["x", "y"]
    )
    return series.groupBy(*by or [lit("all")]).applyInArrow(fit_series, schema)
