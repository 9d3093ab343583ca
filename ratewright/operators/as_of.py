"""As-of (point-in-time) join: match each row to the version of its key that was in effect at its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, floor, struct

from ratewright.functions.times import epoch_seconds
from ratewright.operators.unions import union_all

# Each key's timeline is partitioned into periods of this length to spread hot keys across tasks.
PERIOD_SECONDS = 60


def join_version_as_of(
    rows: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add the highest ``version`` of each row's key whose ``since`` is at or before the row's ``time_col``.

    Rows and versions are unioned into one timeline with a running maximum, which avoids joining each row to every
    version of its key. Each period is seeded with the maximum of the preceding periods.
    """
    timeline = union_all(
        rows.select(key, col(time_col).alias("at"), struct("*").alias("row")),
        versions.select(key, col("since").alias("at"), "version"),
    ).withColumn("period", floor(epoch_seconds(col("at")) / PERIOD_SECONDS))

    earlier_periods = (
        Window.partitionBy(key)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = timeline.groupBy(key, "period").agg(F.max("version").alias("version"))
    seed_rows = periods.withColumn(
        "version", F.max("version").over(earlier_periods)
    ).filter("version IS NOT NULL")

    running_window = Window.partitionBy(key, "period").orderBy(asc_nulls_first("at"))
    joined = union_all(timeline, seed_rows).withColumn(
        "version", F.max("version").over(running_window)
    )
    return joined.filter("row IS NOT NULL").select("row.*", "version")
