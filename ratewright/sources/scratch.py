"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, protects it from executor loss, and provides a size for join planning.
"""

import tempfile
import time
from collections.abc import Sequence
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ratewright.sources.folders import HadoopFolder, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OBSERVATION_WAIT_SECONDS = 5
_POLL_SECONDS = 0.002

_scratch_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)
_get_temp_folder = cache(TemporaryFolder)


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_temp_folder(spark, checkpoint_dir or tempfile.gettempdir())


def new_scratch_path(spark: SparkSession) -> str:
    """Allocate a unique path accessible to all executors. Its contents are deleted when the application exits."""
    return _get_scratch_folder(spark).new_path()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    folder = _get_scratch_folder(spark)
    path = folder.new_path()
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _scratch_tables[table] = folder, path
    return table


def materialize_partitions(
    rows: DataFrame, partition_col: str, values: Sequence[int]
) -> list[DataFrame]:
    """Write ``rows`` partitioned by ``partition_col`` and return one scratch table per value, without that column.

    Releasing any of the tables releases all of them.
    """
    spark = rows.sparkSession
    folder = _get_scratch_folder(spark)
    path = folder.new_path()
    rows.write.parquet(path, partitionBy=partition_col)
    reader = spark.read.schema(rows.drop(partition_col).schema)
    names = HadoopFolder(spark, path).names()
    tables = [
        reader.parquet(
            *(f"{path}/{name}" for name in names if name == f"{partition_col}={value}")
        )
        for value in values
    ]
    _scratch_tables.update(dict.fromkeys(tables, (folder, path)))
    return tables


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the named aggregates over all rows in the same pass."""
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    table = materialize(rows.observe(observation, *metric_cols))
    # Spark's event queue can delay or drop observed metrics during a large job, so recompute them on timeout.
    future = observation._jo.future()
    deadline = time.monotonic() + OBSERVATION_WAIT_SECONDS
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return table, table.agg(*metric_cols).first().asDict()
        time.sleep(_POLL_SECONDS)
    return table, observation.get


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete the files of scratch tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _scratch_tables:
            folder, path = _scratch_tables.pop(table)
            folder.remove(path)
