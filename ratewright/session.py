"""Helpers for creating a Spark session, broadcasting values and running independent jobs concurrently."""

import pickle
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings are optional; job results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("ratewright")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@dataclass
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size, using cloudpickle so its classes are serialized as in a task closure."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], T], max_workers: int | None = None
) -> list[T]:
    """Run independent Spark workloads on ``max_workers`` threads (default: one each) and return results in order."""
    with ThreadPoolExecutor(len(tasks) if max_workers is None else max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
