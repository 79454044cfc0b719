"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings.

    If ``master`` is omitted, the value from spark-submit is used.
    """
    builder = SparkSession.builder.appName("tellermart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    if is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent jobs concurrently, so small jobs use task slots left idle by large ones.

    Waits for all jobs to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
