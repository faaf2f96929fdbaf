"""Spark session configuration and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only tune performance; none of them affects results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
JOB_SETTINGS = {
    # AQE measures skew in compressed bytes, and rows sharing a hot key compress far better than the rest.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, and codegen for auditing a wide row would exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_JOBS = 12


def build_session(
    app_name: str = "ordermill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults, extended or overridden by ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _apply_default_settings(spark, JOB_SETTINGS | STREAM_SETTINGS)
    return spark


@contextmanager
def job_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``JOB_SETTINGS`` that are not already set on the session."""
    applied_keys = _apply_default_settings(spark, JOB_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``job`` for each item in a thread pool, so that small tables don't leave the cluster idle.

    Waits for all jobs to finish before returning or raising the first error.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in argument order."""
    return list(
        map_concurrently(spark, range(len(jobs)), lambda index: jobs[index]()).values()
    )
