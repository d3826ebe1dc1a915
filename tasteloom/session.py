"""Spark session setup and configuration helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_LIMIT_SETTING = "spark.tasteloom.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20

WORKER_LIMIT_SETTING = "spark.tasteloom.workerSumBytes"
DEFAULT_WORKER_LIMIT = 320 * 2**20

# Rows that one task can sort and group in memory. Partitions exceed this if capped by `MAX_TASKS`.
ROWS_PER_TASK = 500_000
MAX_TASKS = 20_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Every job also runs on a default session."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def worker_limit(spark: SparkSession) -> int:
    """Return the byte limit for a Python worker's partial sums, held outside the JVM heap."""
    return int(spark.conf.get(WORKER_LIMIT_SETTING, str(DEFAULT_WORKER_LIMIT)))


def task_count(spark: SparkSession, rows: float = 0) -> int:
    """Return the number of tasks needed to use all cores and fit `rows` in task memory.

    The count grows by doubling, so that steps with similar row counts can share one shuffle.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    while num_tasks * ROWS_PER_TASK < rows and 2 * num_tasks <= MAX_TASKS:
        num_tasks *= 2
    return num_tasks


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that the user has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
