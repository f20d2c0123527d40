"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# A task can sort or count this many narrow rows in a few hundred MB. Much smaller tasks aren't worth the overhead.
ROWS_PER_TASK = 2_000_000
_MIN_ROWS_PER_TASK = 100_000

# None of these settings affect job or query results.
RECOMMENDED_SETTINGS = {
    DUPLICATE_KEYS_SETTING: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, overridden by ``settings``. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("trendmart").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use when Spark cannot estimate the size of the workload.

    With dynamic allocation a cluster may have only a few cores so far, so outside local mode the configured
    number of shuffle partitions is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate how many partitions keep per-task memory bounded for ``row_count`` narrow rows.

    Spark sizes tasks by compressed bytes, but rows of key columns are about ten times larger in memory.
    """
    cores = spark.sparkContext.defaultParallelism
    min_partitions = ceil(row_count / ROWS_PER_TASK)
    if min_partitions > cores:
        return cores * ceil(min_partitions / cores)
    return max(1, min_partitions, min(cores, row_count // _MIN_ROWS_PER_TASK))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For a stored table, it is based on file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool, so that small Spark jobs don't leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
