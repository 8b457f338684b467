"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
# This many full trip rows use about 150 MB in a sort or hash table.
ROWS_PER_TASK = 500_000

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the spark-submit master, or locally if `local_cores` is set."""
    builder = SparkSession.builder.appName("tripstrata").config(map=SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(
    spark: SparkSession, total_size: int, min_size: int, max_size: int
) -> int:
    """Return the number of groups to split `total_size` units of work into.

    Uses one group per shuffle partition, unless the average group size would fall below `min_size`
    or exceed `max_size`.
    """
    return max(
        1,
        -(-total_size // max_size),
        min(shuffle_partitions(spark), total_size // min_size),
    )


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and fits each task's share of `n_rows` in memory."""
    return max(-(-n_rows // ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Overlapping jobs keeps the cluster busy while straggler tasks finish. If an action fails, its
    exception is raised only after the other actions have finished, so no write is left running
    in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
