"""Spark session setup and helpers for jobs that run multiple actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

_STARTUP_SETTINGS = {
    # Incremental and streaming jobs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Defaults, applied only when not set by the cluster, spark-submit or the caller.
_PREFERRED_SETTINGS = {
    # The large aggregations have nearly as many groups as rows, so the first-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.files.openCostInBytes": "1m",
    # Weekly tables have a few hundred partition directories, too few to justify one listing task each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Keep streaming state on executor disks rather than on the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for Shelfcast jobs. If ``master`` is omitted, ``spark-submit`` sets it.

    Results are independent of this tuning and of the core count, apart from floating-point rounding in sums.
    Skewed joins rely on adaptive query execution (AQE), which Spark enables by default.
    """
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**_STARTUP_SETTINGS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Small writes and iterative model fits underutilize the cluster when run sequentially.
    If an action fails, the remaining actions complete before the exception is raised, so no
    writes are left in progress.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. No-op if the DataFrame is already cached in memory."""
    if rows.storageLevel.useMemory:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def small_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the input split size so each task can sort its rows without spilling.

    Sales data is over 10x larger in memory than in Parquet.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "16m")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


@contextmanager
def many_small_groups(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable the two-level aggregation hash map, regardless of how the session was configured."""
    conf_key = "spark.sql.codegen.aggregate.map.twolevel.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


@contextmanager
def dropping_spent_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup as soon as each action completes.

    For jobs that write the result of every step, this limits peak disk usage to one step's shuffle files.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
