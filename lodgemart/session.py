"""SparkSession creation and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Calendars compress to about a byte per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Unlike the default INT96, this type has min/max statistics, so scans can skip older loads.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # High enough that the map panels' row limits are also applied before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    # Streaming state has one entry per listing or review, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, unless the caller or cluster overrides them.

    The settings only affect performance; any other session produces the same results.
    """
    builder = SparkSession.builder.appName("lodgemart").config(
        "spark.ui.enabled", "false"
    )
    if master is not None:
        builder = builder.master(master)
    overrides = dict(overrides or {})
    spark = builder.config(map=overrides).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if name not in overrides and not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on every item concurrently and return the results in order.

    Tables in the same layer do not depend on each other, so submitting them together keeps
    executors busy while a single table finishes its last tasks.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the given jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
