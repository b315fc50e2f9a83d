"""Helpers for creating and sharing a SparkSession. Jobs accept any session and never modify its configuration."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming queries keep state for every delivery, so use RocksDB to store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying ``overrides`` on top of the recommended settings."""
    spark_conf = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("wardlens").config(map=spark_conf).getOrCreate()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a partition count that uses every core.

    An explicit count prevents Spark from coalescing small but compute-heavy partitions.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent steps concurrently so that small ones do not leave the cluster idle.

    Wait for all steps, then return their results in submission order or raise the first failure in that order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
