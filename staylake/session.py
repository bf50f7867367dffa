"""Spark session configuration. The caller owns the session, so overrides are restored after use."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_PARALLELISM = 8

# Initial shuffle partitions per core. Adaptive query execution coalesces the small ones.
PARTITIONS_PER_CORE = 16
DEFAULT_SHUFFLE_PARTITIONS = 200
MAX_SHUFFLE_PARTITIONS = 100_000

# A task needs a few hundred megabytes to sort and aggregate this many narrow rows.
ROWS_PER_TASK = 500_000

_STATE_CHANGELOG_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def parallelism(spark: SparkSession) -> int:
    """Return the number of concurrent tasks available once all requested executors have started."""
    executor_conf_keys = (
        "spark.executor.instances",
        "spark.dynamicAllocation.initialExecutors",
    )
    num_executors = max(int(spark.conf.get(key, "0")) for key in executor_conf_keys)
    num_cores = num_executors * int(spark.conf.get("spark.executor.cores", "1"))
    return max(spark.sparkContext.defaultParallelism, num_cores, MIN_PARALLELISM)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed for a stage that holds its rows in memory.

    Spark sizes tasks by compressed bytes, which can assign millions of narrow rows to each task.
    """
    return max(
        parallelism(spark),
        min(math.ceil(row_count / ROWS_PER_TASK), MAX_SHUFFLE_PARTITIONS),
    )


def get_job_defaults(spark: SparkSession) -> dict[str, str]:
    """Return config defaults tuned for tables with many daily partitions, excluding keys that are already set."""
    num_cores = parallelism(spark)
    defaults = {
        # Run partition discovery with one task per core rather than one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
        # Avoid a second file listing to collect statistics when registering partitions.
        "spark.sql.hive.gatherFastStats": "false",
        # The default INT96 timestamp type has no statistics, so time filters could not skip files.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # A small load across hundreds of daily partitions is dominated by file-open overhead, not data volume.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # Keep many small daily files from inflating the split size and packing several large files into one task.
        "spark.sql.files.openCostInBytes": "512k",
        # Split skewed join partitions even if that requires an extra shuffle.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    num_partitions = min(PARTITIONS_PER_CORE * num_cores, MAX_SHUFFLE_PARTITIONS)
    if num_partitions > DEFAULT_SHUFFLE_PARTITIONS and not spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ):
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_partitions
        )
    return filter_unset_configs(spark, defaults)


def get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return state store config defaults, which are fixed when a streaming query first starts."""
    defaults = {
        # The default of 200 state partitions is too many for one machine and too few for a large cluster.
        "spark.sql.shuffle.partitions": str(parallelism(spark)),
        # Running aggregates never expire, so keep state on disk and checkpoint only each batch's changes.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        _STATE_CHANGELOG_CONF: "true",
    }
    return filter_unset_configs(spark, defaults)


def get_large_state_defaults(
    spark: SparkSession, keeps_running: bool
) -> dict[str, str]:
    """Return config defaults for streams that add a state row for most input rows.

    Apply these before :func:`get_state_store_defaults` so that they take precedence.
    """
    defaults = {
        # Tracking the state row count for progress metrics requires a lookup before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Startup replays the changelog row by row, so streams that stop after each load checkpoint snapshots instead.
        _STATE_CHANGELOG_CONF: str(keeps_running).lower(),
    }
    return filter_unset_configs(spark, defaults)


def filter_unset_configs(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``values`` that are not already set in the session."""
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``values`` to the session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for a process dedicated to these jobs.

    The master, the catalog and storage credentials come from ``config`` or from ``spark-submit``.
    The Spark UI is disabled unless ``config`` enables it.
    """
    base_config = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single micro-batch generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=base_config | dict(config or {}))
        .getOrCreate()
    )
    for key, value in get_job_defaults(spark).items():
        spark.conf.set(key, value)
    return spark
