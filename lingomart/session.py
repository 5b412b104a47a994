"""Spark session setup shared by the CLI and the tests."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # A load runs the same few dozen plans for every stamp; the default codegen cache is too small.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# State eviction can wait for the next non-empty batch; no job emits rows on a watermark advance.
STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# For loops that materialize every iteration: delete a query's shuffle files as soon as it ends.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Avoid a shuffle when joining tables that are co-partitioned on a subset of the join keys.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# A Python worker holds one batch in memory while receiving the next; the default is 64 MiB each.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# On a local disk, file listing does not need a separate Spark job, and the default checkpoint
# manager would spawn several processes per file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
LOCAL_SETTINGS = {
    **LOCAL_DISK_SETTINGS,
    # Avoid writing a .crc checksum file alongside every file.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("lingomart").config(
        map=SETTINGS | STREAM_SETTINGS
    )
    if master:
        builder = builder.master(master)
    if master and is_local(master):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def use_stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the streaming settings that an existing session has not already set."""
    local_settings = LOCAL_DISK_SETTINGS if is_local(spark.sparkContext.master) else {}
    return lent_settings(spark, STREAM_SETTINGS | local_settings)


def apply_defaults(spark: SparkSession, wanted: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, wanted[key])
    return unset_keys


@contextmanager
def lent_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    applied_keys = apply_defaults(spark, wanted)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(master: str) -> bool:
    """Return whether the master URL selects Spark's local mode."""
    return master.partition("[")[0] == "local"
