"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows down building wide reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A few wide reports generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Tuned for small shuffles in local mode. On a cluster these would produce too many small files.
LOCAL_SPARK_CONF = {
    # Windows and wide aggregations are expensive per byte, so parallelize even a 1 MB shuffle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Each sort and aggregation in each task zeroes a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Memory and partition counts are left to the cluster."""
    local_conf = LOCAL_SPARK_CONF if (master or "").partition("[")[0] == "local" else {}
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SPARK_CONF, **local_conf, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
