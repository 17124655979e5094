"""Helpers for creating and configuring Spark sessions and inspecting their cluster settings."""

import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Results don't depend on the time zone, but displayed rows and ad hoc SQL do.
    "spark.sql.session.timeZone": "UTC",
    # Spark's default INT96 encoding has no statistics, which prevents file skipping on timestamps.
    _TIMESTAMP_TYPE_CONF: "TIMESTAMP_MICROS",
    # Every cycle reruns the same plans, which generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_saved_conf_values: dict[tuple[SparkSession, str], list[str]] = defaultdict(list)
_settings_lock = threading.Lock()


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SETTINGS`, which are recommended but not required."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=DEFAULT_SETTINGS | dict(settings or {})).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same cluster, catalog and config, overriding only `settings`."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for name, value in (spark.conf.getAll | dict(settings)).items():
        if initial_conf.get(name) != value:
            new_session.conf.set(name, value)
    return new_session


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting, restoring it when the last thread using the override exits."""
    with _settings_lock:
        _saved_conf_values[spark, name].append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, _saved_conf_values[spark, name].pop())
            if not _saved_conf_values[spark, name]:
                del _saved_conf_values[spark, name]


def enable_timestamp_statistics(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables min/max timestamp statistics for Parquet writes."""
    return temporary_setting(
        spark, _TIMESTAMP_TYPE_CONF, DEFAULT_SETTINGS[_TIMESTAMP_TYPE_CONF]
    )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a large table, capped at the core count in local mode."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    if is_local_mode(spark):
        return min(num_partitions, spark.sparkContext.defaultParallelism)
    return num_partitions
