"""Batch readers for the four ride tables.

Each table is Parquet under a root folder: ``<root>/<name>.parquet`` (a file
or a folder of files). Readers only declare the scan; column pruning and
predicate pushdown happen when the caller selects and filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RIDE_MESSAGES = "ride_messages"
RIDE_ARCHIVE = "ride_archive"
MINUTE_METRICS = "minute_metrics"
METRIC_UPDATES = "metric_updates"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def ride_messages(spark: SparkSession, root: str) -> DataFrame:
    """The ride topic as landed: topic_partition, msg_offset, broker_ts, msg_key, value."""
    return read_table(spark, root, RIDE_MESSAGES)


def ride_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived clean rides with their UTC ``date``."""
    return read_table(spark, root, RIDE_ARCHIVE)


def minute_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The keyed per-minute, per-city metrics table."""
    return read_table(spark, root, MINUTE_METRICS)


def metric_updates(spark: SparkSession, root: str) -> DataFrame:
    """The append-only history of changed metric rows, one batch_id per micro-batch."""
    return read_table(spark, root, METRIC_UPDATES)


def spread_small_scan(frame: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan that occupies at most half of the cluster's task slots.

    A Parquet row group cannot be split, so a table stored as one large row
    group is read by one task and everything fused after the scan (JSON
    parsing above all) runs single-threaded. Such a scan is redistributed over
    the task slots first, hashed on ``keys`` when given: spreading ride
    messages by record key also satisfies the later record de-duplication, so
    that shuffle is not repeated.

    A scan with few partitions is small by construction (each partition is at
    most one row group or ``spark.sql.files.maxPartitionBytes``), so the extra
    shuffle is cheap. A scan that already uses most slots is returned
    unchanged: at scale, a landed table of many files or row groups is parsed
    where it is read and no raw payload is shuffled.
    """
    slots = frame.sparkSession.sparkContext.defaultParallelism
    if 2 * frame.rdd.getNumPartitions() > slots:
        return frame
    return frame.repartition(slots, *keys) if keys else frame.repartition(slots)
