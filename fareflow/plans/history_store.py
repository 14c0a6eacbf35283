"""Replay-safe storage of the metric update history.

The history is stored partitioned by ``batch_id``. Writing uses dynamic
partition overwrite, so a batch that is written again replaces its own rows
and never duplicates them, while other batches stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators.history import history_dedup
from fareflow.schema import UPDATE_COLUMNS, UPDATES_SCHEMA


def write_history(updates: DataFrame, folder: str) -> None:
    """Write distinct history rows, replacing the batches present in ``updates``."""
    (
        history_dedup(updates)
        .repartition("batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(folder)
    )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(UPDATES_SCHEMA).parquet(folder).select(*UPDATE_COLUMNS)


def store_history(spark: SparkSession, updates: DataFrame, folder: str) -> DataFrame:
    write_history(updates, folder)
    return read_history(spark, folder)
