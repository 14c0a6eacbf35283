"""Recompute metrics from the archive and upsert them into the keyed metrics table.

Archived rides are already clean, so they feed the metric aggregation as
stored (repeats counted, stored ``duration_sec``). Every backfill is a run of its
own: it updates the keys it has, leaves all others, and a rerun gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators.metrics import DEFAULT_WINDOW, ride_metrics
from fareflow.schema import METRIC_KEY
from fareflow.sources import metrics_table


def backfill_metrics(
    spark: SparkSession,
    archive: DataFrame,
    table_root: str,
    window: str = DEFAULT_WINDOW,
) -> DataFrame:
    """Upsert archive metrics into the table; return the table's rows for those windows."""
    metrics = ride_metrics(archive, window)
    run = f"backfill-{uuid.uuid4().hex}"
    metrics_table.write_batch(metrics, table_root, 0, run=run, files=None)
    written = spark.read.parquet(metrics_table.batch_folder(spark, table_root, 0, run)).select(*METRIC_KEY)
    table = metrics_table.read_table(spark, table_root)
    return table.join(written, METRIC_KEY, "left_semi").drop("batch_id")
