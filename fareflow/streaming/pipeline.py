"""The streaming ride pipeline.

One clean ride stream feeds two independent queries, each with its own
checkpoint:

* the **archive**: every clean ride, late ones included, appended to Parquet
  partitioned by the UTC date of ``event_time`` (exactly-once file sink, so the
  archive is readable from its root while the stream runs);
* the **metrics**: per-window, per-city metrics under an event-time watermark,
  written by one of three sinks:

  - ``upsert``   update mode; each batch's changed rows are upserted into the
                 keyed metrics table (idempotent per batch id);
  - ``history``  update mode; each batch's changed rows are stored under their
                 batch id, a replay replacing its own rows;
  - ``complete`` complete mode; every batch replaces the whole table.

A landed record can be stored twice (at-least-once landing); each sink counts
it once. The archive de-duplicates on (topic_partition, msg_offset) without a
watermark, which would drop rides that land late; its state grows with the
landed records, so it is kept in RocksDB (see ``GROWING_STATE_SETTINGS``). The metrics de-duplicate on (record,
window): the window column carries the event-time watermark, so duplicate
state is evicted with the window and late rows are dropped exactly where the
aggregation would drop them (window end at or before the watermark).

A topic itself never delivers one offset twice, so ``dedupe=False`` drops the
de-duplication state for Kafka sources; keep it on when replaying landed files.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions.timecols import utc_date
from fareflow.operators.ingest import clean_message_stream
from fareflow.operators.metrics import DEFAULT_WINDOW, finish_metrics, metric_aggregates
from fareflow.schema import CLEAN_COLUMNS, METRIC_COLUMNS, RECORD_KEY
from fareflow.session import ROCKSDB_STATE_PROVIDER
from fareflow.sources import fs, metrics_table
from fareflow.streaming import sinks

DEFAULT_WATERMARK = "30 seconds"
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def clean_stream(messages: DataFrame) -> DataFrame:
    """Typed clean rides with record identity and arrival time (no de-duplication)."""
    return clean_message_stream(messages, *RECORD_KEY, "broker_ts")


def archive_rows(clean: DataFrame, dedupe: bool = True) -> DataFrame:
    """Clean rides, each record once however late it lands, with their UTC ``date`` partition."""
    once = clean.dropDuplicates(RECORD_KEY) if dedupe else clean
    return once.select(*CLEAN_COLUMNS, utc_date("event_time").alias("date"))


def windowed_metrics(
    clean: DataFrame, window: str = DEFAULT_WINDOW, watermark: str = DEFAULT_WATERMARK, dedupe: bool = True
) -> DataFrame:
    """Streaming metrics for update mode: late rows dropped, state evicted by the watermark."""
    rides = clean.withWatermark("event_time", watermark).select(
        F.window("event_time", window).alias("window"), "city", "fare", "duration_sec", *RECORD_KEY
    )
    once = rides.dropDuplicates([*RECORD_KEY, "window"]) if dedupe else rides
    return finish_metrics(once.groupBy("window", "city").agg(*metric_aggregates()))


def complete_metrics(
    clean: DataFrame, window: str = DEFAULT_WINDOW, watermark: str = DEFAULT_WATERMARK, dedupe: bool = True
) -> DataFrame:
    """Streaming metrics for complete mode, which keeps every group and drops no late ride.

    Record de-duplication happens before the watermark is declared, so it
    drops nothing either; like complete mode itself, its state is unbounded.
    """
    once = (clean.dropDuplicates(RECORD_KEY) if dedupe else clean).withWatermark("event_time", watermark)
    grouped = once.groupBy(F.window("event_time", window).alias("window"), "city").agg(*metric_aggregates())
    return finish_metrics(grouped)


def _writer(frame: DataFrame, name: str, checkpoint: str, trigger: dict | None):
    writer = frame.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def start_archive(
    clean: DataFrame,
    archive_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str = "ride_archive",
    dedupe: bool = True,
) -> StreamingQuery:
    """Append clean rides to the date-partitioned Parquet archive."""
    rows = archive_rows(clean, dedupe)
    writer = _writer(rows, name, checkpoint, trigger).format("parquet").outputMode("append")
    return writer.partitionBy("date").start(archive_root)


def start_metrics(
    clean: DataFrame,
    strategy: str,
    table_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    window: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
    report_root: str | None = None,
    name: str = "ride_metrics",
    dedupe: bool = True,
) -> StreamingQuery:
    """Start the metrics query with one of the sinks ``upsert``, ``history`` or ``complete``."""
    strategy = strategy.lower()
    if strategy == "complete":
        frame = complete_metrics(clean, window, watermark, dedupe)
        handler = sinks.replace_table(table_root)
        mode = "complete"
    elif strategy in ("upsert", "history"):
        frame = windowed_metrics(clean, window, watermark, dedupe)
        handler = (
            sinks.upsert_changes(table_root, report_root)
            if strategy == "upsert"
            else sinks.append_history(table_root, report_root)
        )
        mode = "update"
    else:
        raise ValueError("strategy must be 'upsert', 'history' or 'complete'")
    if strategy != "complete":
        metrics_table.create_if_absent(clean.sparkSession, table_root)
    return _writer(frame.select(*METRIC_COLUMNS), name, checkpoint, trigger).outputMode(mode).foreachBatch(handler).start()


# Settings for the update-mode metrics query, captured when the query starts:
# * no extra batches without input, so batch ids count input batches only
#   (state eviction then happens with the next input batch);
# * late rows judged against the current batch's watermark. With chained
#   stateful operators allowed, Spark judges them against the previous batch's
#   watermark instead, which keeps rides whose window already closed.
METRICS_STREAM_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}

# State that no watermark evicts grows with the landed records. It is kept on the executors'
# disks with a bounded part in memory, and a batch stores only its changes. A checkpoint that
# was started with another kind of state goes on with that.
_STATE_STORE = "spark.sql.streaming.stateStore"
GROWING_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": ROCKSDB_STATE_PROVIDER,
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def checkpoint_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Settings for a checkpoint on a plain file system.

    Spark's default way of writing checkpoint files runs several shell commands there for each one,
    which takes longer than a small batch's own work. Other stores keep the default.
    """
    if not fs.is_local(spark, checkpoint):
        return {}
    manager = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    return {"spark.sql.streaming.checkpointFileManagerClass": manager}


def with_settings(spark: SparkSession, settings: dict[str, str], start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query under temporary session settings; the query keeps them, the session is restored.

    A query sets up its sources after its start has returned. They read the session's settings then,
    so these are only restored when that is done.
    """
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = start()
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(0.01)
        return query
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
