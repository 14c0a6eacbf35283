"""The metric update history and the keyed table it defines.

Each micro-batch of the metrics stream writes its changed (window, city) rows
with their running totals, tagged with ``batch_id``. The keyed table holds,
per key, the version from the greatest batch_id (then the greatest
written_at). A replayed batch writes identical rows, so applying it again,
or applying batches in any order, gives the same table.

Latest-version selection is a ``max_by`` aggregate: it merges map-side, so a
key touched by many batches never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.schema import METRIC_COLUMNS, METRIC_KEY, UPDATE_COLUMNS


def latest_versions(updates: DataFrame) -> DataFrame:
    """One row per key from its newest batch: the seven metric columns and batch_id."""
    version = F.struct("batch_id", "written_at")
    payload = F.struct(*METRIC_COLUMNS, "batch_id")
    latest = updates.groupBy(*METRIC_KEY).agg(F.max_by(payload, version).alias("row"))
    return latest.select(*[F.col(f"row.{c}").alias(c) for c in METRIC_COLUMNS + ["batch_id"]])


def sink_upsert(updates: DataFrame) -> DataFrame:
    """The keyed metrics table after applying every batch of the history."""
    return latest_versions(updates)


def metrics_as_of_batch(updates: DataFrame, batch_id: int | Column | None = None) -> DataFrame:
    """The keyed table as it stood after ``batch_id`` (default: the newest batch)."""
    if batch_id is None:
        return latest_versions(updates)
    bound = batch_id if isinstance(batch_id, Column) else F.lit(int(batch_id))
    return latest_versions(updates.where(F.col("batch_id") <= bound))


def history_dedup(updates: DataFrame) -> DataFrame:
    """Distinct rows of the history: a batch written twice counts once."""
    return updates.select(*UPDATE_COLUMNS).distinct()


def batch_row_counts(updates: DataFrame) -> DataFrame:
    """Per batch: distinct rows, rows as written, distinct keys and first write time."""
    per_row = updates.groupBy(*UPDATE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("copies").alias("written_rows"),
        F.count_distinct(*METRIC_KEY).alias("keys"),
        F.min("written_at").alias("first_written_at"),
    )


# Equivalent SQL (DuckDB).

SINK_UPSERT_SQL = """SELECT window_start, window_end, city, events, avg_fare, p95_fare, avg_duration_sec, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, window_end, city
                                   ORDER BY batch_id DESC, written_at DESC) AS rn
      FROM metric_updates)
WHERE rn = 1"""

METRICS_AS_OF_BATCH_SQL = SINK_UPSERT_SQL

HISTORY_DEDUP_SQL = "SELECT DISTINCT * FROM metric_updates"

BATCH_ROW_COUNTS_SQL = """SELECT batch_id, count(*) AS rows, sum(copies)::BIGINT AS written_rows,
       count(DISTINCT (window_start, window_end, city)) AS keys, min(written_at) AS first_written_at
FROM (SELECT *, count(*) AS copies FROM metric_updates GROUP BY ALL)
GROUP BY batch_id"""
