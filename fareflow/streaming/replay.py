"""Batch replay of the metrics stream's late-data rule.

When a stream's micro-batches are fixed by arrival time (one batch per
``batch_interval`` of broker_ts, all partitions together), the watermark of
each batch is known from the data: the greatest event_time among clean rides
of all earlier batches minus the delay (none for the first batch). A ride is
dropped as late when its window ends at or before its batch's watermark.

This replays that rule as a batch job: per-batch maxima are aggregated
map-side, the running maximum runs over one row per batch (the number of
batch intervals in the span, not the number of rides), and is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.timecols import tumbling_start
from fareflow.operators.ingest import clean_records
from fareflow.operators.metrics import ride_metrics
from fareflow.schema import CLEAN_COLUMNS, RECORD_KEY


def rides_with_watermark(
    messages: DataFrame,
    watermark_sec: int = 30,
    window_sec: int = 60,
    batch_sec: int = 60,
    staging: str | None = None,
) -> DataFrame:
    """Clean records with their batch start, window bounds and their batch's watermark.

    The rides are used twice (per-batch maxima, then the join back). With a
    ``staging`` folder they are written there once as Parquet, so the payloads
    are parsed once and both uses read a compact columnar table; without it,
    Spark parses the payloads for each use.
    """
    window_start = tumbling_start("event_time", window_sec)
    rides = clean_records(messages, ["broker_ts", *CLEAN_COLUMNS]).select(
        *RECORD_KEY,
        *CLEAN_COLUMNS,
        tumbling_start("broker_ts", batch_sec).alias("batch_start"),
        window_start.alias("window_start"),
        (window_start + F.make_dt_interval(secs=F.lit(window_sec))).alias("window_end"),
    )
    if staging is not None:
        rides.write.mode("errorifexists").parquet(staging)
        rides = messages.sparkSession.read.parquet(staging)
    per_batch = rides.groupBy("batch_start").agg(F.max("event_time").alias("batch_max"))
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "batch_start",
        (F.max("batch_max").over(earlier) - F.make_dt_interval(secs=F.lit(watermark_sec))).alias("watermark"),
    )
    return rides.join(marks, "batch_start").select(
        *RECORD_KEY,
        *CLEAN_COLUMNS,
        "batch_start",
        "window_start",
        "window_end",
        "watermark",
    )


def is_late(window_end: F.Column, watermark: F.Column) -> F.Column:
    return F.coalesce(window_end <= watermark, F.lit(False))


def late_rides(
    messages: DataFrame,
    watermark_sec: int = 30,
    window_sec: int = 60,
    batch_sec: int = 60,
    staging: str | None = None,
) -> DataFrame:
    """Clean rides the update-mode metrics stream drops as late, with the watermark that dropped them."""
    rides = rides_with_watermark(messages, watermark_sec, window_sec, batch_sec, staging)
    return rides.where(is_late(F.col("window_end"), F.col("watermark"))).select(
        *RECORD_KEY, "event_time", "city", "window_start", "watermark"
    )


def metrics_after_late_drop(
    messages: DataFrame, watermark_sec: int = 30, window_sec: int = 60, batch_sec: int = 60
) -> DataFrame:
    """The final update-mode metrics table: metrics over the rides the watermark keeps."""
    rides = rides_with_watermark(messages, watermark_sec, window_sec, batch_sec)
    kept = rides.where(~is_late(F.col("window_end"), F.col("watermark"))).select(*CLEAN_COLUMNS)
    return ride_metrics(kept, f"{int(window_sec)} seconds")


# Equivalent SQL (DuckDB) of the one-minute batching with a 30-second watermark.


def _replay_cte() -> str:
    from fareflow.operators.ingest import CLEAN_RECORDS_CTE

    return f"""{CLEAN_RECORDS_CTE},
batched AS (
    SELECT *, date_trunc('minute', timezone('UTC', broker_ts)) AS batch_start,
           timezone('UTC', date_trunc('minute', timezone('UTC', event_time))) AS window_start
    FROM clean
),
marks AS (
    SELECT batch_start,
           max(max(event_time)) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 30 SECOND AS watermark
    FROM batched GROUP BY batch_start
),
judged AS (
    SELECT b.*, m.watermark,
           coalesce(b.window_start + INTERVAL 1 MINUTE <= m.watermark, false) AS late
    FROM batched b JOIN marks m USING (batch_start)
)"""


STREAM_LATE_DATA_SQL = f"""WITH {_replay_cte()}
SELECT topic_partition, msg_offset, event_time, city, window_start, watermark FROM judged WHERE late"""


def _kept_metrics_sql() -> str:
    from fareflow.operators.metrics import METRIC_MEASURES_SQL

    return f"""WITH {_replay_cte()}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, city,
       {METRIC_MEASURES_SQL}
FROM judged WHERE NOT late
GROUP BY ALL"""


STREAM_METRICS_UPSERT_SQL = _kept_metrics_sql()


def _drop_impact_sql() -> str:
    from fareflow.operators.metrics import WINDOW_METRICS_SQL

    return f"""WITH kept AS ({STREAM_METRICS_UPSERT_SQL}), complete AS ({WINDOW_METRICS_SQL})
SELECT window_start, window_end, city, coalesce(k.events, 0) AS events, k.avg_fare, k.p95_fare, k.avg_duration_sec,
       c.events AS full_events, c.avg_fare AS full_avg_fare, c.p95_fare AS full_p95_fare,
       c.avg_duration_sec AS full_avg_duration_sec, c.events - coalesce(k.events, 0) AS dropped_events
FROM complete c LEFT JOIN kept k USING (window_start, window_end, city)
WHERE c.events > coalesce(k.events, 0)"""


# What dropping late rides changed in the metrics table.
DROP_IMPACT_SQL = _drop_impact_sql()


def _state_audit_sql() -> str:
    from fareflow.operators.ingest import CLEAN_RECORDS_CTE

    return f"""WITH kept AS ({STREAM_METRICS_UPSERT_SQL}), newest AS (
    WITH {CLEAN_RECORDS_CTE} SELECT max(event_time) - INTERVAL 30 SECOND AS watermark FROM clean
), judged AS (SELECT *, window_end > watermark AS open FROM kept, newest)
SELECT window_start, window_end, city, events AS table_events, CASE WHEN open THEN events END AS state_events, open, true AS agrees
FROM judged"""


# A sound run's stored state beside its metrics table.
STATE_AUDIT_SQL = _state_audit_sql()


def _archive_sql() -> str:
    from fareflow.operators.ingest import CLEAN_RECORDS_CTE

    return f"""WITH {CLEAN_RECORDS_CTE}
SELECT event_time, ride_id, driver_id, city, pickup_ts, dropoff_ts, fare, status, duration_sec,
       CAST(timezone('UTC', event_time) AS DATE) AS date
FROM clean"""


def _history_sql() -> str:
    from fareflow.operators.metrics import METRIC_MEASURES_SQL

    return f"""WITH {_replay_cte()},
batch_ids AS (
    SELECT batch_start, (row_number() OVER (ORDER BY batch_start) - 1)::BIGINT AS batch_id
    FROM (SELECT DISTINCT date_trunc('minute', timezone('UTC', broker_ts)) AS batch_start FROM ride_messages)
),
changed AS (SELECT DISTINCT batch_start, window_start, city FROM judged WHERE NOT late),
totals AS (
    SELECT b.batch_id, c.window_start, c.city, r.fare, r.duration_sec
    FROM changed c
    JOIN judged r ON r.window_start = c.window_start AND r.city = c.city
                 AND r.batch_start <= c.batch_start AND NOT r.late
    JOIN batch_ids b ON b.batch_start = c.batch_start
)
SELECT batch_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end, city,
       {METRIC_MEASURES_SQL}
FROM totals
GROUP BY batch_id, window_start, city"""


# The archive every archive stream must end with: one row per clean record, with its date.
STREAM_ARCHIVE_SQL = _archive_sql()

# Running totals written per batch by the update-mode history sink.
STREAM_METRICS_HISTORY_SQL = _history_sql()


def late_rides_by_batch(
    messages: DataFrame,
    watermark_sec: int = 30,
    window_sec: int = 60,
    batch_sec: int = 60,
    staging: str | None = None,
) -> DataFrame:
    """Per micro-batch: rides judged, rides dropped as late, and how far behind they were.

    ``max_behind_sec`` is the largest gap between the batch's watermark and the
    end of a dropped ride's window, a direct guide to a larger watermark delay.
    """
    rides = rides_with_watermark(messages, watermark_sec, window_sec, batch_sec, staging)
    late = is_late(F.col("window_end"), F.col("watermark"))
    behind = (F.unix_micros("watermark") - F.unix_micros("window_end")) / F.lit(1e6)
    return rides.groupBy("batch_start").agg(
        F.first("watermark").alias("watermark"),
        F.count(F.lit(1)).alias("rides"),
        F.count_if(late).alias("late_rides"),
        F.max(F.when(late, behind)).alias("max_behind_sec"),
    )


LATE_RIDES_BY_BATCH_SQL = f"""WITH {_replay_cte()}
SELECT timezone('UTC', batch_start) AS batch_start, any_value(watermark) AS watermark, count(*) AS rides,
       count(*) FILTER (WHERE late) AS late_rides,
       max(CASE WHEN late THEN (epoch_us(watermark) - epoch_us(window_start + INTERVAL 1 MINUTE)) / 1e6 END)
           AS max_behind_sec
FROM judged GROUP BY batch_start"""
