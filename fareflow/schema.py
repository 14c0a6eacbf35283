"""Schemas and column lists of the ride data model.

* ride message: the eight JSON payload fields, all nullable, read by a declared schema;
* clean ride: nine typed columns, ``event_time``, ``city`` and ``fare`` never NULL;
* archive row: a clean ride plus its UTC ``date`` partition;
* metrics row: one per (window_start, window_end, city).
"""

from __future__ import annotations

from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType(), True),
        T.StructField("ride_id", T.LongType(), True),
        T.StructField("driver_id", T.LongType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("pickup_ts", T.StringType(), True),
        T.StructField("dropoff_ts", T.StringType(), True),
        T.StructField("fare", T.DoubleType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

PAYLOAD_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]

RECORD_KEY = ["topic_partition", "msg_offset"]

CLEAN_COLUMNS = [
    "event_time",
    "ride_id",
    "driver_id",
    "city",
    "pickup_ts",
    "dropoff_ts",
    "fare",
    "status",
    "duration_sec",
]

ARCHIVE_COLUMNS = CLEAN_COLUMNS + ["date"]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("ride_id", T.LongType(), True),
        T.StructField("driver_id", T.LongType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("pickup_ts", T.TimestampType(), True),
        T.StructField("dropoff_ts", T.TimestampType(), True),
        T.StructField("fare", T.DoubleType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("duration_sec", T.DoubleType(), True),
    ]
)

ARCHIVE_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("date", T.DateType(), True)])

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

METRIC_KEY = ["window_start", "window_end", "city"]

METRIC_VALUES = ["events", "avg_fare", "p95_fare", "avg_duration_sec"]

METRIC_COLUMNS = METRIC_KEY + METRIC_VALUES

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("events", T.LongType(), True),
        T.StructField("avg_fare", T.DoubleType(), True),
        T.StructField("p95_fare", T.DoubleType(), True),
        T.StructField("avg_duration_sec", T.DoubleType(), True),
    ]
)

UPDATE_COLUMNS = ["batch_id"] + METRIC_COLUMNS + ["written_at"]

UPDATES_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType(), True)]
    + METRICS_SCHEMA.fields
    + [T.StructField("written_at", T.TimestampType(), True)]
)

# The declared fields plus optional keys some producers add; cleaning ignores them.
EXTENDED_PAYLOAD_SCHEMA = T.StructType(
    PAYLOAD_SCHEMA.fields
    + [
        T.StructField("surge_multiplier", T.DoubleType(), True),
        T.StructField("app_version", T.StringType(), True),
    ]
)
