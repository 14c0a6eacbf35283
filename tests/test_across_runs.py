"""What later runs, late files and failures do to stored tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fareflow.functions.payload import parse_instant, parse_payload
from fareflow.plans import compaction
from fareflow.schema import CLEAN_SCHEMA

NOON = dt.datetime(2026, 3, 1, 12, 0, 5)


def _rides(spark, *rows):
    """Archived rides made up for the test: (day offset, fare)."""
    full = [(NOON + dt.timedelta(days=d), 1, 1, "Aville", None, None, fare, "completed", None) for d, fare in rows]
    return spark.createDataFrame(full, CLEAN_SCHEMA)


def test_an_empty_day_is_compacted_to_no_rows(spark, scratch):
    source, target = os.path.join(scratch, "archive"), os.path.join(scratch, "compacted")
    _rides(spark, (0, 1.0)).withColumn("date", F.to_date("event_time")).write.parquet(source)
    compaction.compact_day(spark, source, target, "2026-02-01")
    assert compaction.read_compacted(spark, target, "2026-02-01").collect() == []


def test_times_and_quotes(spark):
    texts = ["2026-03-01T12:00:05.123456789Z", "2026-03-01T12:00Z", "2026-03-01T14:00:05+02:00", "2026-03-01T12:00:05"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant(F.col("t")).cast("string").alias("t"))
    assert [r.t for r in frame.collect()] == ["2026-03-01 12:00:05.123456", "2026-03-01 12:00:00", "2026-03-01 12:00:05", None]
    single = spark.createDataFrame([("{'ride_id': 7}",)], "t string").select(parse_payload(F.col("t")).alias("p"))
    assert single.first().p.ride_id is None
