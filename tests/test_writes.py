"""Compaction, the keyed metrics table and published messages."""

import datetime as dt
import json
import os

import pytest

from fareflow.operators import publish
from fareflow.plans import compaction
from fareflow.plans.history_store import store_history
from fareflow.sources.tables import table_path
from fareflow.streaming import pipeline


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def archive_path(data_dir):
    return table_path(os.path.join(data_dir, "sf0.001"), "ride_archive")


def test_compact_day_leaves_other_days(spark, scratch, archive_path):
    target = os.path.join(scratch, "compacted")
    compaction.compact_day(spark, archive_path, target, "2026-02-26", files=2)
    before = _multiset(compaction.read_compacted(spark, target, "2026-02-26"))
    compaction.compact_day(spark, archive_path, target, "2026-02-27", files=2)
    assert _multiset(compaction.read_compacted(spark, target, "2026-02-26")) == before


def test_compaction_refuses_its_own_source(spark, archive_path):
    with pytest.raises(ValueError):
        compaction.compact_day(spark, archive_path, archive_path, "2026-02-27")


def _metric_rows(spark, events):
    return spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 1), "NYC", events, 1.0, 2.0, None)],
        "window_start timestamp, window_end timestamp, city string, events long, avg_fare double, p95_fare double, avg_duration_sec double",
    )


def test_settings_hold_until_a_query_has_its_sources(spark):
    """A stand-in for a query that is still setting up its sources when its start returns."""
    key, seen = "spark.sql.streaming.noDataMicroBatches.enabled", []

    class Query:
        isActive = True

        @property
        def status(self):
            seen.append(spark.conf.get(key))
            return {"message": "Initializing sources" if len(seen) < 3 else "Waiting for data to arrive"}

    before = spark.conf.get(key)
    pipeline.with_settings(spark, {key: "false"}, Query)
    assert seen == ["false"] * 3
    assert spark.conf.get(key) == before == "true"


def test_history_store_replaces_replayed_batches(spark, scratch, data_dir):
    updates = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "metric_updates")).where("batch_id < 20")
    folder = os.path.join(scratch, "history")
    first = _multiset(store_history(spark, updates, folder))
    again = _multiset(store_history(spark, updates.where("batch_id = 3"), folder))
    assert first == again == _multiset(updates.distinct())


def test_published_messages_follow_the_wire_format(spark, data_dir):
    archive = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "ride_archive"))
    message = json.loads(publish.encode_rides(archive.limit(1)).collect()[0].value)
    assert set(message) <= {"event_time", "ride_id", "driver_id", "city", "pickup_ts", "dropoff_ts", "fare", "status"}
    assert message["event_time"].endswith("+00:00") and len(message["event_time"]) == 32


def test_round_trip_is_exact(spark, data_dir):
    archive = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "ride_archive"))
    original = archive.drop("date").drop("duration_sec")
    back = publish.publish_roundtrip(archive).drop("duration_sec")
    assert _multiset(back) == _multiset(original)
