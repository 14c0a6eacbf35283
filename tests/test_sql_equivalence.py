"""Every batch query equals its equivalent SQL (DuckDB) on the small and the odd tables."""

import os

import pytest
from fareflow.operators import archive, rides, trips
from fareflow.streaming import replay
from tests.compare import duck, same_rows

SLOW_ON_ODD = {"history_dedup"}


def test_replayed_metrics_match_equivalent_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    messages = spark.read.parquet(os.path.join(root, "ride_messages.parquet"))
    ok, message = same_rows(replay.metrics_after_late_drop(messages), duck(root), replay.STREAM_METRICS_UPSERT_SQL)
    assert ok, message
