"""Tables that jobs keep over many runs: replaced as a whole, caught up by night, read while written."""

import datetime as dt
import os
import random

import pytest

from fareflow.operators.dashboard import dashboard_refresh
from fareflow.operators.ingest import clean_rides
from fareflow.plans.offset_ledger import not_in_ledger, offset_ranges
from tests.messages import frame, payload

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(map(repr, df.collect()))


def _topic(first, count):
    pick = random.Random(first)
    times = [(NOON + dt.timedelta(minutes=pick.randint(0, 3000))).isoformat() for _ in range(count)]
    return frame([payload(event_time=time, city=pick.choice(["A", "B"]), fare=pick.randint(1, 9)) if at % 7 else b"{bad" for at, time in enumerate(times)], first)


def test_ledger_holds_ranges_not_records(spark, monkeypatch):
    monkeypatch.setattr("fareflow.plans.offset_ledger.BLOCK", 100)
    offsets = [(0, at) for at in range(250) if at not in (7, 120)] + [(1, 5), (1, 5)]
    records = spark.createDataFrame(offsets, "topic_partition int, msg_offset bigint")
    ledger = offset_ranges(records)
    assert ledger.count() == 6
    wanted = [(0, 7), (0, 120), (0, 250), (1, 4), (1, 6), (2, 5)]
    asked = spark.createDataFrame([*offsets, *wanted], records.schema)
    assert sorted(map(tuple, not_in_ledger(asked, ledger).collect())) == wanted
