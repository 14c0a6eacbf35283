"""Cleaning rules on hand-written dirty payloads (all made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareflow.functions.payload import is_json_object, parse_instant, parse_payload
from fareflow.operators.ingest import clean_records, parse_payloads, rejected_messages
from tests.messages import MISSING, frame, payload, to_df

UTC = dt.timezone.utc

CASES = [
    ("unchanged", payload(), {"duration_sec": 1.0}),
    ("offset event time", payload(event_time="2024-01-01T02:00:10+02:00"),
     {"event_time": dt.datetime(2024, 1, 1, 0, 0, 10)}),
    ("zulu event time", payload(event_time="2024-01-01T00:00:10Z"), {"event_time": dt.datetime(2024, 1, 1, 0, 0, 10)}),
    ("no dropoff", payload(dropoff_ts=MISSING), {"dropoff_ts": None, "duration_sec": None}),
    ("junk pickup", payload(pickup_ts="junk"), {"pickup_ts": None, "duration_sec": None}),
    ("swapped trip bounds", payload(pickup_ts="2024-01-01T00:00:01.100000+00:00",
                                    dropoff_ts="2024-01-01T00:00:00.900000+00:00"), {"duration_sec": -1.0}),
    ("text ride id", payload(ride_id="x"), {"ride_id": None}),
    ("extra key", payload(surge_multiplier=1.4), {"ride_id": 1}),
    ("empty city, negative fare", payload(city="", fare=-1), {"city": "", "fare": -1.0}),
    ("integer fare", payload(fare=12), {"fare": 12.0}),
    ("decomposed city kept as sent", payload(city="Lac-Béryl"), {"city": "Lac-Béryl"}),
]

DROPPED = [
    ("junk event time", payload(event_time="junk"), "bad_event_time"),
    ("event time without zone", payload(event_time="2024-01-01T00:00:10"), "bad_event_time"),
    ("epoch event time", payload(event_time=1704067210), "bad_event_time"),
    ("null city", payload(city=None), "no_city"),
    ("missing city", payload(city=MISSING), "no_city"),
    ("quoted fare", payload(fare="12.5"), "bad_fare"),
    ("quoted NaN fare", payload(fare="NaN"), "bad_fare"),
    ("truncated", payload()[:40], "not_json"),
    ("not json", b"{bad", "not_json"),
    ("json array", b"[]", "not_json"),
    ("json null", b"null", "not_json"),
    ("empty", b"", "no_payload"),
    ("null", None, "no_payload"),
]


@pytest.mark.parametrize("name,value,expected", CASES, ids=[c[0] for c in CASES])
def test_kept_payloads(spark, name, value, expected):
    rows = clean_records(to_df(spark, frame([value]))).collect()
    assert len(rows) == 1, name
    row = rows[0].asDict()
    for key, want in expected.items():
        assert row[key] == want, (name, key, row[key])


@pytest.mark.parametrize("name,value,reason", DROPPED, ids=[c[0] for c in DROPPED])
def test_dropped_payloads_are_quarantined(spark, name, value, reason):
    messages = to_df(spark, frame([value]))
    assert clean_records(messages).count() == 0
    rejected = rejected_messages(messages).collect()
    assert [r.reason for r in rejected] == [reason]


def test_invalid_utf8_becomes_replacement_characters(spark):
    value = b'{"event_time": "2024-01-01T00:00:10Z", "city": "\xff\xfeNYC", "fare": 3.0}'
    rows = clean_records(to_df(spark, frame([value]))).collect()
    assert [r.city for r in rows] == ["��NYC"]


def test_landing_copies_count_once_and_retries_count_twice(spark):
    copy = frame([payload()], start_offset=5)
    retry = frame([payload()], start_offset=6)
    import pandas as pd

    messages = to_df(spark, pd.concat([copy, copy, retry], ignore_index=True))
    assert clean_records(messages).count() == 2
    assert parse_payloads(messages).count() == 2


def test_raw_fields_stay_text(spark):
    messages = to_df(spark, frame([payload(event_time=1704067210, fare=7)]))
    row = parse_payloads(messages).collect()[0]
    assert row.event_time == "1704067210"
    assert row.fare == 7.0


def test_only_text_counts_as_text_and_nothing_follows_the_object(spark):
    """Payloads made up for the test: (payload, city, fare, whether it is one JSON object)."""
    cases = [
        ('{"city": "A", "fare": 1}', "A", 1.0, True),
        ('{"city": 5, "fare": 1}', None, 1.0, True),
        ('{"city": {"a": 1}, "fare": 1} \n', None, 1.0, True),
        ('{"city": null, "fare": "1"}', None, None, True),
        ('{"city": "A", "fare": 1} xyz', None, None, False),
        ('{"city": "A", "fare": 1}{"city": "B"}', None, None, False),
        ('{"city": "A", "fare": 1},{"city": "B"}', None, None, False),
        ('{"city": "A", "fare": 1}]', None, None, False),
        ("[]", None, None, False),
        ("", None, None, False),
        (None, None, None, False),
    ]
    frame = spark.createDataFrame([(case[0],) for case in cases], "text string")
    parsed = frame.select("text", parse_payload(F.col("text")).alias("p"), F.coalesce(is_json_object(F.col("text")), F.lit(False)).alias("one"))
    assert [(r.text, r.p and r.p.city, r.p and r.p.fare, r.one) for r in parsed.collect()] == cases


def test_zones_of_whole_hours(spark):
    times = {"2024-01-01T10:00:00+05": "2024-01-01 05:00:00", "2024-01-01T10:00-03": "2024-01-01 13:00:00", "2024-01-01": None, "2024-01-01T10:00:00": None}
    frame = spark.createDataFrame([(text,) for text in times], "text string")
    assert {r.text: r.time for r in frame.select("text", parse_instant(F.col("text")).cast("string").alias("time")).collect()} == times
