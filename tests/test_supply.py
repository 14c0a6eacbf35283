"""Driver bases, prices and payload keys against plain counts over small rows that the tests make up."""

import datetime as dt
import json
import random

from fareflow.operators.ingest import payload_schema_drift
from fareflow.operators.supply import daily_drivers, driver_retention, dynamic_pricing
from tests.messages import frame, to_df

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
RIDE = "event_time timestamp, city string, driver_id bigint"


def test_retention_counts_the_week_before(spark):
    pick = random.Random(1)
    rows = [(START + dt.timedelta(days=pick.choice([0, 1, 2, 6, 7, 8, 9, 20])), pick.choice(["A", "a", ""]), pick.choice([None, *range(9)])) for _ in range(90)]
    active = {(time.date(), city, driver) for time, city, driver in rows if driver is not None}
    wanted = {}
    for day in {day for day, _, _ in active}:
        for city in ("A", "a", ""):
            today = {d for at, c, d in active if c == city and at == day}
            before = {d for at, c, d in active if c == city and 1 <= (day - at).days <= 7}
            if today | before:
                wanted[day, city] = (len(today), len(today - before), len(today & before), len(before - today))
    found = driver_retention(daily_drivers(spark.createDataFrame(rows + rows[:9], RIDE))).collect()
    assert {(r.day, r.city): (r.active, r.gained, r.kept, r.lost) for r in found} == wanted
    assert len(found) == len(wanted)


def test_retention_of_many_drivers_is_close(spark):
    first = spark.range(60000).selectExpr("timestamp'2024-01-01 10:00:00Z' AS event_time", "'A' AS city", "id AS driver_id")
    second = spark.range(40000, 90000).selectExpr("timestamp'2024-01-02 10:00:00Z' AS event_time", "'A' AS city", "id AS driver_id")
    row = driver_retention(daily_drivers(first.union(second))).where("day = '2024-01-02'").first()
    assert row.active == 50000
    for found, exact in ((row.kept, 20000), (row.gained, 30000), (row.lost, 40000)):
        assert abs(found - exact) <= 0.03 * 90000


def test_retention_without_rides(spark):
    assert driver_retention(daily_drivers(spark.createDataFrame([], RIDE))).collect() == []


def _price(spark, rides, archive):
    found = dynamic_pricing(spark.createDataFrame(rides, RIDE), spark.createDataFrame(archive, RIDE)).collect()
    return {(r.moment.astimezone(dt.timezone.utc), r.place): r for r in found}


def test_more_rides_never_lower_a_price(spark):
    day = dt.timedelta(days=1)
    archive = [(START + dt.timedelta(minutes=35), "Aville", driver) for driver in (1, 2)]
    last = 1.0
    for count in (1, 2, 4, 8, 30):
        rides = [(START + day + dt.timedelta(minutes=31), city, 1) for city in ["Aville", " AVILLE"] * count]
        prices = _price(spark, [*rides, (START + day, "New", None), (START + day, " ", 1)], archive)
        row = prices[START + day + dt.timedelta(minutes=40), "aville"]
        assert (row.rides, row.drivers, row.usual, row.pressure) == (2 * count, 1, 1.0, 2.0 * count)
        assert last <= row.multiplier == min(1 + 0.5 * (2 * count - 1), 3.0)
        last = row.multiplier
    assert {place for _, place in prices} == {"aville", "new"}
    unknown = prices[START + day + dt.timedelta(minutes=10), "new"]
    assert (unknown.rides, unknown.drivers, unknown.usual, unknown.multiplier) == (1, 0, None, 1.0)
    # Every half hour that holds a ride has its price: three overlapping ones for each place.
    assert len(prices) == 6


def test_payload_keys_and_types(spark, scratch):
    objects = [{"city": "A", "fare": 1, "x.y": [1]}, {"city": None, "fare": "2", "é": {"city": 1}}, {}, {"CITY": True, "fare": 2.5}]
    values = [*[json.dumps(one).encode() for one in objects], b"[]", b"null", b'{"city": ', b"", None]
    landed = to_df(spark, frame(values))
    rows = payload_schema_drift(landed.union(landed), f"{scratch}/keys").collect()
    assert {(r.key, r.type): (r.records, r.share, r.expected) for r in rows} == {
        ("city", "string"): (1, 0.25, True),
        ("city", "null"): (1, 0.25, True),
        ("CITY", "boolean"): (1, 0.25, False),
        ("fare", "number"): (2, 0.5, True),
        ("fare", "string"): (1, 0.25, False),
        ("x.y", "array"): (1, 0.25, False),
        ("é", "object"): (1, 0.25, False),
    }


def test_records_with_the_same_payload_keys_are_told_apart_by_one_hash(spark, scratch):
    landed = to_df(spark, frame([json.dumps({"city": "A", "fare": fare}).encode() for fare in range(30)]))
    assert {r.records for r in payload_schema_drift(landed, f"{scratch}/keys").collect()} == {30}
    assert spark.read.parquet(f"{scratch}/keys/objects").select("form").distinct().count() == 1


def test_payload_keys_without_objects(spark, scratch):
    assert payload_schema_drift(to_df(spark, frame([b"[]", None])), f"{scratch}/keys").collect() == []
