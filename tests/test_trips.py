"""Trips as intervals against pairwise and second-by-second counts; rolled-up reports against the rides."""

import datetime as dt
import math
import random

from fareflow.operators.history_report import history_report, minute_summaries
from fareflow.operators.trips import driver_conflicts, driver_utilization
from fareflow.schema import ARCHIVE_SCHEMA

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rides(spark, seed, count, span=60):
    pick, rows = random.Random(seed), []
    for at in range(count):
        begin = pick.choice([None, *range(span)] if at % 9 == 0 else range(span))
        pickup = None if begin is None else START + dt.timedelta(seconds=begin, microseconds=pick.choice([0, 1]))
        dropoff = None if begin is None else pickup + dt.timedelta(seconds=pick.randint(-2, 9))
        city, driver = pick.choice(["Aville", " AVILLE", "B", "Cé", "Cé", "", " "]), pick.choice([1, 2, 3, None])
        rows.append((START, pick.choice([None, 1, 2]), driver, city, pickup, dropoff, 1.0, "completed", None, START.date()))
    return spark.createDataFrame([*rows, *rows[:9]], ARCHIVE_SCHEMA), rows


def test_conflicts_match_all_pairs(spark):
    rides, rows = _rides(spark, 1, 300)
    fold = {"Aville": "aville", " AVILLE": "aville", "B": "b", "Cé": "cé", "Cé": "cé"}
    trips = {(r[2], r[1], fold[r[3]], r[4], r[5]) for r in rows if r[2] and r[3].strip() and r[4] and r[5] > r[4]}
    wanted = {}
    for a in trips:
        number = sum(a[0] == b[0] and a[2] != b[2] and a[3] < b[4] and b[3] < a[4] for b in trips)
        if number:
            wanted[a] = number
    found = driver_conflicts(rides).collect()
    assert {(r.driver_id, r.ride_id, r.place, r.pickup_ts.astimezone(dt.timezone.utc), r.dropoff_ts.astimezone(dt.timezone.utc)): r.conflicts for r in found} == wanted
    assert len(found) == len(wanted) > 50


def test_utilization_matches_a_count_of_busy_time(spark):
    rides, rows = _rides(spark, 2, 40, span=400)
    wanted = {}
    for driver in (1, 2, 3):
        trips = [(r[4], r[5]) for r in rows if r[2] == driver and r[4] and r[5] > r[4]]
        edges = sorted({edge for trip in trips for edge in trip})
        busy = sum((b - a).total_seconds() for a, b in zip(edges, edges[1:]) if any(s <= a and b <= e for s, e in trips))
        wanted[driver] = (len({r for r in rows if r[2] == driver and r[4] and r[5] > r[4]}), round(busy, 6), (edges[-1] - edges[0]).total_seconds())
    found = driver_utilization(rides).collect()
    assert {r.driver_id: (r.trips, round(r.busy_sec, 6), r.span_sec) for r in found} == wanted
    assert all(0 < r.utilization <= 1 for r in found)


def test_reports_from_summaries(spark):
    pick = random.Random(3)
    rows = []
    for _ in range(20000):
        time = START + dt.timedelta(minutes=pick.randint(0, 1500))
        seconds = pick.choice([None, float(pick.randint(0, 900))])
        rows.append((time, None, None, pick.choice("AAAB"), None, None, round(pick.lognormvariate(2, 1), 2), None, seconds, time.date()))
    summaries = minute_summaries(spark.createDataFrame(rows, ARCHIVE_SCHEMA))
    found = history_report(summaries).collect()
    for level in ("hour_city", "day_city", "hour", "day"):
        groups = {}
        for row in rows:
            start = row[0].replace(minute=0) if "hour" in level else row[0].replace(hour=0, minute=0)
            groups.setdefault((start, row[3] if "city" in level else None), []).append(row)
        own = {(r.period_start.astimezone(dt.timezone.utc), r.city): r for r in found if r.level == level}
        assert set(own) == set(groups)
        for key, rides in groups.items():
            row, fares = own[key], sorted(r[6] for r in rides)
            known = [r[8] for r in rides if r[8] is not None]
            assert row.rides == len(rides) and abs(row.revenue - sum(fares)) < 0.006
            assert abs(row.avg_fare - sum(fares) / len(fares)) < 0.00501
            assert (row.avg_duration_sec is None) == (not known) and (not known or abs(row.avg_duration_sec - sum(known) / len(known)) < 0.00501)
            ranks = [at for at, fare in enumerate(fares, 1) if fare == row.p95_fare]
            wanted = math.ceil(0.95 * len(fares))
            assert min(abs(rank - wanted) for rank in ranks) <= math.ceil(len(fares) / 100)
