"""Cleaning equals a plain-Python implementation of the rules on random payloads (made up for the test)."""

import datetime as dt
import json
import random
import re

from fareflow.operators.ingest import clean_records
from tests.messages import frame, to_df

UTC = dt.timezone.utc
ISO_ZONED = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")
MISSING = object()


def _instant(value):
    if not isinstance(value, str) or not ISO_ZONED.fullmatch(value):
        return None
    try:
        parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    except ValueError:
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None)


def _integer(value):
    ok = isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
    return value if ok else None


def _number(value):
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def _text(value):
    return value if isinstance(value, str) else None


def expected_ride(payload: dict):
    event_time, city, fare = _instant(payload.get("event_time")), _text(payload.get("city")), _number(payload.get("fare"))
    if event_time is None or city is None or fare is None:
        return None
    pickup, dropoff = _instant(payload.get("pickup_ts")), _instant(payload.get("dropoff_ts"))
    duration = None if pickup is None or dropoff is None else float(
        (dropoff.replace(microsecond=0) - dt.datetime(1970, 1, 1)).total_seconds()
        - (pickup.replace(microsecond=0) - dt.datetime(1970, 1, 1)).total_seconds()
    )
    return (
        event_time, _integer(payload.get("ride_id")), _integer(payload.get("driver_id")), city,
        pickup, dropoff, fare, _text(payload.get("status")), duration,
    )


TIMES = [
    "2026-03-01T23:00:00.035048+00:00", "2026-03-01T23:00:00Z", "2026-03-01T23:00:00.5Z",
    "2026-03-02T01:01:33.893153+02:00", "2026-03-01T18:00:00-05:00", "2026-03-02T04:30:00.1+05:30",
    "2026-03-01T23:00:00", "2026-03-01 23:00:00+00:00", "2026-02-30T00:00:00Z", "junk", "", 1772406000,
    None, MISSING,
]
CITIES = ["Harborview", "HARBORVIEW", "Harborview ", "", "Lac-Béryl", "São Corvo", None, MISSING]
FARES = [12.5, 3, 0, -4.25, 9999.99, 1e-3, "12.5", "NaN", True, None, MISSING]
IDS = [1000007018461, 7, -1, "R-17", "123", 5.5, False, None, MISSING]
STATUSES = ["completed", "Cancelled", "ACTIVE", None, MISSING]


def _payloads(count: int, seed: int = 11):
    rng = random.Random(seed)
    for _ in range(count):
        body = {
            "event_time": rng.choice(TIMES), "ride_id": rng.choice(IDS), "driver_id": rng.choice(IDS),
            "city": rng.choice(CITIES), "pickup_ts": rng.choice(TIMES), "dropoff_ts": rng.choice(TIMES),
            "fare": rng.choice(FARES), "status": rng.choice(STATUSES),
        }
        if rng.random() < 0.2:
            body["note"] = "x" * rng.randint(0, 300)
        yield {k: v for k, v in body.items() if v is not MISSING}


def test_cleaning_matches_brute_force(spark):
    payloads = list(_payloads(600))
    values = [json.dumps(p).encode() for p in payloads]
    rows = clean_records(to_df(spark, frame(values))).collect()
    got = {r.msg_offset: tuple(r[c] for c in (
        "event_time", "ride_id", "driver_id", "city", "pickup_ts", "dropoff_ts", "fare", "status", "duration_sec"
    )) for r in rows}
    want = {i: ride for i, p in enumerate(payloads) if (ride := expected_ride(p)) is not None}
    assert set(got) == set(want)
    for offset, ride in want.items():
        assert got[offset] == ride, (payloads[offset], got[offset], ride)
    assert 50 < len(want) < 550
