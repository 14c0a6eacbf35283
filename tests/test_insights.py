"""Anomalies, forecasts and driver moves against brute-force versions on made-up inputs."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from fareflow.operators.insights import demand_forecast, driver_recommendation, rate_anomalies

T0 = dt.datetime(2024, 1, 1, 10, 0)
METRICS = "window_start timestamp, city string, events long, avg_fare double"


def _metrics(spark, rows):
    df = spark.createDataFrame(rows, METRICS)
    return df.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        "city", "events", "avg_fare",
        F.lit(1.0).alias("p95_fare"), F.lit(None).cast("double").alias("avg_duration_sec"),
    )


def _series():
    rows = []
    for m in range(120):
        ts = T0 + dt.timedelta(minutes=m)
        rows.append((ts, "A", 10 + (m % 3), 20.0 + (m % 2)))
        rows.append((ts, "B", 5 + (m % 2), 15.0 + (m % 2) * 0.5))
    rows[2 * 90] = (T0 + dt.timedelta(minutes=90), "A", 40, 20.0)  # spike in the second hour
    rows[2 * 100 + 1] = (T0 + dt.timedelta(minutes=100), "B", 5, 45.0)  # fare jump
    return rows


def _brute_anomalies(rows, threshold=3.0, min_minutes=10):
    df = pd.DataFrame(rows, columns=["window_start", "city", "events", "avg_fare"])
    df["hour"] = df.window_start.dt.floor("h")
    flagged = set()
    for (city, hour), group in df.groupby(["city", "hour"]):
        base = df[(df.city == city) & (df.hour == hour - pd.Timedelta(hours=1))]
        if len(base) < min_minutes:
            continue
        for col in ("events", "avg_fare"):
            sd = base[col].std(ddof=1)
            if sd > 0:
                z = (group[col] - base[col].mean()) / sd
                for ts in group.window_start[z.abs() >= threshold]:
                    flagged.add((ts.to_pydatetime(), city))
    return flagged


def test_anomalies_match_brute_force(spark):
    rows = _series()
    got = {(r.window_start, r.city) for r in rate_anomalies(_metrics(spark, rows)).collect()}
    assert got == _brute_anomalies(rows)
    assert (T0 + dt.timedelta(minutes=90), "A") in got and (T0 + dt.timedelta(minutes=100), "B") in got


def test_anomaly_reason_explains(spark):
    rows = _series()
    reasons = {(r.city): r.reason for r in rate_anomalies(_metrics(spark, rows)).collect()}
    assert "events 40 is above" in reasons["A"]
    assert "mean fare" in reasons["B"]


def test_small_groups_are_returned_with_their_size(spark):
    rows = [(T0 + dt.timedelta(minutes=m), "A", 5 + m % 2, 10.0) for m in range(55, 60)] + [(T0 + dt.timedelta(minutes=60), "A", 50, 10.0)]
    assert [r.baseline_minutes for r in rate_anomalies(_metrics(spark, rows)).collect()] == [5]
    rides = [(T0, 1, "Busy"), (T0, 1, "Busy"), (T0, 2, "Quiet")]
    moves = driver_recommendation(spark.createDataFrame(rides, "event_time timestamp, driver_id long, city string")).collect()
    assert [(r.from_city, r.drivers, r.to_city, r.to_drivers) for r in moves] == [("quiet", 1, "busy", 1)]


def test_forecast_extends_an_exact_line(spark):
    rows = [(T0 + dt.timedelta(minutes=m), "A", 2 + m, 10.0) for m in range(30)]
    out = demand_forecast(_metrics(spark, rows), history_minutes=30, horizon_minutes=3).orderBy("window_start").collect()
    assert [r.forecast_events for r in out] == [32.0, 33.0, 34.0]
    assert [r.window_start for r in out] == [T0 + dt.timedelta(minutes=m) for m in (30, 31, 32)]
    assert all(r.lower == r.forecast_events == r.upper for r in out)


def test_forecast_counts_missing_minutes_as_zero(spark):
    rows = [(T0 + dt.timedelta(minutes=m), "A", 6, 10.0) for m in range(0, 10, 2)]
    out = demand_forecast(_metrics(spark, rows), history_minutes=9, horizon_minutes=1).collect()
    assert len(out) == 1 and math.isclose(out[0].forecast_events, 3.33, abs_tol=0.01)


def test_forecast_covers_cities_without_recent_rides(spark):
    rows = [(T0 + dt.timedelta(minutes=m), "A", 6, 10.0) for m in range(120)]
    rows += [(T0 + dt.timedelta(minutes=m), "B", 4, 10.0) for m in range(0, 60, 2)]
    out = demand_forecast(_metrics(spark, rows), history_minutes=60, horizon_minutes=1).collect()
    assert {r.city: r.forecast_events for r in out} == {"A": 6.0, "B": 0.2}


def test_forecast_beats_zero_on_held_out_minutes(spark, data_dir):
    import os

    metrics = spark.read.parquet(os.path.join(data_dir, "sf0.01", "minute_metrics.parquet"))
    cut = metrics.select(F.max("window_start")).first()[0] - dt.timedelta(minutes=15)
    history, held = metrics.where(F.col("window_start") <= cut), metrics.where(F.col("window_start") > cut)
    forecast = demand_forecast(history, history_minutes=60, horizon_minutes=15)
    actual = held.groupBy("city", "window_start").agg(F.sum("events").alias("actual"))
    scored = forecast.join(actual, ["city", "window_start"], "left").fillna(0, ["actual"])
    errors = scored.agg(
        F.avg(F.abs(F.col("forecast_events") - F.col("actual"))).alias("model"), F.avg("actual").alias("zero")
    ).first()
    assert errors.model < errors.zero


def test_driver_moves(spark):
    rows = []
    for d in range(4):
        rows += [(dt.datetime(2024, 1, 1, 8, 5 * d), 100 + d, "Busy")] * 3
    for d in range(4):
        rows.append((dt.datetime(2024, 1, 1, 8, 5 * d), 200 + d, "Quiet "))
    rows.append((dt.datetime(2024, 1, 1, 8, 1), 300, "QUIET"))
    archive = spark.createDataFrame(rows, "event_time timestamp, driver_id long, city string")
    out = [tuple(r) for r in driver_recommendation(archive, min_drivers=3).collect()]
    assert out == [(8, "quiet", "busy", 5, 4, 1.0, 3.0, 200.0)]
