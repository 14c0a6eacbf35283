"""Dashboard operators on the five-row metrics example."""

import datetime as dt

import pytest

from fareflow.operators import dashboard as d

ROWS = [
    (dt.datetime(2024, 1, 1, 23, 57), "NYC", 10, 20.0, 30.0, 600.0),
    (dt.datetime(2024, 1, 1, 23, 58), "NYC", 20, 10.0, 20.0, 300.0),
    (dt.datetime(2024, 1, 1, 23, 58), "SF", 4, 30.0, 40.0, None),
    (dt.datetime(2024, 1, 2, 0, 1), "Austin", 2, 40.0, 45.0, None),
    (dt.datetime(2024, 1, 2, 0, 1), "NYC", 60, 10.0, 15.0, 900.0),
]
AS_OF = "2024-01-02 00:02:00"


@pytest.fixture(scope="module")
def metrics(spark):
    from pyspark.sql import functions as F

    rows = [(ws, c, e, a, p, dur) for ws, c, e, a, p, dur in ROWS]
    df = spark.createDataFrame(
        rows, "window_start timestamp, city string, events long, avg_fare double, p95_fare double, avg_duration_sec double"
    )
    return df.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        "city", "events", "avg_fare", "p95_fare", "avg_duration_sec",
    )


def test_lookback_bounds(metrics):
    assert d.lookback(metrics, AS_OF, 5).count() == 5
    assert d.lookback(metrics, "2024-01-02 00:02:01", 5).count() == 4


def test_lookback_never_shrinks_with_more_minutes(metrics):
    counts = [d.lookback(metrics, AS_OF, m).count() for m in (1, 3, 5, 60, 240)]
    assert counts == sorted(counts)


def test_minutes_out_of_range(metrics):
    with pytest.raises(ValueError):
        d.lookback(metrics, AS_OF, 0)


def test_latest_kpis(metrics):
    row = d.latest_kpis(d.dashboard_view(metrics, AS_OF, 5)).collect()
    assert [(r.total_events, r.active_cities, r.avg_fare, r.p95_fare, r.avg_duration_sec) for r in row] == [
        (62, 2, 25.0, 30.0, 900.0)
    ]


def test_latest_kpis_for_one_city(metrics):
    row = d.latest_kpis(d.dashboard_view(metrics, AS_OF, 5, ["SF"])).collect()
    assert [(r.window_start, r.total_events, r.active_cities, r.avg_fare, r.p95_fare, r.avg_duration_sec) for r in row] == [
        (dt.datetime(2024, 1, 1, 23, 58), 4, 1, 30.0, 40.0, None)
    ]


def test_latest_kpis_of_empty_view(metrics):
    assert d.latest_kpis(d.dashboard_view(metrics, AS_OF, 5, ["Nowhere"])).count() == 0


def test_rolling_mean_counts_rows(metrics):
    rows = d.event_rate_smoothed(d.dashboard_view(metrics, AS_OF, 5, ["NYC"]), win=2).orderBy("window_start").collect()
    assert [r.events_smoothed for r in rows] == [10.0, 15.0, 40.0]


def test_duration_by_city(metrics):
    rows = d.duration_by_city(d.dashboard_view(metrics, AS_OF, 5)).orderBy("position").collect()
    assert [(r.city, r.avg_duration_sec, r.position) for r in rows] == [
        ("NYC", 600.0, 1), ("Austin", None, 2), ("SF", None, 3)
    ]


def test_recent_rows_keeps_oldest(metrics):
    rows = d.recent_rows(d.dashboard_view(metrics, AS_OF, 5), n=2).orderBy("position").collect()
    assert [(r.window_start.strftime("%H:%M"), r.city, r.position) for r in rows] == [("23:58", "SF", 1), ("23:57", "NYC", 2)]


def test_recent_rows_newest(metrics):
    rows = d.recent_rows(d.dashboard_view(metrics, AS_OF, 5), n=2, keep="newest").orderBy("position").collect()
    assert [(r.window_start.strftime("%H:%M"), r.city) for r in rows] == [("00:01", "Austin"), ("00:01", "NYC")]


def test_city_ranking_and_heatmap(metrics):
    view = d.dashboard_view(metrics, AS_OF, 5)
    ranking = d.latest_city_ranking(view).orderBy("position").collect()
    assert [(r.city, r.events) for r in ranking] == [("NYC", 60), ("Austin", 2)]
    heat = {(r.minute, r.city): r.events for r in d.minute_city_heatmap(view).collect()}
    assert heat[("23:58", "SF")] == 4 and heat[("00:01", "NYC")] == 60


def test_city_filter_repeats_change_nothing(metrics):
    once = d.dashboard_view(metrics, AS_OF, 5, ["NYC"]).count()
    assert d.dashboard_view(metrics, AS_OF, 5, ["NYC", "NYC"]).count() == once == 3


def test_snapshot_has_every_panel(metrics):
    panels = {r.panel for r in d.dashboard_snapshot(metrics, AS_OF, 5, win=2, n=2).select("panel").distinct().collect()}
    assert panels == {
        "kpis", "event_rate", "event_rate_smoothed", "city_ranking", "city_stats", "duration_by_city", "heatmap", "recent_rows"
    }


def test_literal_cutoff_reaches_the_scan(spark, data_dir):
    import os

    metrics = spark.read.parquet(os.path.join(data_dir, "sf0.001", "minute_metrics.parquet"))
    plan = d.lookback(metrics, "2026-03-02 00:00:00", 15)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan


def test_a_stored_view_gives_the_same_panels(spark, data_dir, scratch):
    table = spark.read.parquet(f"{data_dir}/odd/minute_metrics.parquet")
    direct, staged = d.dashboard_snapshot(table), d.dashboard_snapshot(table, staging=f"{scratch}/view")
    assert sorted(map(repr, direct.collect())) == sorted(map(repr, staged.collect()))
