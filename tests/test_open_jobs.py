"""Jobs without an SQL equivalent run on the small and the odd tables with their documented columns."""

import json
import os

import pytest

from fareflow import jobs

COLUMNS = {
    "compaction_report": [
        "date", "source_files", "source_bytes", "source_rows", "compacted_files", "compacted_bytes", "compacted_rows",
    ],
    "dashboard_snapshot": ["panel", "window_start", "minute", "city", "position", "measure", "value"],
    "publish_rides": ["msg_key", "value"],
    "rate_anomalies": [
        "window_start", "city", "events", "baseline_events", "events_z", "avg_fare", "baseline_fare", "fare_z", "baseline_minutes",
        "reason",
    ],
    "demand_forecast": ["window_start", "city", "forecast_events", "lower", "upper", "trend_per_minute", "history_minutes"],
    "driver_recommendation": [
        "hour_of_day", "from_city", "to_city", "drivers", "to_drivers", "from_rides_per_driver", "to_rides_per_driver",
        "expected_gain_pct",
    ],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_open_job_runs(spark, data_dir, folder, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, folder))
    assert df.columns == COLUMNS[name]
    rows = df.collect()
    assert rows
    if name == "publish_rides":
        assert all(r.msg_key is None and isinstance(json.loads(r.value), dict) for r in rows)
    if name == "compaction_report":
        assert all(r.source_rows == r.compacted_rows and r.compacted_files <= 2 for r in rows)
    if name == "demand_forecast":
        assert all(r.lower <= r.forecast_events <= r.upper for r in rows)
