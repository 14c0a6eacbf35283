"""Physical plan shape of the core queries."""

import os
import re

from fareflow.operators.history import latest_versions
from fareflow.operators.ingest import clean_rides
from fareflow.sources.tables import table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_versions_merge_map_side(spark, data_dir):
    updates = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "metric_updates"))
    plan = _plan(latest_versions(updates))
    assert "partial_max_by" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_clean_rides_prunes_columns(spark, data_dir):
    messages = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "ride_messages"))
    assert "msg_key" not in _plan(clean_rides(messages))


def _python_inputs(plan: str) -> list[str]:
    """For each Python evaluation node, the name of the operator directly below it."""
    lines = [line.strip(" :+-") for line in plan.splitlines()]
    return [re.split(r"[ (]", lines[i + 1])[0] for i, line in enumerate(lines) if line.startswith("ArrowEvalPython")]


def test_city_folding_runs_after_aggregation(spark, data_dir):
    from fareflow.operators.cities import city_variants
    from fareflow.operators.insights import driver_recommendation

    root = os.path.join(data_dir, "sf0.001")
    archive = spark.read.parquet(table_path(root, "ride_archive"))
    metrics = spark.read.parquet(table_path(root, "minute_metrics"))
    for frame in (driver_recommendation(archive), city_variants(metrics)):
        below = _python_inputs(_plan(frame))
        assert below and all(name in ("HashAggregate", "Project") for name in below), below


def test_small_scans_are_spread_and_wide_ones_left_alone(spark):
    from fareflow.sources.tables import spread_small_scan

    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    spread = spread_small_scan(narrow, "id")
    assert spread.rdd.getNumPartitions() == slots
    assert "hashpartitioning(id" in _plan(spread)
    wide = spark.range(100).repartition(slots)
    assert spread_small_scan(wide, "id") is wide
