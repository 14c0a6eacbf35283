"""Named jobs over a folder of ride tables.

Each function takes a session and the folder holding the ride tables
(``ride_messages``, ``ride_archive``, ``minute_metrics``, ``metric_updates``)
and returns a lazy DataFrame with the job's documented columns. Jobs that
write (compaction, backfill, published messages) put their output in a new
folder under the session's shared root (``spark.checkpoint.dir``) and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators import archive as archive_ops
from fareflow.operators import cities, dashboard, history, ingest, metrics, publish, rides, supply, trips
from fareflow.session import use_utc
from fareflow.sources import tables


def _messages(spark: SparkSession, root: str) -> DataFrame:
    messages = tables.ride_messages(use_utc(spark), root)
    return tables.spread_small_scan(messages, "topic_partition", "msg_offset")


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return tables.ride_archive(use_utc(spark), root)


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return tables.minute_metrics(use_utc(spark), root)


def _updates(spark: SparkSession, root: str) -> DataFrame:
    return tables.metric_updates(use_utc(spark), root)


# Ingest and ride metrics -------------------------------------------------------------


def clean_rides(spark: SparkSession, root: str) -> DataFrame:
    return ingest.clean_rides(_messages(spark, root))


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_payloads(_messages(spark, root))


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write the messages that cleaning drops to a quarantine table; return it read back."""
    from fareflow.session import run_folder

    quarantine = run_folder(spark, "quarantine")
    ingest.rejected_messages(_messages(spark, root)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_counts(_messages(spark, root))


def window_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.window_metrics(_messages(spark, root))


def window_metrics_hourly(spark: SparkSession, root: str) -> DataFrame:
    return metrics.window_metrics(_messages(spark, root), window="1 hour")


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return rides.late_arrival_profile(_messages(spark, root))


def repeated_rides(spark: SparkSession, root: str) -> DataFrame:
    return rides.repeated_rides(_messages(spark, root))


def suspect_rides(spark: SparkSession, root: str) -> DataFrame:
    return rides.suspect_rides(_messages(spark, root))


def rides_per_minute_by_status(spark: SparkSession, root: str) -> DataFrame:
    return rides.rides_per_minute_by_status(_messages(spark, root))


def status_last_hour(spark: SparkSession, root: str) -> DataFrame:
    from fareflow.session import run_folder

    return rides.status_last_hour(_messages(spark, root), staging=run_folder(spark, "recent-rides"))


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return rides.revenue_trend(_messages(spark, root))


def cancellation_rate_by_city(spark: SparkSession, root: str) -> DataFrame:
    return rides.cancellation_rate_by_city(_messages(spark, root))


# Dashboard -------------------------------------------------------------------------------


def metrics_scan(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.metrics_scan(_metrics(spark, root))


def lookback(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.lookback(_metrics(spark, root))


def city_filter(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.dashboard_view(_metrics(spark, root))


def city_list(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.city_list(_metrics(spark, root))


def latest_slice(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.latest_slice(dashboard.dashboard_view(_metrics(spark, root)))


def latest_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.latest_kpis(dashboard.dashboard_view(_metrics(spark, root)))


def kpis_by_window(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.kpis_by_window(_metrics(spark, root))


def event_rate(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.event_rate(dashboard.dashboard_view(_metrics(spark, root)))


def event_rate_smoothed(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.event_rate_smoothed(dashboard.dashboard_view(_metrics(spark, root)))


def latest_city_ranking(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.latest_city_ranking(dashboard.dashboard_view(_metrics(spark, root)))


def latest_city_stats(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.latest_city_stats(dashboard.dashboard_view(_metrics(spark, root)))


def duration_by_city(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.duration_by_city(dashboard.dashboard_view(_metrics(spark, root)))


def minute_city_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.minute_city_heatmap(dashboard.dashboard_view(_metrics(spark, root)))


def recent_rows(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.recent_rows(dashboard.dashboard_view(_metrics(spark, root)), keep="oldest")


def recent_rows_newest(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.recent_rows(dashboard.dashboard_view(_metrics(spark, root)), keep="newest")


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    from fareflow.session import run_folder

    return dashboard.dashboard_snapshot(_metrics(spark, root), staging=run_folder(spark, "dashboard-view"))


def city_variants(spark: SparkSession, root: str) -> DataFrame:
    return cities.city_variants(_metrics(spark, root))


# Archive ---------------------------------------------------------------------------------


def archive_day_scan(spark: SparkSession, root: str) -> DataFrame:
    return archive_ops.archive_day_scan(_archive(spark, root))


def archive_day_counts(spark: SparkSession, root: str) -> DataFrame:
    return archive_ops.archive_day_counts(_archive(spark, root))


def daily_city_summary(spark: SparkSession, root: str) -> DataFrame:
    return archive_ops.daily_city_summary(_archive(spark, root))


def city_fare_p95_daily(spark: SparkSession, root: str) -> DataFrame:
    return archive_ops.city_fare_p95_daily(_archive(spark, root))


def day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    return archive_ops.day_over_day_change(_archive(spark, root))


def publish_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return publish.publish_roundtrip(_archive(spark, root))


# Metric history --------------------------------------------------------------------------


def sink_upsert(spark: SparkSession, root: str) -> DataFrame:
    return history.sink_upsert(_updates(spark, root))


def metrics_as_of_batch(spark: SparkSession, root: str) -> DataFrame:
    return history.metrics_as_of_batch(_updates(spark, root))


def batch_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.batch_row_counts(_updates(spark, root))


# Jobs that write ----------------------------------------------------------------------


def archive_compact(spark: SparkSession, root: str) -> DataFrame:
    """Compact yesterday's archive day into a new compacted root; return that day read back."""
    from fareflow.plans import compaction
    from fareflow.session import run_folder

    use_utc(spark)
    source = tables.table_path(root, tables.RIDE_ARCHIVE)
    target = run_folder(spark, "compacted-archive")
    compaction.compact_day(spark, source, target)
    day = archive_ops.default_scan_day(spark.read.parquet(source))
    return compaction.read_compacted(spark, target, day)


def archive_compact_all(spark: SparkSession, root: str) -> DataFrame:
    """Compact every archive day into a new compacted root; return the whole root read back."""
    from fareflow.plans import compaction
    from fareflow.session import run_folder

    use_utc(spark)
    source = tables.table_path(root, tables.RIDE_ARCHIVE)
    target = run_folder(spark, "compacted-archive")
    compaction.compact_all(spark, source, target)
    return compaction.read_compacted(spark, target)


def backfill_metrics_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the keyed metrics table (a new one under the shared root) from the archive."""
    from fareflow.plans.backfill import backfill_metrics
    from fareflow.session import run_folder

    table_root = run_folder(spark, "metrics-table")
    return backfill_metrics(spark, _archive(spark, root), table_root)


def publish_rides(spark: SparkSession, root: str) -> DataFrame:
    """Encode the archive as ride messages, write them as text files, return them read back."""
    from pyspark.sql import functions as F

    from fareflow.session import run_folder

    messages = publish.encode_rides(_archive(spark, root))
    folder = run_folder(spark, "published-rides")
    publish.write_messages_text(messages, folder)
    return spark.read.text(folder).select(F.lit(None).cast("binary").alias("msg_key"), "value")


def history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Store the update history by batch_id, each batch once; return it read back."""
    from fareflow.plans.history_store import store_history
    from fareflow.session import run_folder

    folder = run_folder(spark, "metric-history")
    return store_history(spark, _updates(spark, root), folder)


def stream_late_data(spark: SparkSession, root: str) -> DataFrame:
    """Rides the one-minute-batch, 30-second-watermark metrics stream drops as late."""
    from fareflow.session import run_folder
    from fareflow.streaming.replay import late_rides

    return late_rides(_messages(spark, root), staging=run_folder(spark, "judged-rides"))


# Insights -----------------------------------------------------------------------------


def rate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    from fareflow.operators.insights import rate_anomalies as anomalies

    return anomalies(_metrics(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    from fareflow.operators.insights import demand_forecast as forecast

    return forecast(_metrics(spark, root))


def driver_recommendation(spark: SparkSession, root: str) -> DataFrame:
    from fareflow.operators.insights import driver_recommendation as recommend

    return recommend(_archive(spark, root))


def late_rides_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Late rides per one-minute micro-batch under a 30-second watermark."""
    from fareflow.session import run_folder
    from fareflow.streaming.replay import late_rides_by_batch as per_batch

    return per_batch(_messages(spark, root), staging=run_folder(spark, "judged-rides"))


def driver_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return archive_ops.driver_activity_daily(_archive(spark, root))


def metrics_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The stored metrics table against metrics recomputed from the landed messages."""
    return metrics.metrics_reconcile(_metrics(spark, root), metrics.window_metrics(_messages(spark, root)))


def compaction_report(spark: SparkSession, root: str) -> DataFrame:
    """Compact every archive day into a new root and report files, bytes and rows per day."""
    from fareflow.plans import compaction
    from fareflow.session import run_folder

    use_utc(spark)
    source = tables.table_path(root, tables.RIDE_ARCHIVE)
    target = run_folder(spark, "compacted-archive")
    compaction.compact_all(spark, source, target)
    return compaction.compaction_report(spark, source, target)


def surge_fare_effect(spark: SparkSession, root: str) -> DataFrame:
    return rides.surge_fare_effect(_messages(spark, root))


def app_version_health(spark: SparkSession, root: str) -> DataFrame:
    return ingest.app_version_health(_messages(spark, root))


# Whole services over stored state --------------------------------------------------------


def live_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into a new archive and metrics table, then refresh the dashboard from that table.

    The metrics are replaced as a whole every five seconds, late rides included. An
    error in either stream ends the job.
    """
    from fareflow.session import run_folder
    from fareflow.sources import versioned_table
    from fareflow.sources.topic import landed_messages
    from fareflow.streaming import runs

    use_utc(spark)
    state = run_folder(spark, "live-dashboard")
    messages = landed_messages(spark, tables.table_path(root, tables.RIDE_MESSAGES), max_files_per_trigger=None)
    queries = runs.start_fanout(messages, f"{state}/archive", f"{state}/metrics", f"{state}/checkpoints", strategy="complete")
    runs.drain(spark, queries)
    table = versioned_table.read_current(spark, f"{state}/metrics")
    return dashboard.dashboard_refresh(dashboard.dashboard_view(table))


def nightly_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Add the topic's rides to the archive, compact it and correct the metrics table; return that table.

    The archive and metrics tables of the folder are the state to start from. They are
    not changed: what is added to them is kept in a new folder.
    """
    from fareflow.plans.catch_up import RideState, catch_up
    from fareflow.session import run_folder

    use_utc(spark)
    base = [tables.table_path(root, name) for name in (tables.RIDE_ARCHIVE, tables.MINUTE_METRICS)]
    state = RideState(run_folder(spark, "nightly-catch-up"), *base)
    catch_up(_messages(spark, root), state)
    return state.metrics(spark)


# Drivers and longer histories ------------------------------------------------------------


def driver_utilization(spark: SparkSession, root: str) -> DataFrame:
    return trips.driver_utilization(_archive(spark, root))


def driver_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return trips.driver_conflicts(ingest.clean_rides(_messages(spark, root)))


def volume_change_causes(spark: SparkSession, root: str) -> DataFrame:
    now = ingest.clean_rides(_messages(spark, root), ["event_time", "city", "status", "fare"])
    return rides.volume_change_causes(now, _archive(spark, root))


def history_report(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of every minute and city of topic and archive, and roll the report up from them."""
    from fareflow.operators.history_report import history_report as report
    from fareflow.operators.history_report import minute_summaries
    from fareflow.session import run_folder

    columns = ["event_time", "city", "fare", "duration_sec"]
    both = ingest.clean_rides(_messages(spark, root), columns).unionAll(_archive(spark, root).select(*columns))
    folder = run_folder(spark, "minute-summaries")
    minute_summaries(both).write.parquet(folder)
    return report(spark.read.parquet(folder))


def driver_retention(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of the drivers of every day and city of topic and archive, and compare weeks by them."""
    from fareflow.session import run_folder

    columns = ["event_time", "city", "driver_id"]
    both = ingest.clean_rides(_messages(spark, root), columns).unionAll(_archive(spark, root).select(*columns))
    folder = run_folder(spark, "daily-drivers")
    supply.daily_drivers(both).write.parquet(folder)
    return supply.driver_retention(spark.read.parquet(folder))


def dynamic_pricing(spark: SparkSession, root: str) -> DataFrame:
    return supply.dynamic_pricing(ingest.clean_rides(_messages(spark, root), ["event_time", "city", "driver_id"]), _archive(spark, root))


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    from fareflow.session import run_folder

    return ingest.payload_schema_drift(_messages(spark, root), staging=run_folder(spark, "payload-keys"))
