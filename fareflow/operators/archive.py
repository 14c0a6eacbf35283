"""Reports over the date-partitioned ride archive.

Archive rows are clean rides, repeats included (replayed writes); every report
counts them as stored. Grouping keys are (date, city) or date, so partial
aggregation collapses a hot city to one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.rounding import exact_mean_2dp, exact_sum_2dp
from fareflow.operators.metrics import P95_ACCURACY
from fareflow.schema import ARCHIVE_COLUMNS


def default_scan_day(archive: DataFrame) -> Column:
    """The day before the newest archived date (the nightly job's "yesterday")."""
    return archive.select(F.date_sub(F.max("date"), 1)).scalar()


def day_value(day: dt.date | str | Column | None, archive: DataFrame) -> Column:
    if day is None:
        return default_scan_day(archive)
    if isinstance(day, Column):
        return day
    return F.lit(str(day)).cast("date")


def archive_day_scan(archive: DataFrame, day: dt.date | str | Column | None = None) -> DataFrame:
    """One date partition of the archive, rows unchanged, repeats kept.

    A literal ``day`` prunes partitions (or row groups) at the scan.
    """
    return archive.where(F.col("date") == day_value(day, archive)).select(*ARCHIVE_COLUMNS)


def archive_day_counts(archive: DataFrame) -> DataFrame:
    """Per date: rows, distinct rows (all ten columns, NULLs equal) and event-time range."""
    per_row = archive.groupBy(*ARCHIVE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
    )
    return per_row.groupBy("date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def daily_city_summary(archive: DataFrame) -> DataFrame:
    """Per date and exact city: rides, revenue, mean fare, cancellations, mean duration."""
    return archive.groupBy("date", "city").agg(
        F.count(F.lit(1)).alias("rides"),
        exact_sum_2dp("fare").alias("revenue"),
        exact_mean_2dp("fare").alias("avg_fare"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        exact_mean_2dp("duration_sec").alias("avg_duration_sec"),
    )


def city_fare_p95_daily(archive: DataFrame) -> DataFrame:
    """Approximate p95 fare per date and city (rank error at most n / 10,000), and the max fare."""
    return archive.groupBy("date", "city").agg(
        F.count(F.lit(1)).alias("rides"),
        F.percentile_approx("fare", 0.95, P95_ACCURACY).alias("p95_fare"),
        F.max("fare").alias("max_fare"),
    )


def day_over_day_change(archive: DataFrame) -> DataFrame:
    """Each city's rides and revenue against the previous calendar day.

    The previous values come from the same city on ``date - 1``, NULL when that
    day had no rides (a gap is not bridged to an older day). The window runs
    over the small daily table, at most one row per city and day.
    """
    daily = archive.groupBy("date", "city").agg(
        F.count(F.lit(1)).alias("rides"), exact_sum_2dp("fare").alias("revenue")
    )
    by_city = Window.partitionBy("city").orderBy("date")
    adjacent = F.lag("date").over(by_city) == F.date_sub(F.col("date"), 1)
    prev_rides = F.when(adjacent, F.lag("rides").over(by_city))
    prev_revenue = F.when(adjacent, F.lag("revenue").over(by_city))
    out = daily.select(
        "date",
        "city",
        "rides",
        "revenue",
        prev_rides.alias("prev_rides"),
        prev_revenue.alias("prev_revenue"),
    )
    return out.select(
        "*",
        (F.lit(100.0) * (F.col("rides") - F.col("prev_rides")) / F.col("prev_rides")).alias("rides_change_pct"),
        F.when(
            F.col("prev_revenue") != 0,
            F.lit(100.0) * (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
        ).alias("revenue_change_pct"),
    )


# Equivalent SQL (DuckDB). Archived fares carry at most two decimals and durations are
# whole seconds, so exact sums and means are taken in integer cents and seconds.


def _sql_measures() -> dict[str, str]:
    from fareflow.operators.metrics import FARE_CENTS_SQL, half_up_mean_sql

    return {
        "revenue": f"sum({FARE_CENTS_SQL})::DOUBLE / 100",
        "avg_fare": half_up_mean_sql(f"sum({FARE_CENTS_SQL})", "count(fare)", 2),
        "avg_duration_sec": half_up_mean_sql("sum(duration_sec::BIGINT)", "count(duration_sec)", 0),
    }


ARCHIVE_DAY_SCAN_SQL = """SELECT * FROM ride_archive
WHERE date = (SELECT max(date) - 1 FROM ride_archive)"""

ARCHIVE_DAY_COUNTS_SQL = """SELECT date, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM (SELECT *, count(*) AS copies FROM ride_archive GROUP BY ALL)
GROUP BY date"""

DAILY_CITY_SUMMARY_SQL = f"""SELECT date, city, count(*) AS rides,
       {_sql_measures()["revenue"]} AS revenue,
       {_sql_measures()["avg_fare"]} AS avg_fare,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       {_sql_measures()["avg_duration_sec"]} AS avg_duration_sec
FROM ride_archive GROUP BY date, city"""

CITY_FARE_P95_DAILY_SQL = """SELECT date, city, count(*) AS rides,
       list_sort(list(fare))[(95 * count(*) + 99) // 100] AS p95_fare, max(fare) AS max_fare
FROM ride_archive GROUP BY date, city"""

DAY_OVER_DAY_CHANGE_SQL = f"""WITH daily AS (
    SELECT date, city, count(*) AS rides, {_sql_measures()["revenue"]} AS revenue
    FROM ride_archive GROUP BY date, city
)
SELECT d.date, d.city, d.rides, d.revenue, p.rides AS prev_rides, p.revenue AS prev_revenue,
       100.0::DOUBLE * (d.rides - p.rides) / p.rides AS rides_change_pct,
       CASE WHEN p.revenue <> 0 THEN 100.0::DOUBLE * (d.revenue - p.revenue) / p.revenue END AS revenue_change_pct
FROM daily d LEFT JOIN daily p ON p.city = d.city AND p.date = d.date - 1"""

ARCHIVE_ALL_ROWS_SQL = "SELECT * FROM ride_archive"


def driver_activity_daily(archive: DataFrame) -> DataFrame:
    """Per driver and date: rides, distinct city texts served, revenue and cancelled share.

    Rides without a driver id are left out. Revenue is the exact fare sum,
    half-up to 2 decimals; ``cancelled_share`` counts status exactly 'cancelled'.
    """
    rides = archive.where(F.col("driver_id").isNotNull())
    return rides.groupBy("date", "driver_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_distinct("city").alias("cities"),
        exact_sum_2dp("fare").alias("revenue"),
        (F.count_if(F.col("status") == "cancelled") / F.count(F.lit(1))).alias("cancelled_share"),
    )


DRIVER_ACTIVITY_DAILY_SQL = """SELECT date, driver_id, count(*) AS rides, count(DISTINCT city) AS cities,
       sum(round(fare * 100)::BIGINT)::DOUBLE / 100 AS revenue,
       count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancelled_share
FROM ride_archive WHERE driver_id IS NOT NULL GROUP BY date, driver_id"""
