"""Ride analytics over the clean rides of the landed topic.

Every report starts from :func:`fareflow.operators.ingest.clean_records`, so
each landed record counts once and producer retries at other offsets count as
separate rides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.rounding import EXACT_DECIMAL, exact_mean_2dp, exact_sum_2dp
from fareflow.functions.timecols import hour_start, utc_date
from fareflow.operators.dashboard import timestamp_value
from fareflow.operators.ingest import CLEAN_RECORDS_CTE, clean_records
from fareflow.schema import CLEAN_COLUMNS, RECORD_KEY


def late_arrival_profile(messages: DataFrame) -> DataFrame:
    """How far behind event time rides arrive, per city and event hour.

    lag is broker_ts minus event_time in seconds (microsecond precision,
    negative when the event time is later than arrival).
    """
    rides = clean_records(messages, ["broker_ts", "event_time", "city"])
    lag = (F.unix_micros("broker_ts") - F.unix_micros("event_time")) / F.lit(1e6)
    staged = rides.select("city", hour_start("event_time").alias("hour_start"), lag.alias("lag"))
    return (
        staged.groupBy("city", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.max("lag").alias("max_lag_sec"),
            F.count_if(F.col("lag") > 30).alias("late_30s"),
            F.count_if(F.col("lag") > 300).alias("late_5m"),
            F.count_if(F.col("lag") > 3600).alias("late_1h"),
        )
        .withColumn("share_late_30s", F.col("late_30s") / F.col("rides"))
    )


def repeated_rides(messages: DataFrame) -> DataFrame:
    """Ride ids found in two or more clean rides, and whether the copies are identical.

    identical compares all nine clean columns (NULLs equal) through the smallest
    and largest row of the group, which aggregates map-side, so a hot ride id
    needs no per-group collection.
    """
    rides = clean_records(messages, CLEAN_COLUMNS).select(*CLEAN_COLUMNS).where(F.col("ride_id").isNotNull())
    row = F.struct(*CLEAN_COLUMNS)
    grouped = rides.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(row).alias("lo"),
        F.max(row).alias("hi"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "ride_id",
        "copies",
        F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
        "first_event_time",
        "last_event_time",
    )


def suspect_rides(messages: DataFrame) -> DataFrame:
    """Clean rides with doubtful values, each flag stated.

    empty_city: '' or only white space; negative_fare; negative_duration;
    no_duration. Case and Unicode form of the city are not issues.
    """
    rides = clean_records(messages, ["event_time", "city", "fare", "duration_sec"])
    flags = rides.select(
        *RECORD_KEY,
        "event_time",
        "city",
        "fare",
        "duration_sec",
        F.col("city").rlike(r"(?U)^\s*$").alias("empty_city"),
        (F.col("fare") < 0).alias("negative_fare"),
        F.coalesce(F.col("duration_sec") < 0, F.lit(False)).alias("negative_duration"),
        F.col("duration_sec").isNull().alias("no_duration"),
    )
    return flags.where(
        F.col("empty_city") | F.col("negative_fare") | F.col("negative_duration") | F.col("no_duration")
    )


def rides_per_minute_by_status(messages: DataFrame) -> DataFrame:
    """Rides and revenue per UTC minute, exact city and exact status (NULL is a group)."""
    rides = clean_records(messages, ["event_time", "city", "status", "fare"])
    return (
        rides.groupBy(F.date_trunc("minute", "event_time").alias("window_start"), "city", "status")
        .agg(F.count(F.lit(1)).alias("rides"), exact_sum_2dp("fare").alias("revenue"))
    )


def status_last_hour(
    messages: DataFrame,
    as_of: dt.datetime | str | Column | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Rides and mean fare by exact status over ``(as_of - 1 hour, as_of]``.

    ``as_of`` defaults to the newest clean event time (a scalar subquery). That
    default reads the rides twice; with a ``staging`` folder the projected
    rides are written there once as Parquet, so the payloads are parsed once.
    """
    rides = clean_records(messages, ["event_time", "status", "fare"])
    if as_of is None and staging is not None:
        rides.write.mode("errorifexists").parquet(staging)
        rides = messages.sparkSession.read.parquet(staging)
    if as_of is None:
        end = rides.select(F.max("event_time")).scalar()
    elif isinstance(as_of, Column):
        end = as_of
    else:
        end = timestamp_value(as_of)
    recent = rides.where(
        (F.col("event_time") > end - F.expr("INTERVAL 1 HOUR")) & (F.col("event_time") <= end)
    )
    return recent.groupBy("status").agg(
        F.count(F.lit(1)).alias("rides"), exact_mean_2dp("fare").alias("avg_fare")
    )


def revenue_trend(messages: DataFrame) -> DataFrame:
    """Hourly rides, revenue and mean fare per city, plus revenue so far that UTC day.

    Hourly sums stay exact decimals until the running day total is taken over
    the (city, day) window, at most 24 rows each, and only then are rounded.
    """
    rides = clean_records(messages, ["event_time", "city", "fare"])
    fare = F.col("fare").try_cast(EXACT_DECIMAL)
    hourly = rides.groupBy(hour_start("event_time").alias("hour_start"), "city").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum(fare).alias("revenue_exact"),
        exact_mean_2dp("fare").alias("avg_fare"),
    )
    day = Window.partitionBy("city", utc_date("hour_start")).orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hourly.select(
        "hour_start",
        "city",
        "rides",
        F.round("revenue_exact", 2).cast("double").alias("revenue"),
        "avg_fare",
        F.round(F.sum("revenue_exact").over(day), 2).cast("double").alias("day_revenue_to_date"),
    )


def cancellation_rate_by_city(messages: DataFrame) -> DataFrame:
    """Share of rides with status exactly 'cancelled' per UTC hour and city."""
    rides = clean_records(messages, ["event_time", "city", "status"])
    return (
        rides.groupBy(hour_start("event_time").alias("hour_start"), "city")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        )
        .withColumn("cancel_rate", F.col("cancelled") / F.col("rides"))
    )


# Equivalent SQL (DuckDB) over the clean-ride CTE of the ingest module.


def _with_clean(body: str) -> str:
    from fareflow.operators.ingest import CLEAN_RECORDS_CTE

    return f"WITH {CLEAN_RECORDS_CTE}\n{body}"


def _hour(col: str) -> str:
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {col})))"


def _cents_mean(count: str = "count(fare)") -> str:
    from fareflow.operators.metrics import FARE_CENTS_SQL, half_up_mean_sql

    return half_up_mean_sql(f"sum({FARE_CENTS_SQL})", count, 2)


LATE_ARRIVAL_PROFILE_SQL = _with_clean(f"""
, lagged AS (SELECT city, {_hour("event_time")} AS hour_start,
                    (epoch_us(broker_ts) - epoch_us(event_time)) / 1e6 AS lag FROM clean)
SELECT city, hour_start, count(*) AS rides, max(lag) AS max_lag_sec,
       count(*) FILTER (WHERE lag > 30) AS late_30s, count(*) FILTER (WHERE lag > 300) AS late_5m,
       count(*) FILTER (WHERE lag > 3600) AS late_1h,
       count(*) FILTER (WHERE lag > 30) / count(*) AS share_late_30s
FROM lagged GROUP BY city, hour_start""")

REPEATED_RIDES_SQL = _with_clean("""
SELECT ride_id, count(*) AS copies,
       count(DISTINCT {'e': event_time, 'r': ride_id, 'd': driver_id, 'c': city, 'p': pickup_ts,
                       'o': dropoff_ts, 'f': fare, 's': status, 'u': duration_sec}) = 1 AS identical,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM clean WHERE ride_id IS NOT NULL
GROUP BY ride_id HAVING count(*) >= 2""")

SUSPECT_RIDES_SQL = _with_clean(r"""
, flagged AS (
    SELECT topic_partition, msg_offset, event_time, city, fare, duration_sec,
           regexp_full_match(city, '\s*') AS empty_city, fare < 0 AS negative_fare,
           coalesce(duration_sec < 0, false) AS negative_duration, duration_sec IS NULL AS no_duration
    FROM clean
)
SELECT * FROM flagged WHERE empty_city OR negative_fare OR negative_duration OR no_duration""")

RIDES_PER_MINUTE_BY_STATUS_SQL = _with_clean("""
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', event_time))) AS window_start, city, status,
       count(*) AS rides, sum(round(fare * 100)::BIGINT)::DOUBLE / 100 AS revenue
FROM clean GROUP BY ALL""")

STATUS_LAST_HOUR_SQL = _with_clean(f"""
, bounds AS (SELECT max(event_time) AS as_of FROM clean)
SELECT status, count(*) AS rides, {_cents_mean()} AS avg_fare
FROM clean, bounds
WHERE event_time > as_of - INTERVAL 1 HOUR AND event_time <= as_of
GROUP BY status""")

REVENUE_TREND_SQL = _with_clean(f"""
, hourly AS (
    SELECT {_hour("event_time")} AS hour_start, city, count(*) AS rides,
           sum(round(fare * 100)::BIGINT) AS cents, {_cents_mean()} AS avg_fare
    FROM clean GROUP BY ALL
)
SELECT hour_start, city, rides, cents::DOUBLE / 100 AS revenue, avg_fare,
       (sum(cents) OVER (PARTITION BY city, CAST(timezone('UTC', hour_start) AS DATE)
                         ORDER BY hour_start))::DOUBLE / 100 AS day_revenue_to_date
FROM hourly""")

CANCELLATION_RATE_BY_CITY_SQL = _with_clean(f"""
SELECT {_hour("event_time")} AS hour_start, city, count(*) AS rides,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancel_rate
FROM clean GROUP BY ALL""")


def surge_fare_effect(messages: DataFrame, band_width: float = 0.5) -> DataFrame:
    """Rides and exact mean fare per city and surge band.

    The band is the payload's optional ``surge_multiplier`` rounded down to a
    multiple of ``band_width`` (1.0, 1.5, 2.0, ... by default); rides without a
    surge value form the NULL band, the baseline to compare against.
    """
    from fareflow.operators.ingest import clean_records_with_extras

    rides = clean_records_with_extras(messages, ["city", "fare", "surge_multiplier"])
    band = F.floor(F.col("surge_multiplier") / F.lit(band_width)) * F.lit(band_width)
    return rides.groupBy("city", band.cast("double").alias("surge_band")).agg(
        F.count(F.lit(1)).alias("rides"), exact_mean_2dp("fare").alias("avg_fare")
    )


SURGE_FARE_EFFECT_SQL = _with_clean("""
, extras AS (
    SELECT c.city, c.fare,
           CASE WHEN json_type(f.j, '$.surge_multiplier') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(f.j, '$.surge_multiplier') AS DOUBLE) END AS surge
    FROM clean c JOIN fields f USING (topic_partition, msg_offset)
)
SELECT city, (floor(surge / 0.5) * 0.5)::DOUBLE AS surge_band, count(*) AS rides,
       CASE WHEN count(fare) > 0 THEN (sign(sum(round(fare * 100)::BIGINT))
            * ((2 * abs(sum(round(fare * 100)::BIGINT)) + count(fare)) // (2 * count(fare))))::DOUBLE / 100 END
           AS avg_fare
FROM extras GROUP BY ALL""")


def volume_change_causes(rides: DataFrame, archive: DataFrame, days: int = 7) -> DataFrame:
    """Each city's and status's part in an hour's change of ride volume against ``days`` days before.

    Covers every hour that has a ride now. Both periods are aggregated in one pass, the earlier one
    moved forward; NULL status is a group of its own. ``change_share`` is the group's part in
    the hour's total change: negative if it went the other way, NULL if the total is 0.
    """
    columns = ["city", "status", "fare"]
    now = rides.select(hour_start("event_time").alias("hour_start"), *columns, F.lit(True).alias("now"))
    later = F.col("event_time") + F.make_dt_interval(F.lit(days))
    both = now.unionAll(archive.select(hour_start(later).alias("hour_start"), *columns, F.lit(False).alias("now")))

    def revenue(rows: Column) -> Column:
        return F.coalesce(exact_sum_2dp(F.when(rows, F.col("fare"))), F.lit(0.0))

    groups = both.groupBy("hour_start", "city", "status").agg(
        F.count_if("now").alias("rides"),
        revenue(F.col("now")).alias("revenue"),
        F.count_if(~F.col("now")).alias("rides_before"),
        revenue(~F.col("now")).alias("revenue_before"),
    )
    groups = groups.withColumn("rides_change", F.col("rides") - F.col("rides_before"))
    hour = Window.partitionBy("hour_start")
    total = F.sum("rides_change").over(hour)
    shares = groups.withColumns({"change_share": F.col("rides_change") / F.nullif(total, F.lit(0)), "in_hour": F.sum("rides").over(hour)})
    return shares.where("in_hour > 0").drop("in_hour")


VOLUME_CHANGE_CAUSES_SQL = f"""WITH {CLEAN_RECORDS_CTE}, both_weeks AS (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start, city, status, fare, true AS now FROM clean
    UNION ALL
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_time)) + INTERVAL 7 DAY), city, status, fare, false FROM ride_archive
), parts AS (
    SELECT hour_start, city, status, count(*) FILTER (WHERE now) AS rides,
           coalesce(sum(round(fare * 100)::BIGINT) FILTER (WHERE now), 0)::DOUBLE / 100 AS revenue,
           count(*) FILTER (WHERE NOT now) AS rides_before,
           coalesce(sum(round(fare * 100)::BIGINT) FILTER (WHERE NOT now), 0)::DOUBLE / 100 AS revenue_before
    FROM both_weeks WHERE hour_start IN (SELECT hour_start FROM both_weeks WHERE now) GROUP BY ALL
)
SELECT *, rides - rides_before AS rides_change,
       (rides - rides_before) / nullif(sum(rides - rides_before) OVER (PARTITION BY hour_start), 0)::DOUBLE AS change_share
FROM parts"""
