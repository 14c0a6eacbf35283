"""Drivers as supply: how each city's driver base changes, and prices where demand outruns it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.timecols import utc_date
from fareflow.operators.cities import fold_city

#: Binary logarithm of the hashes that a driver sketch keeps: exact up to 16,384 drivers, then off by 1 % or so.
SKETCH_LOG_SIZE = 14

WEEK = 7


def daily_drivers(rides: DataFrame) -> DataFrame:
    """Summary of each UTC day and city: the number of its drivers, and a sketch of them that merges with others."""
    once = rides.where("driver_id is not null").select(utc_date("event_time").alias("day"), "city", "driver_id").distinct()
    return once.groupBy("day", "city").agg(
        F.count("*").alias("active"), F.theta_sketch_agg("driver_id", SKETCH_LOG_SIZE).alias("drivers")
    )


def driver_retention(summaries: DataFrame) -> DataFrame:
    """Per day and city: drivers active, and those gained, kept and lost against the seven days before.

    Takes the summaries of :func:`daily_drivers` alone. A day is listed for every city with a driver on it
    or in the week before, if any city had a driver that day.
    """
    following = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", WEEK))).alias("day")
    earlier = summaries.select(following, "city", "drivers").join(summaries.select("day").distinct(), "day", "left_semi")
    earlier = earlier.groupBy("day", "city").agg(F.theta_union_agg("drivers", SKETCH_LOG_SIZE).alias("before"))
    both = summaries.join(earlier, ["day", "city"], "full")
    active = F.coalesce("active", F.lit(0))
    kept = F.theta_sketch_estimate(F.theta_intersection("drivers", "before"))
    kept = F.least(F.coalesce(kept, F.lit(0)), active)
    lost = F.when(F.col("drivers").isNull(), F.theta_sketch_estimate("before")).otherwise(
        F.theta_sketch_estimate(F.theta_difference("before", "drivers"))
    )
    return both.select(
        "day", "city", active.alias("active"), (active - kept).alias("gained"), kept.alias("kept"), F.coalesce(lost, F.lit(0)).alias("lost")
    )


def demand_and_supply(rides: DataFrame, span: str = "30 minutes", step: str = "10 minutes") -> DataFrame:
    """Rides and different drivers per place in every ``span`` that ends at a full ``step``.

    Rides are first counted per step and driver, so the overlapping spans repeat these
    counts and not the rides. A city's spellings are one ``place``.
    """
    counts = rides.groupBy(F.window("event_time", step).alias("slot"), "city", "driver_id").agg(F.count("*").alias("rides"))
    counts = counts.select("slot.start", fold_city("city").alias("place"), "driver_id", "rides").where("place <> ''")
    spans = counts.withColumn("span", F.window("start", span, step))
    return spans.groupBy(F.col("span.end").alias("moment"), "place").agg(
        F.sum("rides").alias("rides"), F.count_distinct("driver_id").alias("drivers")
    )


def _rides_per_driver(rides: Column, drivers: Column) -> Column:
    return rides / F.greatest(drivers, F.lit(1))


def dynamic_pricing(rides: DataFrame, archive: DataFrame, sensitivity: float = 0.5, highest: float = 3.0) -> DataFrame:
    """A fare multiplier every ten minutes for each place with rides in the last half hour.

    ``pressure`` is the rides of that half hour per driver seen in it, and ``usual`` the same figure
    over the archive at that hour of day (over all hours, if it has none of that hour). The multiplier is 1 up to the usual pressure and grows in proportion above it: twice the
    usual gives 1 + ``sensitivity``, and ``highest`` is the most. More rides never lower it.
    A place that the archive doesn't know has no ``usual`` and keeps 1.
    """
    past = demand_and_supply(archive)
    hours = past.groupBy("place", F.hour("moment").alias("hour")).agg(F.sum("rides").alias("rides"), F.sum("drivers").alias("drivers"))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", _rides_per_driver(F.col("rides"), F.col("drivers")))))
    places = hours.groupBy("place").agg(by_hour.alias("by_hour"), _rides_per_driver(F.sum("rides"), F.sum("drivers")).alias("all_hours"))
    now = demand_and_supply(rides).withColumn("pressure", _rides_per_driver(F.col("rides"), F.col("drivers")))
    usual = F.coalesce(F.try_element_at("by_hour", F.hour("moment")), "all_hours")
    priced = now.join(places, "place", "left").withColumn("usual", usual)
    surge = 1 + F.lit(sensitivity) * (F.col("pressure") / F.col("usual") - 1)
    multiplier = F.coalesce(F.round(F.least(F.greatest(surge, F.lit(1.0)), F.lit(highest)), 2), F.lit(1.0))
    return priced.select("moment", "place", "rides", "drivers", "pressure", "usual", multiplier.alias("multiplier"))


# Equivalent SQL (DuckDB); sketches are exact for as few drivers as the small tables have.


def _driver_retention_sql() -> str:
    from fareflow.operators.ingest import CLEAN_RECORDS_CTE

    return f"""WITH {CLEAN_RECORDS_CTE}, active AS (
    SELECT DISTINCT timezone('UTC', event_time)::DATE AS day, city, driver_id
    FROM (SELECT event_time, city, driver_id FROM clean UNION ALL SELECT event_time, city, driver_id FROM ride_archive)
    WHERE driver_id IS NOT NULL
), seen AS (
    SELECT d.day, city, driver_id, bool_or(a.day = d.day) AS today, bool_or(a.day < d.day) AS before
    FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 7 AND d.day GROUP BY ALL
)
SELECT day, city, count(*) FILTER (today) AS active, count(*) FILTER (today AND NOT before) AS gained,
       count(*) FILTER (today AND before) AS kept, count(*) FILTER (NOT today) AS lost
FROM seen GROUP BY day, city"""


DRIVER_RETENTION_SQL = _driver_retention_sql()
