"""Drivers' trips as intervals of time: how busy drivers are, and trips that can't both have happened.

A trip lasts from pickup to dropoff. Trips are never compared in pairs. Ordering their
starts and ends once per driver is enough, so a driver with very many trips does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.timecols import utc_date
from fareflow.operators.cities import fold_city

TRIP = ["driver_id", "ride_id", "place", "pickup_ts", "dropoff_ts"]


def _is_trip() -> Column:
    return F.col("driver_id").isNotNull() & (F.col("dropoff_ts") > F.col("pickup_ts"))


def driver_utilization(archive: DataFrame) -> DataFrame:
    """Per driver and UTC day of pickup: trips, seconds on a trip, and their share of the time from first pickup to last dropoff.

    Time that trips share counts once: each trip adds what lies beyond the latest end of
    those before it. Rides without driver or either time, or that end before they start, are no
    trips; equal rows count once.
    """
    trips = archive.where(_is_trip()).distinct()
    begin, end = F.unix_micros("pickup_ts").alias("begin"), F.unix_micros("dropoff_ts").alias("end")
    trips = trips.select("driver_id", utc_date("pickup_ts").alias("day"), begin, end)
    earlier = Window.partitionBy("driver_id", "day").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("begin", F.max("end").over(earlier)), F.lit(0))
    days = trips.withColumn("fresh", fresh).groupBy("driver_id", "day")
    totals = days.agg(F.count("*").alias("trips"), F.sum("fresh").alias("busy"), (F.max("end") - F.min("begin")).alias("span"))
    totals = totals.select("driver_id", "day", "trips", (F.col("busy") / 1e6).alias("busy_sec"), (F.col("span") / 1e6).alias("span_sec"))
    return totals.withColumn("utilization", F.col("busy_sec") / F.col("span_sec"))


def driver_conflicts(rides: DataFrame) -> DataFrame:
    """Trips during which their driver was also on a trip in another city, with the number of such trips.

    A city's spellings are one place. The trips under way at some time during a trip are those begun
    before its end, less those ended by its start. Counted once over all of a driver's
    trips and once over those in the same place, the difference is the conflicts.
    Trips that only touch are none; repeated trips count once.
    """
    trips = rides.where(_is_trip()).select("driver_id", "ride_id", "city", "pickup_ts", "dropoff_ts").distinct()
    trips = trips.withColumn("place", fold_city("city")).where("place <> ''").select(*TRIP).distinct()
    ends = F.array(*[F.struct(F.unix_micros(name).alias("at"), F.lit(name == "pickup_ts").alias("starts")) for name in ("pickup_ts", "dropoff_ts")])
    moments = trips.select("*", F.inline(ends))

    def under_way(*group: str) -> Column:
        """At a trip's end, the trips begun before; at its start, those ended by then, as a negative number."""
        order = Window.partitionBy(*group).orderBy("at")
        begun = F.count_if("starts").over(order.rangeBetween(Window.unboundedPreceding, -1))
        ended = F.count_if(~F.col("starts")).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        return F.when(F.col("starts"), -ended).otherwise(begun)

    counted = moments.withColumn("anywhere", under_way("driver_id")).withColumn("here", under_way("driver_id", "place"))
    found = counted.groupBy(*TRIP).agg(F.sum(F.col("anywhere") - F.col("here")).alias("conflicts"))
    return found.where("conflicts > 0")


# Equivalent SQL (DuckDB).

DRIVER_UTILIZATION_SQL = """WITH trips AS (
    SELECT DISTINCT *, timezone('UTC', pickup_ts)::DATE AS day FROM ride_archive WHERE driver_id IS NOT NULL AND dropoff_ts > pickup_ts
), fresh AS (
    SELECT *, max(dropoff_ts) OVER (PARTITION BY driver_id, day ORDER BY pickup_ts, dropoff_ts
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until FROM trips
), totals AS (
    SELECT driver_id, day, count(*) AS trips,
           sum(greatest(epoch_us(dropoff_ts) - epoch_us(greatest(pickup_ts, coalesce(busy_until, pickup_ts))), 0)) / 1e6 AS busy_sec,
           (epoch_us(max(dropoff_ts)) - epoch_us(min(pickup_ts))) / 1e6 AS span_sec
    FROM fresh GROUP BY driver_id, day
)
SELECT *, busy_sec / span_sec AS utilization FROM totals"""


def _driver_conflicts_sql() -> str:
    from fareflow.operators.ingest import CLEAN_RECORDS_CTE

    return f"""WITH {CLEAN_RECORDS_CTE}, trips AS (
    SELECT DISTINCT driver_id, ride_id, lower(trim(nfc_normalize(city))) AS place, pickup_ts, dropoff_ts
    FROM clean WHERE driver_id IS NOT NULL AND dropoff_ts > pickup_ts AND trim(city) <> ''
)
SELECT a.driver_id, a.ride_id, a.place, a.pickup_ts, a.dropoff_ts, count(*) AS conflicts
FROM trips a JOIN trips b ON a.driver_id = b.driver_id AND a.place <> b.place AND a.pickup_ts < b.dropoff_ts AND b.pickup_ts < a.dropoff_ts
GROUP BY ALL"""


DRIVER_CONFLICTS_SQL = _driver_conflicts_sql()
