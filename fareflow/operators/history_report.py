"""Reports over topic and archive together, from summaries that can be added up.

A summary holds one minute and city: counts, exact sums, and a sketch of all fares. Sketches
merge, so a true 95th percentile of any period and any group of cities follows from
stored summaries, without the rides and without averaging percentiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.timecols import hour_start

#: Size of the fare sketches: ranks are off by 0.3 % or so; up to about this many fares are kept exactly.
SKETCH_SIZE = 1024

LEVELS = {"hour_city": ("hour", True), "day_city": ("day", True), "hour": ("hour", False), "day": ("day", False)}


def minute_summaries(rides: DataFrame) -> DataFrame:
    """Mergeable summary of the rides of each minute and city."""
    money = F.col("fare").try_cast("decimal(38,8)")
    return rides.groupBy(F.date_trunc("minute", "event_time").alias("minute"), "city").agg(
        F.count("*").alias("rides"),
        F.sum(money).alias("revenue"),
        F.kll_sketch_agg_double("fare", SKETCH_SIZE).alias("fares"),
        F.sum(F.col("duration_sec").cast("decimal(38,8)")).alias("duration"),
        F.count("duration_sec").alias("durations"),
    )


def _rolled_up(summaries: DataFrame, level: str) -> DataFrame:
    period, by_city = LEVELS[level]
    start = (hour_start("minute") if period == "hour" else F.date_trunc("day", "minute")).alias("period_start")
    groups: list[Column] = [start, *([F.col("city")] if by_city else [])]

    def mean(total: str, count: Column) -> Column:
        return F.round(F.sum(total) / F.when(count > 0, count), 2).cast("double")

    rolled = summaries.groupBy(*groups).agg(
        F.sum("rides").alias("rides"),
        F.round(F.sum("revenue"), 2).cast("double").alias("revenue"),
        mean("revenue", F.sum("rides")).alias("avg_fare"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("fares", SKETCH_SIZE), F.lit(0.95)).alias("p95_fare"),
        mean("duration", F.sum("durations")).alias("avg_duration_sec"),
    )
    city = F.col("city") if by_city else F.lit(None).cast("string").alias("city")
    return rolled.select(F.lit(level).alias("level"), "period_start", city, "rides", "revenue", "avg_fare", "p95_fare", "avg_duration_sec")


def history_report(summaries: DataFrame) -> DataFrame:
    """Rides, revenue, fares and durations per hour and per day, for each city and for all together.

    ``city`` is NULL where a row covers all cities. Means are exact means over the rides, not
    means of means. ``p95_fare`` is a fare that was paid.
    """
    first, *others = [_rolled_up(summaries, level) for level in LEVELS]
    for other in others:
        first = first.unionAll(other)
    return first
