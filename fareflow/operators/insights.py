"""Analytical views over the metrics and the archive: anomalies, forecasts, moves.

All three are keyed aggregations plus joins against small keyed tables
(per city and hour, per city): no per-group collection, no Python in the data
path except the city folding of :mod:`fareflow.operators.cities`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.timecols import hour_start
from fareflow.operators.cities import fold_city

# ---------------------------------------------------------------------------------------
# Anomalies


def rate_anomalies(metrics: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Minutes whose event count or mean fare deviates from the city's recent normal.

    The normal of a minute is its city's mean and standard deviation over the
    previous clock hour (one stats row per city and hour, joined on the key).
    A minute is flagged when |z| >= ``threshold`` for events or mean fare.
    ``reason`` explains each flag in words; ``baseline_minutes`` tells how many
    minutes the normal rests on.
    """
    rows = metrics.select("window_start", "city", "events", "avg_fare").withColumn(
        "hour_start", hour_start("window_start")
    )
    stats = rows.groupBy("city", "hour_start").agg(
        F.count(F.lit(1)).alias("baseline_minutes"),
        F.avg("events").alias("baseline_events"),
        F.stddev_samp("events").alias("events_sd"),
        F.avg("avg_fare").alias("baseline_fare"),
        F.stddev_samp("avg_fare").alias("fare_sd"),
    )
    previous = stats.withColumn("hour_start", F.col("hour_start") + F.expr("INTERVAL 1 HOUR"))
    joined = rows.join(previous, ["city", "hour_start"])

    def zscore(value: str, mean: str, sd: str) -> F.Column:
        return F.when(F.col(sd) > 0, (F.col(value) - F.col(mean)) / F.col(sd))

    scored = joined.select(
        "window_start",
        "city",
        "events",
        F.round("baseline_events", 2).alias("baseline_events"),
        zscore("events", "baseline_events", "events_sd").alias("events_z"),
        "avg_fare",
        F.round("baseline_fare", 2).alias("baseline_fare"),
        zscore("avg_fare", "baseline_fare", "fare_sd").alias("fare_z"),
        "baseline_minutes",
    )
    events_flag = F.abs(F.col("events_z")) >= threshold
    fare_flag = F.abs(F.col("fare_z")) >= threshold

    def words(flag: F.Column, label: str, value: str, base: str, z: str) -> F.Column:
        direction = F.when(F.col(z) > 0, F.lit("above")).otherwise(F.lit("below"))
        text = F.format_string(
            f"{label} %s is %s the previous hour's %s (z=%.1f)",
            F.col(value).cast("string"),
            direction,
            F.col(base).cast("string"),
            F.col(z),
        )
        return F.when(flag, text)

    reason = F.concat_ws(
        "; ",
        words(events_flag, "events", "events", "baseline_events", "events_z"),
        words(fare_flag, "mean fare", "avg_fare", "baseline_fare", "fare_z"),
    )
    return scored.where(F.coalesce(events_flag, F.lit(False)) | F.coalesce(fare_flag, F.lit(False))).select(
        "*", reason.alias("reason")
    )


# ---------------------------------------------------------------------------------------
# Forecast


#: How much a city's usual demand counts in its forecast, against the trend of the last minutes.
USUAL_WEIGHT = 0.1


def _with_usual_demand(future: DataFrame, earlier: DataFrame) -> DataFrame:
    """``future`` with mean (``usual``) and variance (``usual_var``) of the city's earlier events per minute.

    Minutes in which other cities have rows count as zero rides.
    """
    hour = F.hour("window_start").alias("hour_of_day")
    minutes = earlier.select("window_start").distinct().groupBy(hour).agg(F.count("*").alias("minutes"))
    sums = earlier.groupBy("city", hour).agg(
        F.sum("events").cast("double").alias("total"), F.sum(F.col("events").cast("double") ** 2).alias("squares")
    )
    all_minutes = minutes.agg(F.sum("minutes").alias("all_minutes"))
    all_sums = sums.groupBy("city").agg(F.sum("total").alias("all_total"), F.sum("squares").alias("all_squares"))
    joined = future.join(minutes, "hour_of_day", "left").join(sums, ["city", "hour_of_day"], "left")
    joined = joined.join(all_sums, "city", "left").crossJoin(all_minutes)

    def per_minute(name: str) -> F.Column:
        same_hour = F.coalesce(name, F.lit(0.0)) / F.col("minutes")
        return F.coalesce(same_hour, F.coalesce(f"all_{name}", F.lit(0.0)) / F.col("all_minutes"))

    usual = joined.withColumn("usual", per_minute("total"))
    return usual.withColumn("usual_var", F.greatest(per_minute("squares") - F.col("usual") ** 2, F.lit(0.0)))


def demand_forecast(metrics: DataFrame, history_minutes: int = 60, horizon_minutes: int = 15) -> DataFrame:
    """Rides per city for each of the next ``horizon_minutes`` minutes.

    Every city of the table gets a forecast, a weighted mean of two estimates. One is a
    least-squares line, fitted to events over the last ``history_minutes``
    minutes (minutes without a row count as zero rides) and projected forward,
    floored at zero. The other is the city's usual demand: its mean over all
    earlier minutes of the same hour of day, or over all earlier minutes if the
    table has none of that hour. Without earlier minutes the line alone counts.
    ``lower``/``upper`` are +-2 standard deviations.
    """
    if history_minutes < 2 or horizon_minutes < 1:
        raise ValueError("history_minutes must be >= 2 and horizon_minutes >= 1")
    newest = metrics.select(F.max("window_start")).scalar()
    first = newest - F.make_dt_interval(mins=F.lit(history_minutes - 1))
    per_minute = metrics.groupBy("city", "window_start").agg(F.sum("events").alias("events"))
    earlier = per_minute.where(F.col("window_start") < first)
    cities = metrics.select("city").distinct()
    steps = F.sequence(F.lit(0), F.lit(history_minutes - 1))
    grid = cities.select("city", F.explode(steps).alias("t")).withColumn(
        "window_start", first + F.make_dt_interval(mins=F.col("t"))
    )
    series = grid.join(per_minute, ["city", "window_start"], "left").select(
        "city", F.col("t").cast("double").alias("t"), F.coalesce("events", F.lit(0)).cast("double").alias("y")
    )
    fit = series.groupBy("city").agg(
        F.avg("t").alias("t_mean"),
        F.avg("y").alias("y_mean"),
        F.covar_pop("t", "y").alias("cov"),
        F.var_pop("t").alias("var"),
    )
    fit = fit.withColumn("slope", F.col("cov") / F.col("var")).withColumn(
        "intercept", F.col("y_mean") - F.col("slope") * F.col("t_mean")
    )
    residual = series.join(fit.select("city", "slope", "intercept"), "city").groupBy("city").agg(
        F.stddev_pop(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("resid_sd")
    )
    ahead = F.sequence(F.lit(history_minutes), F.lit(history_minutes + horizon_minutes - 1))
    future = fit.join(residual, "city").select(
        "city", "slope", "intercept", "resid_sd", F.explode(ahead).alias("t")
    )
    future = future.withColumn("window_start", first + F.make_dt_interval(mins=F.col("t")))
    future = _with_usual_demand(future.withColumn("hour_of_day", F.hour("window_start")), earlier)
    line = F.col("intercept") + F.col("slope") * F.col("t")
    known = F.col("usual").isNotNull()
    point = F.when(known, (1 - USUAL_WEIGHT) * F.greatest(line, F.lit(0.0)) + USUAL_WEIGHT * F.col("usual")).otherwise(line)
    variance = (1 - USUAL_WEIGHT) * F.col("resid_sd") ** 2 + USUAL_WEIGHT * F.col("usual_var")
    spread = F.when(known, F.sqrt(variance)).otherwise(F.col("resid_sd"))
    return future.select(
        "window_start",
        "city",
        F.round(F.greatest(point, F.lit(0.0)), 2).alias("forecast_events"),
        F.round(F.greatest(point - 2 * spread, F.lit(0.0)), 2).alias("lower"),
        F.round(F.greatest(point + 2 * spread, F.lit(0.0)), 2).alias("upper"),
        F.round("slope", 4).alias("trend_per_minute"),
        F.lit(history_minutes).alias("history_minutes"),
    )


# ---------------------------------------------------------------------------------------
# Driver moves


def driver_recommendation(archive: DataFrame, min_drivers: int = 1) -> DataFrame:
    """Where drivers in a city should move at each hour of the day.

    Cities are compared in folded form (spelling variants merged). Per folded
    city and UTC hour of day: rides, active drivers and rides per driver
    (demand per unit of supply). For each (hour, city), the recommended target
    is the city with the most rides per driver at that hour, if that beats the
    current city; ``expected_gain_pct`` is the relative improvement. ``drivers``
    and ``to_drivers`` tell how many drivers both figures rest on; a higher
    ``min_drivers`` leaves out cities with fewer at that hour.

    Rides are first counted per (city text, hour, driver) with map-side
    combining, so a busy city never reaches one task as raw rows; folding and
    the join then work on that much smaller table.
    """
    per_text = archive.groupBy("city", F.hour("event_time").alias("hour_of_day"), "driver_id").agg(
        F.count(F.lit(1)).alias("rides")
    )
    # Non-nullable by construction, so no inferred not-null filter drags the
    # Python fold below the distinct (it must run once per distinct text).
    area = F.coalesce(fold_city(F.col("city")), F.lit(""))
    texts = per_text.select("city").distinct().withColumn("area", area)
    per_area = per_text.join(texts, "city")
    supply = per_area.groupBy("hour_of_day", "area").agg(
        F.sum("rides").alias("rides"), F.count_distinct("driver_id").alias("drivers")
    )
    supply = supply.where(F.col("drivers") >= min_drivers).withColumn(
        "rides_per_driver", F.col("rides") / F.col("drivers")
    )
    best = supply.groupBy("hour_of_day").agg(
        F.max_by(F.struct("area", "rides_per_driver", "drivers"), F.struct("rides_per_driver", "area")).alias("best")
    )
    moves = supply.join(best, "hour_of_day").where(F.col("best.area") != F.col("area"))
    return moves.select(
        "hour_of_day",
        F.col("area").alias("from_city"),
        F.col("best.area").alias("to_city"),
        "drivers",
        F.col("best.drivers").alias("to_drivers"),
        F.round("rides_per_driver", 3).alias("from_rides_per_driver"),
        F.round("best.rides_per_driver", 3).alias("to_rides_per_driver"),
        F.round(100 * (F.col("best.rides_per_driver") / F.col("rides_per_driver") - 1), 1).alias(
            "expected_gain_pct"
        ),
    ).where(F.col("expected_gain_pct") > 0)
