"""Dashboard questions over the keyed metrics table.

The order of steps is part of the meaning: lookback first, then the city
filter (the *view*), then the latest slice, rankings and the rolling mean.

* lookback keeps rows whose window starts at or after ``as_of - minutes``,
  with no upper bound; ``as_of`` defaults to the newest window start plus one
  minute and is evaluated as a scalar subquery, never collected;
* the view applies an exact city membership test, an empty list meaning all;
* the latest slice holds the view's rows at its single greatest window start;
* indicator means are plain, unweighted means of already-rounded values.

Rows carrying ``position`` are ranked over a dashboard frame, which is bounded
by the lookback (at most 240 minutes) times the number of cities, or by ``n``
for row listings; ranking such a frame in one task is cheap. Aggregations over
the whole table (``kpis_by_window``) are keyed and run fully distributed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.rounding import plain_mean
from fareflow.functions.timecols import minute_label

DEFAULT_MINUTES = 15
MAX_MINUTES = 240
DEFAULT_ROLLING_ROWS = 5
MAX_ROLLING_ROWS = 60
DEFAULT_LISTING_ROWS = 500

METRIC_COLUMNS = [
    "window_start",
    "window_end",
    "city",
    "events",
    "avg_fare",
    "p95_fare",
    "avg_duration_sec",
]

AsOf = dt.datetime | str | Column | None


def timestamp_value(value: dt.datetime | str) -> Column:
    """A literal UTC timestamp from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp")


def default_as_of(metrics: DataFrame) -> Column:
    """Newest window start plus one minute, as a scalar subquery."""
    return metrics.select(F.max("window_start") + F.expr("INTERVAL 1 MINUTE")).scalar()


def as_of_column(metrics: DataFrame, as_of: AsOf) -> Column:
    if as_of is None:
        return default_as_of(metrics)
    if isinstance(as_of, Column):
        return as_of
    return timestamp_value(as_of)


def _check_range(name: str, value: int, low: int, high: int) -> int:
    if not isinstance(value, int) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {value!r}")
    return value


def lookback(metrics: DataFrame, as_of: AsOf = None, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Rows whose window starts at or after ``as_of - minutes``; no upper bound.

    With a literal ``as_of`` the cutoff folds to a constant and reaches the
    Parquet scan as a pushed filter.
    """
    _check_range("minutes", minutes, 1, MAX_MINUTES)
    cutoff = as_of_column(metrics, as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return metrics.where(F.col("window_start") >= cutoff)


def metrics_scan(metrics: DataFrame, as_of: AsOf = None, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """The lookback rows' seven columns, window bounds as zone-less UTC wall times."""
    rows = lookback(metrics, as_of, minutes)
    return rows.select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        F.col("window_end").cast("timestamp_ntz").alias("window_end"),
        "city",
        "events",
        "avg_fare",
        "p95_fare",
        "avg_duration_sec",
    )


def city_filter(rows: DataFrame, cities: Iterable[str] | None = None) -> DataFrame:
    """Keep rows whose city equals one of ``cities`` exactly; empty means all."""
    wanted = sorted(set(cities or ()))
    if not wanted:
        return rows
    return rows.where(F.col("city").isin(wanted))


def dashboard_view(
    metrics: DataFrame,
    as_of: AsOf = None,
    minutes: int = DEFAULT_MINUTES,
    cities: Iterable[str] | None = None,
) -> DataFrame:
    """The view every panel reads: lookback, then the city filter."""
    return city_filter(lookback(metrics, as_of, minutes), cities)


def with_position(frame: DataFrame, *order: Column) -> DataFrame:
    """Add a 1-based ``position`` over a bounded dashboard frame."""
    return frame.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def city_list(metrics: DataFrame, as_of: AsOf = None, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Distinct non-NULL cities of the lookback, before any city filter, alphabetically."""
    cities = lookback(metrics, as_of, minutes).where(F.col("city").isNotNull()).select("city").distinct()
    return with_position(cities, F.col("city").asc())


def latest_slice(view: DataFrame) -> DataFrame:
    """The view's rows at its single greatest window start (not the latest per city)."""
    newest = view.select(F.max("window_start")).scalar()
    return view.where(F.col("window_start") == newest)


def indicator_aggregates() -> list[Column]:
    """Headline indicators of a set of metric rows; means are unweighted and unrounded."""
    return [
        F.sum("events").alias("total_events"),
        F.count_distinct("city").alias("active_cities"),
        plain_mean("avg_fare").alias("avg_fare"),
        plain_mean("p95_fare").alias("p95_fare"),
        plain_mean("avg_duration_sec").alias("avg_duration_sec"),
    ]


def latest_kpis(view: DataFrame) -> DataFrame:
    """Indicators of the latest minute; one row, or none when the view is empty."""
    return latest_slice(view).groupBy("window_start").agg(*indicator_aggregates())


def kpis_by_window(metrics: DataFrame, cities: Iterable[str] | None = None) -> DataFrame:
    """The indicators for every minute of the whole table, as a time series."""
    return city_filter(metrics, cities).groupBy("window_start").agg(*indicator_aggregates())


def _rate_series(view: DataFrame) -> DataFrame:
    return view.groupBy("window_start", "city").agg(F.sum("events").alias("events"))


def event_rate(view: DataFrame) -> DataFrame:
    """Events per minute and city in time order; missing minutes stay missing."""
    return with_position(_rate_series(view), F.col("window_start").asc(), F.col("city").asc())


def event_rate_smoothed(view: DataFrame, win: int = DEFAULT_ROLLING_ROWS) -> DataFrame:
    """Rolling mean of events over this and up to ``win - 1`` earlier rows of the city.

    The frame counts rows, not minutes, so it reaches across gaps; partial frames
    at the start average what exists.
    """
    _check_range("win", win, 1, MAX_ROLLING_ROWS)
    frame = Window.partitionBy("city").orderBy("window_start").rowsBetween(-(win - 1), 0)
    return _rate_series(view).withColumn("events_smoothed", F.avg("events").over(frame))


def dashboard_refresh(view: DataFrame, win: int = DEFAULT_ROLLING_ROWS) -> DataFrame:
    """All that one refresh of the dashboard shows: the view's rows, smoothed, with the newest minute marked.

    ``events_smoothed`` is the rolling mean of :func:`event_rate_smoothed`; ``latest`` marks the
    rows of the view's single greatest window start.
    """
    _check_range("win", win, 1, MAX_ROLLING_ROWS)
    frame = Window.partitionBy("city").orderBy("window_start").rowsBetween(-(win - 1), 0)
    latest = F.col("window_start") == view.select(F.max("window_start")).scalar()
    return view.withColumns({"events_smoothed": F.avg("events").over(frame), "latest": latest})


def latest_city_ranking(view: DataFrame) -> DataFrame:
    """Cities by events in the latest minute, busiest first, ties by city."""
    per_city = latest_slice(view).groupBy("city").agg(F.sum("events").alias("events"))
    return with_position(per_city, F.col("events").desc(), F.col("city").asc())


def latest_city_stats(view: DataFrame) -> DataFrame:
    """Each city's mean fare, p95 fare and mean duration in the latest minute."""
    return (
        latest_slice(view)
        .groupBy("city")
        .agg(
            plain_mean("avg_fare").alias("avg_fare"),
            plain_mean("p95_fare").alias("p95_fare"),
            plain_mean("avg_duration_sec").alias("avg_duration_sec"),
        )
    )


def duration_by_city(view: DataFrame) -> DataFrame:
    """Unweighted mean duration per city over the view, shortest first, unknown last."""
    per_city = view.groupBy("city").agg(plain_mean("avg_duration_sec").alias("avg_duration_sec"))
    return with_position(per_city, F.col("avg_duration_sec").asc_nulls_last(), F.col("city").asc())


def minute_city_heatmap(view: DataFrame) -> DataFrame:
    """Raw events per ``HH:mm`` clock label and city; equal labels of different days merge."""
    return view.groupBy(minute_label("window_start").alias("minute"), "city").agg(
        F.sum("events").alias("events")
    )


def recent_rows(view: DataFrame, n: int = DEFAULT_LISTING_ROWS, keep: str = "oldest") -> DataFrame:
    """Row listing ordered newest first, then by city.

    ``keep="oldest"`` keeps the last ``n`` rows of that order, as the dashboard
    listing does; ``keep="newest"`` keeps the first ``n``. Either way only ``n``
    rows leave the top-k step, and ``position`` numbers them newest first.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    listing = [F.col("window_start").desc(), F.col("city").asc(), F.col("window_end").asc()]
    if keep == "oldest":
        reverse = [F.col("window_start").asc(), F.col("city").desc(), F.col("window_end").desc()]
        kept = view.orderBy(*reverse).limit(n)
    elif keep == "newest":
        kept = view.orderBy(*listing).limit(n)
    else:
        raise ValueError("keep must be 'oldest' or 'newest'")
    return with_position(kept.select(*METRIC_COLUMNS), *listing)


def dashboard_snapshot(
    metrics: DataFrame,
    as_of: AsOf = None,
    minutes: int = DEFAULT_MINUTES,
    cities: Sequence[str] | None = None,
    win: int = DEFAULT_ROLLING_ROWS,
    n: int = DEFAULT_LISTING_ROWS,
    staging: str | None = None,
) -> DataFrame:
    """Every panel of one dashboard refresh from a single read of the lookback.

    With ``staging``, a new folder, the view is stored there once and all panels read
    it; the metrics table is then read once and can't change between panels. Panels are
    returned together in long form: ``panel``, ``window_start``, ``minute``,
    ``city``, ``position``, ``measure`` and ``value``.
    """
    view = dashboard_view(metrics, as_of, minutes, cities)
    if staging:
        view.coalesce(1).write.parquet(staging)
        view = view.sparkSession.read.parquet(staging)

    def long_form(panel: str, frame: DataFrame, measures: list[str]) -> DataFrame:
        cols = frame.columns
        ids = [
            F.lit(panel).alias("panel"),
            (F.col("window_start") if "window_start" in cols else F.lit(None).cast("timestamp")).alias(
                "window_start"
            ),
            (F.col("minute") if "minute" in cols else F.lit(None).cast("string")).alias("minute"),
            (F.col("city") if "city" in cols else F.lit(None).cast("string")).alias("city"),
            (F.col("position") if "position" in cols else F.lit(None).cast("int")).alias("position"),
        ]
        values = [F.col(m).cast("double").alias(m) for m in measures]
        wide = frame.select(*ids, *values)
        return wide.unpivot(
            ["panel", "window_start", "minute", "city", "position"], measures, "measure", "value"
        )

    panels = [
        long_form("kpis", latest_kpis(view), ["total_events", "active_cities", "avg_fare", "p95_fare", "avg_duration_sec"]),
        long_form("event_rate", event_rate(view), ["events"]),
        long_form("event_rate_smoothed", event_rate_smoothed(view, win), ["events_smoothed"]),
        long_form("city_ranking", latest_city_ranking(view), ["events"]),
        long_form("city_stats", latest_city_stats(view), ["avg_fare", "p95_fare", "avg_duration_sec"]),
        long_form("duration_by_city", duration_by_city(view), ["avg_duration_sec"]),
        long_form("heatmap", minute_city_heatmap(view), ["events"]),
        long_form("recent_rows", recent_rows(view, n), ["events", "avg_fare", "p95_fare", "avg_duration_sec"]),
    ]
    result = panels[0]
    for frame in panels[1:]:
        result = result.unionByName(frame)
    return result


# Equivalent SQL (DuckDB) for the default dashboard: as_of is the newest window start plus
# one minute, a 15-minute lookback and no city filter. Means are exact sums divided once.


def plain_mean_sql(col: str) -> str:
    return f"sum({col}::DECIMAL(38,10))::DOUBLE / count({col})"


def dashboard_view_sql(minutes: int = DEFAULT_MINUTES) -> str:
    return f"""view AS (
    SELECT * FROM minute_metrics
    WHERE window_start >= (SELECT max(window_start) + INTERVAL 1 MINUTE - INTERVAL {minutes} MINUTE
                           FROM minute_metrics)
),
latest AS (
    SELECT * FROM view WHERE window_start = (SELECT max(window_start) FROM view)
)"""


INDICATORS_SQL = f"""sum(events)::BIGINT AS total_events, count(DISTINCT city) AS active_cities,
       {plain_mean_sql("avg_fare")} AS avg_fare, {plain_mean_sql("p95_fare")} AS p95_fare,
       {plain_mean_sql("avg_duration_sec")} AS avg_duration_sec"""

LOOKBACK_SQL = f"WITH {dashboard_view_sql()} SELECT * FROM view"

CITY_FILTER_SQL = LOOKBACK_SQL

METRICS_SCAN_SQL = f"""WITH {dashboard_view_sql()}
SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       city, events, avg_fare, p95_fare, avg_duration_sec
FROM view"""

CITY_LIST_SQL = f"""WITH {dashboard_view_sql()}
SELECT city, (row_number() OVER (ORDER BY city))::INT AS position
FROM (SELECT DISTINCT city FROM view WHERE city IS NOT NULL)"""

LATEST_SLICE_SQL = f"WITH {dashboard_view_sql()} SELECT * FROM latest"

LATEST_KPIS_SQL = f"""WITH {dashboard_view_sql()}
SELECT window_start, {INDICATORS_SQL} FROM latest GROUP BY window_start"""

KPIS_BY_WINDOW_SQL = f"SELECT window_start, {INDICATORS_SQL} FROM minute_metrics GROUP BY window_start"

EVENT_RATE_SQL = f"""WITH {dashboard_view_sql()}
SELECT window_start, city, sum(events)::BIGINT AS events,
       (row_number() OVER (ORDER BY window_start, city))::INT AS position
FROM view GROUP BY window_start, city"""

EVENT_RATE_SMOOTHED_SQL = f"""WITH {dashboard_view_sql()},
rate AS (SELECT window_start, city, sum(events)::BIGINT AS events FROM view GROUP BY ALL)
SELECT window_start, city, events,
       avg(events) OVER (PARTITION BY city ORDER BY window_start
                         ROWS BETWEEN {DEFAULT_ROLLING_ROWS - 1} PRECEDING AND CURRENT ROW) AS events_smoothed
FROM rate"""

LATEST_CITY_RANKING_SQL = f"""WITH {dashboard_view_sql()}
SELECT city, sum(events)::BIGINT AS events,
       (row_number() OVER (ORDER BY sum(events) DESC, city))::INT AS position
FROM latest GROUP BY city"""

LATEST_CITY_STATS_SQL = f"""WITH {dashboard_view_sql()}
SELECT city, {plain_mean_sql("avg_fare")} AS avg_fare, {plain_mean_sql("p95_fare")} AS p95_fare,
       {plain_mean_sql("avg_duration_sec")} AS avg_duration_sec
FROM latest GROUP BY city"""

DURATION_BY_CITY_SQL = f"""WITH {dashboard_view_sql()},
per_city AS (SELECT city, {plain_mean_sql("avg_duration_sec")} AS avg_duration_sec FROM view GROUP BY city)
SELECT city, avg_duration_sec,
       (row_number() OVER (ORDER BY avg_duration_sec ASC NULLS LAST, city))::INT AS position
FROM per_city"""

MINUTE_CITY_HEATMAP_SQL = f"""WITH {dashboard_view_sql()}
SELECT strftime(timezone('UTC', window_start), '%H:%M') AS minute, city, sum(events)::BIGINT AS events
FROM view GROUP BY ALL"""


def recent_rows_sql(n: int = DEFAULT_LISTING_ROWS, keep: str = "oldest") -> str:
    kept = f"rn > total - {n}" if keep == "oldest" else f"rn <= {n}"
    shift = f"greatest(total - {n}, 0)" if keep == "oldest" else "0"
    return f"""WITH {dashboard_view_sql()},
listed AS (
    SELECT *, row_number() OVER (ORDER BY window_start DESC, city, window_end) AS rn, count(*) OVER () AS total
    FROM view
)
SELECT window_start, window_end, city, events, avg_fare, p95_fare, avg_duration_sec,
       (rn - {shift})::INT AS position
FROM listed WHERE {kept}"""


RECENT_ROWS_SQL = recent_rows_sql(keep="oldest")
RECENT_ROWS_NEWEST_SQL = recent_rows_sql(keep="newest")


def _live_dashboard_sql() -> str:
    from fareflow.operators.metrics import WINDOW_METRICS_SQL

    return f"""WITH table_now AS ({WINDOW_METRICS_SQL}), shown AS (
    SELECT * FROM table_now WHERE window_start >= (SELECT max(window_start) FROM table_now) - INTERVAL {DEFAULT_MINUTES - 1} MINUTE
)
SELECT *, avg(events) OVER (PARTITION BY city ORDER BY window_start ROWS {DEFAULT_ROLLING_ROWS - 1} PRECEDING) AS events_smoothed,
       window_start = (SELECT max(window_start) FROM shown) AS latest
FROM shown"""


LIVE_DASHBOARD_SQL = _live_dashboard_sql()
