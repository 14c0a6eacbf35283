"""UTC time helpers. The session time zone must be UTC (see ``fareflow.session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(ts)


def hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.date_trunc("hour", ts)


def minute_label(ts: Column | str) -> Column:
    """24-hour ``HH:mm`` clock label in UTC; the date is dropped."""
    return F.date_format(ts, "HH:mm")


def tumbling_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling interval of ``seconds`` holding ``ts``."""
    size = int(seconds) * 1_000_000
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))
