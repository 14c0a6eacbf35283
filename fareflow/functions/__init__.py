"""Column expressions shared by the operators; all run inside the JVM."""

from fareflow.functions.payload import (
    decode_utf8,
    is_json_object,
    parse_instant,
    parse_payload,
    trip_duration,
)
from fareflow.functions.rounding import exact_mean_2dp, exact_sum_2dp, plain_mean
from fareflow.functions.timecols import hour_start, minute_label, utc_date

__all__ = [
    "decode_utf8",
    "is_json_object",
    "parse_instant",
    "parse_payload",
    "trip_duration",
    "exact_mean_2dp",
    "exact_sum_2dp",
    "plain_mean",
    "hour_start",
    "minute_label",
    "utc_date",
]
