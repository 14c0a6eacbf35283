"""Build small landed-message tables for tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd

BASE_PAYLOAD = {
    "event_time": "2024-01-01T00:00:10+00:00",
    "ride_id": 1,
    "driver_id": 7,
    "city": "NYC",
    "pickup_ts": "2024-01-01T00:00:00.900000+00:00",
    "dropoff_ts": "2024-01-01T00:00:01.100000+00:00",
    "fare": 10.5,
    "status": "completed",
}


def payload(**changes) -> bytes:
    body = dict(BASE_PAYLOAD)
    for key, value in changes.items():
        if value is _MISSING:
            body.pop(key, None)
        else:
            body[key] = value
    return json.dumps(body).encode()


class _Missing:
    pass


_MISSING = _Missing()
MISSING = _MISSING


def frame(values: list[bytes | None], start_offset: int = 0, broker_ts: dt.datetime | None = None) -> pd.DataFrame:
    ts = broker_ts or dt.datetime(2024, 1, 1, 0, 0, 11, tzinfo=dt.timezone.utc)
    pdf = pd.DataFrame(
        {
            "topic_partition": pd.Series([0] * len(values), dtype="int32"),
            "msg_offset": pd.Series(range(start_offset, start_offset + len(values)), dtype="int64"),
            "broker_ts": pd.Series([ts] * len(values)).astype("datetime64[us, UTC]"),
            "msg_key": pd.Series([None] * len(values), dtype="object"),
            "value": pd.Series(values, dtype="object"),
        }
    )
    return pdf


def write_batch_file(pdf: pd.DataFrame, folder: str, index: int) -> str:
    """Write one landed-message file whose modification time orders it as batch ``index``."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"batch-{index:05d}.parquet")
    pdf.to_parquet(path, index=False)
    stamp = 1_700_000_000 + index
    os.utime(path, (stamp, stamp))
    return path


def to_df(spark, pdf: pd.DataFrame):
    from fareflow.schema import MESSAGE_SCHEMA

    return spark.createDataFrame(pdf, MESSAGE_SCHEMA)
