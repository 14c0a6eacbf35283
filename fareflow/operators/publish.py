"""Encode rides as ride messages in the producer's wire format.

A message value is one UTF-8 JSON object with the eight payload fields;
times are ISO-8601 UTC text with microseconds and an explicit ``+00:00``
offset, so parsing a message back gives the ride's values exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.ingest import clean_payloads
from fareflow.schema import PAYLOAD_FIELDS

WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def encode_rides(rides: DataFrame) -> DataFrame:
    """One unkeyed message per ride: ``msg_key`` (NULL binary) and ``value`` (JSON text)."""
    value = F.to_json(F.struct(*PAYLOAD_FIELDS), {"timestampFormat": WIRE_TIMESTAMP_FORMAT})
    return rides.select(F.lit(None).cast("binary").alias("msg_key"), value.alias("value"))


def publish_roundtrip(rides: DataFrame) -> DataFrame:
    """Encode rides as messages and read them back through the cleaning rules."""
    messages = encode_rides(rides).select(F.col("value").cast("binary").alias("value"))
    return clean_payloads(messages)


def write_messages_text(messages: DataFrame, path: str) -> None:
    """Write message values as newline-delimited text files (one message per line)."""
    messages.select("value").write.mode("overwrite").text(path)


def write_messages_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send messages to a Kafka topic (needs the Spark Kafka connector on the classpath)."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


# Equivalent SQL (DuckDB): a lossless round trip returns the archive's ride columns, with the
# duration recomputed from the published pickup and dropoff times.

PUBLISH_ROUNDTRIP_SQL = """SELECT event_time, ride_id, driver_id, city, pickup_ts, dropoff_ts, fare, status,
       (epoch_us(dropoff_ts) // 1000000 - epoch_us(pickup_ts) // 1000000)::DOUBLE AS duration_sec
FROM ride_archive"""
