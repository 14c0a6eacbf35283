"""From landed ride messages to typed clean rides.

A landed row is one delivery of a topic record. A record is identified by
(topic_partition, msg_offset); at-least-once landing can store the same record
twice, and each record must count once. A producer retry of the same payload at
another offset is a separate record and a separate ride.

Cleaning keeps a record when its payload has an ISO-8601 ``event_time`` with a
zone, a ``city`` and a numeric ``fare``. There are no range checks: empty
cities, negative fares and negative durations pass, and city and status text is
kept byte for byte.

The JSON is parsed once per row (see :func:`_parsed`) and projected down before
any shuffle, so the record de-duplication moves parsed fields, not raw payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.payload import (
    JSON_OPTIONS,
    decode_utf8,
    is_json_object,
    parse_instant,
    parse_payload,
    trip_duration,
)
from fareflow.functions.timecols import hour_start
from fareflow.schema import CLEAN_COLUMNS, EXTENDED_PAYLOAD_SCHEMA, PAYLOAD_FIELDS, PAYLOAD_SCHEMA, RECORD_KEY


def _parsed(messages: DataFrame, *keep: str, value_col: str = "value", schema=PAYLOAD_SCHEMA) -> DataFrame:
    """Landed rows with the payload parsed into a struct column ``p``, once per row.

    The struct comes out of a one-element ``inline`` generator. Filters on the
    parsed fields cannot be pushed below a generator, so the optimizer never
    copies the JSON parse into a filter condition (which would parse each
    payload again per predicate).
    """
    parsed = parse_payload(decode_utf8(F.col(value_col)), schema)
    return messages.select(*keep, F.inline(F.array(F.struct(parsed.alias("p")))))


def _typed(parsed: DataFrame, *keep: str) -> DataFrame:
    """Typed ride columns from the parsed struct, before the required-field filter."""
    return parsed.select(
        *keep,
        parse_instant(F.col("p.event_time")).alias("event_time"),
        F.col("p.ride_id").alias("ride_id"),
        F.col("p.driver_id").alias("driver_id"),
        F.col("p.city").alias("city"),
        parse_instant(F.col("p.pickup_ts")).alias("pickup_ts"),
        parse_instant(F.col("p.dropoff_ts")).alias("dropoff_ts"),
        F.col("p.fare").alias("fare"),
        F.col("p.status").alias("status"),
    ).withColumn("duration_sec", trip_duration(F.col("pickup_ts"), F.col("dropoff_ts")))


def is_clean(event_time: Column, city: Column, fare: Column) -> Column:
    """The cleaning rule: event time, city and fare are all present."""
    return event_time.isNotNull() & city.isNotNull() & fare.isNotNull()


def type_and_clean(parsed: DataFrame, *keep: str) -> DataFrame:
    """Typed, filtered rides from a frame with a parsed payload struct ``p``.

    Works on batch and streaming frames alike; it does not de-duplicate.
    """
    typed = _typed(parsed, *keep)
    return typed.where(is_clean(F.col("event_time"), F.col("city"), F.col("fare")))


def clean_message_stream(messages: DataFrame, *keep: str) -> DataFrame:
    """Clean rides of every landed row, keeping the listed message columns.

    No de-duplication: streaming jobs de-duplicate per sink, batch jobs use
    :func:`clean_records`.
    """
    return type_and_clean(_parsed(messages, *keep), *keep)


def clean_records(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Clean rides with their record identity, one row per record.

    Columns: topic_partition, msg_offset and ``columns`` (default: broker_ts and
    the nine clean ride columns). Landing copies of a record are whole-row
    copies, so de-duplicating the projected rows is de-duplicating records; it
    runs as a hash aggregate and shuffles only the columns the caller needs.
    """
    wanted = columns if columns is not None else ["broker_ts", *CLEAN_COLUMNS]
    keep = ("topic_partition", "msg_offset", "broker_ts")
    clean = clean_message_stream(messages, *keep)
    return clean.select(*dict.fromkeys([*RECORD_KEY, *wanted])).distinct()


def clean_rides(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The clean ride columns (default all nine), one row per kept record."""
    wanted = columns if columns is not None else CLEAN_COLUMNS
    return clean_records(messages, wanted).select(*wanted)


def clean_records_with_extras(messages: DataFrame, columns: list[str]) -> DataFrame:
    """Like :func:`clean_records`, also reading the optional ``surge_multiplier`` and
    ``app_version`` keys (NULL when absent or of an unfitting JSON type) in the same parse."""
    keep = ("topic_partition", "msg_offset", "broker_ts")
    parsed = _parsed(messages, *keep, schema=EXTENDED_PAYLOAD_SCHEMA)
    extras = [F.col("p.surge_multiplier").alias("surge_multiplier"), F.col("p.app_version").alias("app_version")]
    typed = _typed(parsed, *keep, "p").select("*", *extras).drop("p")
    clean = typed.where(is_clean(F.col("event_time"), F.col("city"), F.col("fare")))
    return clean.select(*dict.fromkeys([*RECORD_KEY, *columns])).distinct()


#: JSON types of values by the first word of their variant type; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def payload_schema_drift(messages: DataFrame, staging: str) -> DataFrame:
    """Every top-level payload key and JSON type: records, their share of all readable objects, first and last arrival.

    ``expected`` tells whether the key is one of the eight ride fields with null or a value of its
    declared type. Each record counts once; payloads that are not one readable JSON object are
    ignored. Each payload's keys are stored in the new folder ``staging``, so payloads are parsed
    once. Records are then told apart with a hash of their keys and types, as few payloads differ in these.
    """
    text = decode_utf8(F.col("value"))
    held = F.map_entries(F.from_json(text, "map<string, variant>", JSON_OPTIONS))
    types = F.create_map(*[F.lit(word) for pair in JSON_TYPES.items() for word in pair])

    def key_and_type(entry: Column) -> Column:
        word = F.regexp_extract(F.schema_of_variant(entry["value"]), "^[A-Z]+", 0)
        return F.struct(entry["key"].alias("key"), F.coalesce(F.try_element_at(types, word), F.lit("number")).alias("type"))

    # An entry without a key stands for the object itself.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit("object").alias("type")))
    objects = messages.where(is_json_object(text))
    objects = objects.select(*RECORD_KEY, "broker_ts", F.concat(whole, F.transform(held, key_and_type)).alias("entries"))
    objects.withColumn("form", F.xxhash64("entries")).write.parquet(f"{staging}/objects")
    objects = messages.sparkSession.read.parquet(f"{staging}/objects")
    forms = objects.select(*RECORD_KEY, "broker_ts", "form").distinct().groupBy("form").agg(
        F.count("*").alias("records"), F.min("broker_ts").alias("first"), F.max("broker_ts").alias("last")
    )
    forms = forms.join(objects.select("form", "entries").distinct(), "form")
    counts = forms.select("records", "first", "last", F.inline("entries")).groupBy("key", "type").agg(
        F.sum("records").alias("records"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )
    counts.write.parquet(f"{staging}/counts")
    counts = messages.sparkSession.read.parquet(f"{staging}/counts")
    total = counts.where("key is null").select("records").scalar()
    declared = {f.name: "string" if f.dataType == T.StringType() else "number" for f in PAYLOAD_SCHEMA.fields}
    fitting = F.create_map(*[F.lit(word) for pair in declared.items() for word in pair])
    expected = F.coalesce(F.col("type").isin("null", F.try_element_at(fitting, F.col("key"))), F.lit(False))
    expected = expected & F.col("key").isin(*declared)
    share = (F.col("records") / total).alias("share")
    return counts.where("key is not null").select("key", "type", "records", share, "first_seen", "last_seen", expected.alias("expected"))


def app_version_health(messages: DataFrame) -> DataFrame:
    """Ingest health per producer ``app_version`` (an optional payload key; NULL when absent).

    Per version: distinct records, records kept by cleaning, records rejected
    and their share, and among kept rides those with a negative fare or no
    duration, to spot a client release that sends bad events.
    """
    keep = ("topic_partition", "msg_offset")
    parsed = _parsed(messages, *keep, schema=EXTENDED_PAYLOAD_SCHEMA)
    typed = _typed(parsed, *keep, "p")
    kept = is_clean(F.col("event_time"), F.col("city"), F.col("fare"))
    flags = typed.select(
        *keep,
        F.col("p.app_version").alias("app_version"),
        kept.alias("kept"),
        (kept & (F.col("fare") < 0)).alias("negative_fare"),
        (kept & F.col("duration_sec").isNull()).alias("no_duration"),
    ).distinct()
    return (
        flags.groupBy("app_version")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if("kept").alias("kept"),
            F.count_if(~F.col("kept")).alias("rejected"),
            F.count_if("negative_fare").alias("negative_fare"),
            F.count_if("no_duration").alias("no_duration"),
        )
        .withColumn("rejected_share", F.col("rejected") / F.col("records"))
    )


def clean_payloads(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Clean rides from bare payloads (no record identity), every row kept as its own message."""
    return type_and_clean(_parsed(values, value_col=value_col)).select(*CLEAN_COLUMNS)


def parse_payloads(messages: DataFrame) -> DataFrame:
    """The eight raw payload fields of every record, untyped and unfiltered.

    Time fields stay text (a JSON number is given as its literal text); a payload
    that is not a readable JSON object gives NULL in all eight fields. Landing
    copies are whole-row copies, so distinct rows are distinct records.
    """
    parsed = _parsed(messages, *RECORD_KEY)
    fields = parsed.select(*RECORD_KEY, *[F.col(f"p.{f}").alias(f) for f in PAYLOAD_FIELDS])
    return fields.distinct()


def rejection_reason(value: Column, text: Column, p: Column) -> Column:
    """First reason a message fails cleaning, for a message known to be rejected."""
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("no_payload"))
        .when(~is_json_object(text), F.lit("not_json"))
        .when(parse_instant(p.getField("event_time")).isNull(), F.lit("bad_event_time"))
        .when(p.getField("city").isNull(), F.lit("no_city"))
        .otherwise(F.lit("bad_fare"))
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Quarantine of the records cleaning drops, with the first reason for each.

    Columns: topic_partition, msg_offset, broker_ts, reason, payload (the value as
    UTF-8 text, invalid bytes as U+FFFD). Exactly the records that
    :func:`clean_records` does not keep, each once. Rows are first split by the
    cleaning rule on the single parse; only rejected rows (a small share) are
    classified, which reads their text a second time.
    """
    parsed = _parsed(messages, *RECORD_KEY, "broker_ts", "value")
    kept = is_clean(parse_instant(F.col("p.event_time")), F.col("p.city"), F.col("p.fare"))
    rejected = parsed.where(~kept)
    text = decode_utf8(F.col("value"))
    return rejected.select(
        *RECORD_KEY,
        "broker_ts",
        rejection_reason(F.col("value"), text, F.col("p")).alias("reason"),
        text.alias("payload"),
    ).distinct()


def ingest_counts(messages: DataFrame) -> DataFrame:
    """Ingest health per topic partition and arrival hour.

    rows counts landed rows, records distinct records, landed_twice records
    stored more than once, kept records that pass cleaning and rejected the
    rest. The first aggregation collapses copies of a record (keyed by record,
    so no hot key); the second is a small per-hour roll-up.
    """
    parsed = _parsed(messages, *RECORD_KEY, "broker_ts")
    kept = is_clean(
        parse_instant(F.col("p.event_time")), F.col("p.city"), F.col("p.fare")
    ).cast("int")
    per_record = (
        parsed.select(*RECORD_KEY, hour_start("broker_ts").alias("hour_start"), kept.alias("kept"))
        .groupBy(*RECORD_KEY, "hour_start")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("kept").alias("kept"))
    )
    return (
        per_record.groupBy("topic_partition", "hour_start")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("copies") > 1).alias("landed_twice"),
            F.sum("kept").cast("long").alias("kept"),
        )
        .withColumn("rejected", F.col("records") - F.col("kept"))
    )


# Equivalent SQL (DuckDB, tables registered as views under their names) ------------------
#
# The same cleaning rules stated in SQL, used by the tests to check the DataFrame
# operators. Payload bytes 0xFF and 0xFE (never valid UTF-8) become U+FFFD;
# times must match ISO-8601 with a zone; typed fields must have a fitting JSON type.


def _sql_instant(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, "
        r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') "
        f"THEN try_cast({text} AS TIMESTAMPTZ) END"
    )


def _sql_integer(field: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract_string(j, '$.{field}') AS BIGINT) END"
    )


PARSED_RECORDS_CTE = f"""
landed AS (
    SELECT DISTINCT topic_partition, msg_offset, broker_ts, value FROM ride_messages
),
decoded AS (
    SELECT topic_partition, msg_offset, broker_ts, value,
           CASE WHEN value IS NULL THEN NULL
                ELSE coalesce(try(decode(value)),
                              try(decode(unhex(replace(replace(replace(
                                  regexp_replace(hex(value), '(..)', '\\1 ', 'g'),
                                  'FF ', 'EFBFBD '), 'FE ', 'EFBFBD '), ' ', '')))))
           END AS payload
    FROM landed
),
parsed AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
                   THEN payload::JSON END AS j
    FROM decoded
),
fields AS (
    SELECT topic_partition, msg_offset, broker_ts, value, payload, j,
           json_extract_string(j, '$.event_time') AS event_time_text,
           {_sql_integer("ride_id")} AS ride_id,
           {_sql_integer("driver_id")} AS driver_id,
           json_extract_string(j, '$.city') AS city,
           json_extract_string(j, '$.pickup_ts') AS pickup_text,
           json_extract_string(j, '$.dropoff_ts') AS dropoff_text,
           CASE WHEN json_type(j, '$.fare') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(j, '$.fare') AS DOUBLE) END AS fare,
           json_extract_string(j, '$.status') AS status
    FROM parsed
)"""

CLEAN_RECORDS_CTE = f"""{PARSED_RECORDS_CTE},
typed AS (
    SELECT topic_partition, msg_offset, broker_ts, value, payload, j,
           {_sql_instant("event_time_text")} AS event_time,
           ride_id, driver_id, city,
           {_sql_instant("pickup_text")} AS pickup_ts,
           {_sql_instant("dropoff_text")} AS dropoff_ts,
           fare, status
    FROM fields
),
clean AS (
    SELECT topic_partition, msg_offset, broker_ts,
           event_time, ride_id, driver_id, city, pickup_ts, dropoff_ts, fare, status,
           (epoch_us(dropoff_ts) // 1000000 - epoch_us(pickup_ts) // 1000000)::DOUBLE AS duration_sec
    FROM typed
    WHERE event_time IS NOT NULL AND city IS NOT NULL AND fare IS NOT NULL
)"""

PAYLOAD_SCHEMA_DRIFT_SQL = f"""WITH {PARSED_RECORDS_CTE}, objects AS (
    SELECT topic_partition, msg_offset, broker_ts, j FROM parsed WHERE j IS NOT NULL
), entries AS (
    SELECT DISTINCT topic_partition, msg_offset, broker_ts, e.key,
           CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                       WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type
    FROM objects, json_each(j) e
)
SELECT key, type, count(*) AS records, count(*) / (SELECT count(*) FROM objects) AS share,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       key IN ('ride_id', 'driver_id', 'fare') AND type IN ('null', 'number')
       OR key IN ('event_time', 'city', 'pickup_ts', 'dropoff_ts', 'status') AND type IN ('null', 'string') AS expected
FROM entries GROUP BY key, type"""

CLEAN_RIDES_SQL = f"""WITH {CLEAN_RECORDS_CTE}
SELECT event_time, ride_id, driver_id, city, pickup_ts, dropoff_ts, fare, status, duration_sec FROM clean"""

PARSE_PAYLOADS_SQL = f"""WITH {PARSED_RECORDS_CTE}
SELECT topic_partition, msg_offset, event_time_text AS event_time, ride_id, driver_id, city,
       pickup_text AS pickup_ts, dropoff_text AS dropoff_ts, fare, status
FROM fields"""

REJECTED_MESSAGES_SQL = f"""WITH {CLEAN_RECORDS_CTE}
SELECT topic_partition, msg_offset, broker_ts,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_payload'
            WHEN j IS NULL THEN 'not_json'
            WHEN event_time IS NULL THEN 'bad_event_time'
            WHEN city IS NULL THEN 'no_city'
            ELSE 'bad_fare' END AS reason,
       payload
FROM typed
WHERE NOT (event_time IS NOT NULL AND city IS NOT NULL AND fare IS NOT NULL)"""

APP_VERSION_HEALTH_SQL = f"""WITH {CLEAN_RECORDS_CTE},
flagged AS (
    SELECT json_extract_string(j, '$.app_version') AS app_version,
           event_time IS NOT NULL AND city IS NOT NULL AND fare IS NOT NULL AS kept,
           coalesce(event_time IS NOT NULL AND city IS NOT NULL AND fare IS NOT NULL AND fare < 0, false)
               AS negative_fare,
           event_time IS NOT NULL AND city IS NOT NULL AND fare IS NOT NULL
               AND (pickup_ts IS NULL OR dropoff_ts IS NULL) AS no_duration
    FROM typed
)
SELECT app_version, count(*) AS records, count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE NOT kept) AS rejected, count(*) FILTER (WHERE negative_fare) AS negative_fare,
       count(*) FILTER (WHERE no_duration) AS no_duration,
       count(*) FILTER (WHERE NOT kept) / count(*) AS rejected_share
FROM flagged GROUP BY app_version"""

INGEST_COUNTS_SQL = f"""WITH {CLEAN_RECORDS_CTE},
per_record AS (
    SELECT topic_partition, msg_offset,
           timezone('UTC', date_trunc('hour', timezone('UTC', broker_ts))) AS hour_start,
           count(*) AS copies
    FROM ride_messages GROUP BY ALL
)
SELECT r.topic_partition, r.hour_start, sum(r.copies)::BIGINT AS rows, count(*) AS records,
       count(*) FILTER (WHERE r.copies > 1) AS landed_twice,
       count(c.msg_offset) AS kept, count(*) - count(c.msg_offset) AS rejected
FROM per_record r
LEFT JOIN clean c ON c.topic_partition = r.topic_partition AND c.msg_offset = r.msg_offset
GROUP BY r.topic_partition, r.hour_start"""
