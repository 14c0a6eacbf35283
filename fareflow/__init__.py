"""fareflow: ride-event analytics on Spark.

The library turns landed ride messages (JSON payloads from a ride topic) into
typed clean rides, archives them as date-partitioned Parquet, keeps per-minute
per-city metrics with event-time watermarks, and answers dashboard and
reporting questions over those metrics. Every operator is a DataFrame
transformation, so the same code serves batch jobs and Structured Streaming.

Packages:

* ``fareflow.functions``  column expressions (payload decoding, exact rounding, time helpers)
* ``fareflow.sources``    table readers, the topic source and the keyed metrics table
* ``fareflow.operators``  DataFrame -> DataFrame operators (ingest, metrics, dashboard, archive, ...)
* ``fareflow.plans``      multi-step batch jobs that write (compaction, backfill, snapshot)
* ``fareflow.streaming``  the streaming jobs: archive, metrics sinks, fan-out and replay
"""

__all__ = ["schema", "session"]
