"""The nightly job on existing state: new rides into the archive, compaction, corrected metrics.

Each run is a load with a number. It writes, in this order, the offsets that it covers, the
clean rides among them, their days compacted, and their metrics. A load counts once its metrics are
written. One that broke off is done again under the same number and replaces its own
files; so running the job twice, or after a failure, adds nothing twice.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.timecols import utc_date
from fareflow.operators.ingest import clean_rides
from fareflow.operators.metrics import ride_metrics
from fareflow.plans.compaction import compact_rows, read_compacted
from fareflow.plans.offset_ledger import LEDGER_SCHEMA, not_in_ledger, offset_ranges
from fareflow.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, METRIC_COLUMNS
from fareflow.sources import metrics_table

RUN = "catch-up"


class RideState(NamedTuple):
    """Where the state lies: a folder for all that is added, and the archive and metrics table it started from."""

    root: str
    base_archive: str
    base_metrics: str

    def folder(self, kind: str, load: int | None = None) -> str:
        return os.path.join(self.root, kind) if load is None else os.path.join(self.root, kind, f"load-{load:08d}")

    def loads(self, spark: SparkSession) -> int:
        """Number of finished loads."""
        load = 0
        while metrics_table.is_committed(spark, self.folder("metrics"), load, RUN):
            load += 1
        return load

    def _added(self, spark: SparkSession, kind: str, schema, loads: int) -> DataFrame:
        paths = [self.folder(kind, load) for load in range(loads)]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def ledger(self, spark: SparkSession) -> DataFrame:
        """Offsets of all records that finished loads have covered."""
        return self._added(spark, "offsets", LEDGER_SCHEMA, self.loads(spark))

    def archive(self, spark: SparkSession, loads: int | None = None) -> DataFrame:
        """The archive as it was, and the rides that finished loads (or the first so many) added."""
        added = self._added(spark, "rides", ARCHIVE_SCHEMA, self.loads(spark) if loads is None else loads)
        return spark.read.parquet(self.base_archive).select(*ARCHIVE_COLUMNS).unionByName(added)

    def compacted(self, spark: SparkSession) -> DataFrame:
        return read_compacted(spark, self.folder("compacted"))

    def metrics(self, spark: SparkSession) -> DataFrame:
        """The keyed metrics table: rows as they were, replaced where a load has newer ones."""
        return metrics_table.read_table(spark, self.folder("metrics"), self.base_metrics).select(*METRIC_COLUMNS)


def unequal_rows(left: DataFrame, right: DataFrame) -> int:
    """How many different rows do not occur equally often in both."""
    name = F.xxhash64(*ARCHIVE_COLUMNS).alias("row")
    both = left.select(name, F.lit(1).alias("side")).unionAll(right.select(name, F.lit(-1).alias("side")))
    return both.groupBy("row").agg(F.sum("side").alias("more")).where("more <> 0").count()


def catch_up(messages: DataFrame, state: RideState, files: int = 2) -> bool:
    """Bring archive, compacted archive and metrics up to date with ``messages``; False if they hold nothing new.

    Every clean ride is added to the archive under its date, however late it came; a record counts
    once however often it landed, also over several runs. Days that gained rides are rewritten
    in the compacted root as ``files`` files at most and compared with the archive, row by row.
    Metrics are recomputed for these days only; the first load takes all days.
    """
    spark = messages.sparkSession
    load = state.loads(spark)
    new = not_in_ledger(messages, state.ledger(spark))
    offset_ranges(new).write.mode("overwrite").parquet(state.folder("offsets", load))
    if load and spark.read.schema(LEDGER_SCHEMA).parquet(state.folder("offsets", load)).isEmpty():
        return False
    rides = clean_rides(new).withColumn("date", utc_date("event_time"))
    rides.select(*ARCHIVE_COLUMNS).write.mode("overwrite").parquet(state.folder("rides", load))

    archive = state.archive(spark, load + 1)
    if load:
        added = spark.read.schema(ARCHIVE_SCHEMA).parquet(state.folder("rides", load))
        days = [row.date for row in added.select("date").distinct().collect()]
        archive = archive.where(F.col("date").isin(days))
    compact_rows(archive, state.folder("compacted"), files)
    compacted = state.compacted(spark)
    different = unequal_rows(archive, compacted.where(F.col("date").isin(days)) if load else compacted)
    if different:
        raise RuntimeError(f"compaction changed {different} rows of load {load}")
    metrics_table.write_batch(ride_metrics(archive), state.folder("metrics"), load, run=RUN, files=None)
    return True
