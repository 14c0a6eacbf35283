"""Compaction of the ride archive into a separate, date-partitioned root.

The streaming archive writes many small files per day. Compaction rewrites a
day (or every day) into at most ``files`` files under a *separate* root,
replacing only the partitions it writes (dynamic partition overwrite), so:

* the source archive is only read, never modified, and remains readable
  through its own root while compaction runs;
* rewriting the path being read is refused;
* running a day again gives the same rows and file bound, and picks up late
  rows that reached the source since.

Rows are unchanged: no de-duplication and no sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.archive import archive_day_scan, day_value
from fareflow.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from fareflow.sources import fs


def _writer(frame: DataFrame):
    return (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 0)
        .partitionBy("date")
    )


def _check_separate(spark: SparkSession, source: str, target: str) -> None:
    a, b = fs.qualified(spark, source), fs.qualified(spark, target)
    if a == b or b.startswith(a + "/") or a.startswith(b + "/"):
        raise ValueError(f"compaction target {target} must be separate from the source {source}")


def compact_day(
    spark: SparkSession,
    source: str,
    target: str,
    day: dt.date | str | Column | None = None,
    files: int = 2,
) -> None:
    """Rewrite one archive day into ``target`` as at most ``files`` files.

    ``day`` defaults to the day before the newest archived date. The day's rows
    are spread round-robin over ``files`` write tasks, so each writes one file.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    _check_separate(spark, source, target)
    archive = spark.read.parquet(source)
    rows = archive_day_scan(archive, day)
    _writer(rows.repartition(files)).parquet(target)


def compact_all(spark: SparkSession, source: str, target: str, files: int = 2) -> None:
    """Rewrite every archive day into ``target``, each day as at most ``files`` files.

    Rows are hash-partitioned by (date, slot), slot a row hash modulo ``files``,
    so a day's rows reach at most ``files`` write tasks and every day is
    written in parallel with the others.
    """
    _check_separate(spark, source, target)
    compact_rows(spark.read.parquet(source), target, files)


def compact_rows(archive: DataFrame, target: str, files: int = 2) -> None:
    """Write archive rows into ``target``, replacing the days that they have there."""
    if files < 1:
        raise ValueError("files must be at least 1")
    archive = archive.select(*ARCHIVE_COLUMNS)
    slot = F.pmod(F.xxhash64(*ARCHIVE_COLUMNS), F.lit(files))
    spread = archive.withColumn("_slot", slot).repartition("date", "_slot").drop("_slot")
    _writer(spread).parquet(target)


def read_compacted(spark: SparkSession, target: str, day: dt.date | str | Column | None = None) -> DataFrame:
    """The compacted root read back, or one of its days."""
    rows = spark.read.schema(ARCHIVE_SCHEMA).parquet(target).select(*ARCHIVE_COLUMNS)
    if day is None:
        return rows
    return rows.where(F.col("date") == day_value(day, rows))


def _file_stats(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Files, bytes and rows per date under a root, from Spark's file metadata column."""
    files = spark.read.parquet(root).select("date", "_metadata.file_path", "_metadata.file_size")
    per_file = files.groupBy("date", "file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.first("file_size").alias("bytes")
    )
    return per_file.groupBy("date").agg(
        F.count(F.lit(1)).alias(f"{prefix}_files"),
        F.sum("bytes").alias(f"{prefix}_bytes"),
        F.sum("rows").alias(f"{prefix}_rows"),
    )


def compaction_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Per date: files, bytes and rows in the source archive and in the compacted root.

    A day compacted correctly has equal row counts and at most the chosen
    number of files; days missing from the compacted root have NULL there.
    """
    before = _file_stats(spark, source, "source")
    after = _file_stats(spark, target, "compacted")
    return before.join(after, "date", "left")
