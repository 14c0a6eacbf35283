"""Which topic records an archive already holds, as ranges of offsets.

Offsets are kept per topic partition and block of offsets. Within a block, records that follow
each other make one range, so the ledger grows with the blocks and gaps, not with the
records, and no partition of the topic has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1_000_000
LEDGER_SCHEMA = "topic_partition int, block bigint, first_offset bigint, last_offset bigint"


def _block() -> Column:
    return F.floor(F.col("msg_offset") / BLOCK)


def offset_ranges(records: DataFrame) -> DataFrame:
    """Ranges of the records' offsets; repeated records change nothing."""
    seen = records.select("topic_partition", _block().alias("block"), "msg_offset").distinct()
    block = Window.partitionBy("topic_partition", "block").orderBy("msg_offset")
    runs = seen.withColumn("run", F.col("msg_offset") - F.row_number().over(block))
    ranges = runs.groupBy("topic_partition", "block", "run").agg(F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"))
    return ranges.drop("run")


def not_in_ledger(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """The records whose offsets no range of the ledger holds."""
    ranges = ledger.select(F.col("topic_partition").alias("held_partition"), F.col("block").alias("held_block"), "first_offset", "last_offset")
    held = (F.col("topic_partition") == F.col("held_partition")) & (_block() == F.col("held_block"))
    return records.join(ranges, held & F.col("msg_offset").between(F.col("first_offset"), F.col("last_offset")), "left_anti")
