"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in (``a``, ``b``) links.

    In each round a node takes the smallest label among its own, its neighbours' and
    the label's own label, so long chains shorten quickly. Each round's labels are
    stored in the session's shared folder.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    folder = run_folder(spark, "components")
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    turn, changed = 0, 1
    while changed:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("nearest"))
        upper = labels.select(F.col("node").alias("component"), F.col("component").alias("upper"))
        stepped = labels.join(near, labels.node == near.a).join(upper, "component")
        least = F.least("component", "nearest", "upper")
        stepped = stepped.select("node", least.alias("component"), (least < F.col("component")).alias("changed"))
        stepped.write.parquet(f"{folder}/labels-{turn}")
        stored = spark.read.parquet(f"{folder}/labels-{turn}")
        changed = stored.where("changed").limit(1).count()
        labels = stored.drop("changed")
        turn += 1
    return labels
