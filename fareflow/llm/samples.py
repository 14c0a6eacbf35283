"""Bounded, repeatable samples of labelled documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``text``, ``label`` (0 or 1) and the columns to ``keep`` of at most ``rows`` documents, half of them from each class where both suffice.

    Rows of ``labels`` are picked by the hash of their ``doc_id``, so that a
    repeated call picks the same ones. Rows without a label or text are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null")
    order = (F.xxhash64("doc_id"), "doc_id")
    classes = [known.where(F.col("label") == value).orderBy(*order).limit(rows // 2) for value in (0, 1)]
    picked = reduce(DataFrame.unionAll, classes).distinct()
    texts = documents.select("doc_id", "text", *keep).where("text is not null")
    return texts.join(picked, "doc_id").select("text", "label", *keep)
