"""City text quality: spellings that group apart but mean the same city.

The folded form is NFC-normalised, stripped of surrounding white space and
lower-cased. Folding runs as a vectorised pandas UDF over the distinct city
texts only (a few per city), after Spark has aggregated the metric rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def fold_city(city: pd.Series) -> pd.Series:
    return city.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower()
    )


def city_variants(metrics: DataFrame) -> DataFrame:
    """City texts sharing a folded form with at least one other distinct text."""
    per_text = (
        metrics.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("events").alias("events"))
    )
    folded = per_text.withColumn("folded", fold_city(F.col("city")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        folded.withColumn("spellings", spellings)
        .where(F.col("spellings") > 1)
        .select("city", "folded", "rows", "events")
    )


# Equivalent SQL (DuckDB).

CITY_VARIANTS_SQL = """WITH per_text AS (
    SELECT city, count(*) AS rows, sum(events)::BIGINT AS events,
           lower(trim(nfc_normalize(city))) AS folded
    FROM minute_metrics WHERE city IS NOT NULL GROUP BY city
)
SELECT city, folded, rows, events FROM per_text
WHERE folded IN (SELECT folded FROM per_text GROUP BY folded HAVING count(*) > 1)"""
