"""Aggregates with exact, reproducible rounding.

Means of money and durations are reported to 2 decimals, rounded half away
from zero from the exact mean. Averaging doubles and rounding the result is
unstable at half-cent ties and depends on summation order, so the sums are
taken in decimal arithmetic, which is exact and order independent. The
decimal sums stay mergeable, so partial aggregation still happens map-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fares and durations are read into this decimal type before summing.
EXACT_DECIMAL = "decimal(38,8)"


def _exact(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(EXACT_DECIMAL)


def exact_mean_2dp(col: Column | str) -> Column:
    """Exact mean of the non-NULL values, rounded half-up to 2 decimals; NULL if none."""
    return F.round(F.avg(_exact(col)), 2).cast("double")


def exact_sum_2dp(col: Column | str) -> Column:
    """Exact sum of the non-NULL values, rounded half-up to 2 decimals; NULL if none."""
    return F.round(F.sum(_exact(col)), 2).cast("double")


def plain_mean(col: Column | str) -> Column:
    """Unweighted, unrounded mean of a double column, NULLs skipped.

    The sum is exact (decimal), then divided once in double, so the value does
    not depend on how rows are split across partitions.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.try_cast("decimal(38,10)")).cast("double") / F.count(c)
