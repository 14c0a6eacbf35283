"""A fixed-size filter of the hashes a later join can match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 22


def filled_slots(hashes: DataFrame, column: str) -> np.ndarray:
    """Which of ``SLOTS`` slots hold a hash of the column, as booleans.

    The result has 4 MB at any input size. With very many hashes most slots fill
    up and the filter lets more through; whatever it drops has no match.
    """
    slot = F.pmod(F.col(column), F.lit(SLOTS)).cast("int").alias("slot")
    found = hashes.where(F.col(column).isNotNull()).select(slot).distinct().toArrow()["slot"].to_numpy()
    filled = np.zeros(SLOTS, bool)
    filled[found] = True
    return filled


def in_slots(hashes: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash falls into a filled slot."""
    return filled[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)]

