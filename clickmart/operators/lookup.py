"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.  A product
# row is well under 1 KiB, so this bounds the broadcast to a few hundred MiB.
MAX_BROADCAST_ROWS = 500_000


def lookup_join(facts: DataFrame, dimension: DataFrame, on: Column | str | list[str],
                how: str = "left", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a large table to a dimension.

    The dimension is counted first (a cheap job on a small table).  Up to
    ``max_rows`` it is broadcast, so the large side is never shuffled;
    beyond that the join is left to a shuffle join, which AQE may still turn
    into a broadcast or split for skew at run time.
    """
    rows = dimension.count()
    if rows <= max_rows:
        return facts.join(F.broadcast(dimension), on, how)
    return facts.join(dimension, on, how)
