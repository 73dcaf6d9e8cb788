"""Broadcast only what is proven small.

A dimension read from storage has no size bound in its type, so before
hinting a broadcast we count it, stopping as soon as the bound is exceeded.
Beyond the bound the join is left to Spark's shuffle join (with adaptive skew
handling), which scales with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a dimension is shipped to every task; at a few hundred
# bytes per row this stays well under executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``."""
    if max_rows <= 0:
        return df
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
