"""Join helpers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the side has at most ``max_rows`` rows.

    The side is persisted while it is counted, so the join reads the rows the
    check computed instead of recomputing them.  Above the bound the side is
    returned unhinted and the planner shuffles both sides (adaptive execution
    then splits skewed keys).
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept
