"""Size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables whose estimated size is at most this are shipped to every task.
BROADCAST_BYTES_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and the plan;
    no job runs).  It never underestimates a plain scan, filter or projection."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is within
    ``max_bytes``; otherwise leave the join to the planner and to adaptive
    execution, which re-checks actual sizes at run time and can still switch
    to a broadcast or split skewed partitions."""
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
