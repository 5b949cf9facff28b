"""Join helpers: broadcast a lookup only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups whose planned size is at most this many bytes are broadcast.
MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def planned_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of `df` (file sizes for a scan), computed without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark `df` for broadcast when its planned size is at most `max_bytes`.

    A lookup that grows past the bound is joined with a regular shuffle join instead (which
    AQE may still turn into a broadcast once it has measured the real size).
    """
    if planned_size_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
