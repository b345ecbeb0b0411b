"""Size-checked broadcasting.

A side is broadcast only after counting it: lookup tables here (encoders,
centroids, thresholds, the risk map) are bounded by the number of places or
labels, not by detections, but the check keeps that an observed fact. Above
the limit the join is left to the planner (sort-merge or AQE's choice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a lookup table is joined without a broadcast hint.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``limit`` rows, else ``df``."""
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def broadcaster(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT):
    """One size check for a table joined several times: returns a function
    that adds the broadcast hint when ``df`` is within ``limit`` rows."""
    small = df.limit(limit + 1).count() <= limit
    return F.broadcast if small else (lambda d: d)
