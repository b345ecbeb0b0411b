"""A keyed table kept as versioned Parquet snapshots, brought up to date per batch.

Each batch writes a complete new snapshot ``snapshots/<batch>`` from the
previous committed one, then records the batch in ``commits``. Re-running a
batch rewrites the same snapshot from the same predecessor, so retries are
idempotent; readers always see the newest committed snapshot. The tables
kept this way are aggregates (weekly facts), bounded by places x weeks,
not by detections.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotTable:
    """Versioned keyed table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("batch long").json(f"{self.root}/commits")
        except AnalysisException:
            return None

    def latest_batch(self, before: int | None = None) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("batch") < before)
        return commits.agg(F.max("batch")).first()[0]

    def read(self) -> DataFrame | None:
        """The newest committed snapshot, or None before the first commit."""
        batch = self.latest_batch()
        return None if batch is None else self.spark.read.parquet(f"{self.root}/snapshots/{batch}")

    def merge(self, changed: DataFrame, batch: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Add the rows of ``changed``; ``combine`` makes one row of all that share a key.

        ``changed`` is read once, and the rows of earlier batches come from the
        table itself, so a stream needs no state of its own beside it.
        """
        before = self.latest_batch(before=batch)
        if before is not None:
            changed = combine(self.spark.read.parquet(f"{self.root}/snapshots/{before}").unionByName(changed))
        self.commit(changed, batch)

    def commit(self, table: DataFrame, batch: int) -> None:
        """Write ``table`` as the snapshot of ``batch`` and record the batch."""
        table.write.mode("overwrite").parquet(f"{self.root}/snapshots/{batch}")
        self.spark.createDataFrame([(batch,)], "batch long").write.mode("append").json(f"{self.root}/commits")
