"""Daily incremental maintenance of the weekly fact table.

Each day's newly loaded detections (one calendar date of ``ingested_at``)
form a batch. The stored table keeps, per weekly key, the sums, counts and
maxima its means need, so a batch merges by key: new keys are inserted and
existing keys combined. A ledger beside it holds a digest of every merged row
with its number of copies, by batch date. Re-applying a batch is therefore a
no-op, a row that arrives later is added whatever its load time, and a rerun
after a stop picks up where it left off.

Merging is associative and commutative, so several pending days can be
merged in one job (a backfill) with the same result as applying them one
by one in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.functions.calendar import utc_date
from pyrocast.operators.cleaning import clean_detections
from pyrocast.schema import WEEKLY_KEYS
from pyrocast.sources.stored import discard, stored
from pyrocast.streaming.detections import facts_from_partials, weekly_partials
from pyrocast.streaming.snapshots import SnapshotTable


def batch_date(col: str = "ingested_at") -> F.Column:
    """The batch a detection belongs to: the UTC calendar date it was loaded."""
    return utc_date(col)


def _merge(stored: DataFrame | None, partials: DataFrame) -> DataFrame:
    if stored is None:
        return partials
    both = stored.unionByName(partials)
    return both.groupBy(*WEEKLY_KEYS).agg(
        F.sum("frp_sum").alias("frp_sum"), F.sum("rows").alias("rows"),
        F.max("frp_max").alias("frp_max"), F.sum("precipitation_total").alias("precipitation_total"),
        F.max("dry_days_max").alias("dry_days_max"),
        F.sum("latitude_sum").alias("latitude_sum"), F.sum("latitude_n").alias("latitude_n"),
        F.sum("longitude_sum").alias("longitude_sum"), F.sum("longitude_n").alias("longitude_n"))


DIGEST = ["row_digest", "row_check"]


class WeeklyFactStore:
    """The stored weekly partials plus the ledger of merged rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = SnapshotTable(spark, f"{self.root}/partials", WEEKLY_KEYS)

    def merged(self) -> DataFrame:
        """Digests of merged rows with their copies: (version, batch_date, row_digest, row_check, copies)."""
        version = self.table.latest_batch()
        schema = "row_digest long, row_check long, copies long, version long, batch_date date"
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/merged").where(F.col("version") <= version)

    def apply(self, detections: DataFrame) -> int:
        """Merge the rows of ``detections`` that are not merged yet.

        Equal rows of one call each count; given again, they are the same rows.
        Returns how many batch dates gave new rows (0 when all were applied).
        """
        columns = detections.columns
        rows = (detections.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("batch_date", batch_date())
                .withColumns({"row_digest": F.xxhash64(*columns), "row_check": F.xxhash64(F.lit(1), *reversed(columns))}))
        # The ledger is partitioned by date; only the dates given are read.
        ledger = self.merged().groupBy("batch_date", *DIGEST).agg(F.sum("copies").alias("before"))
        pending = stored(rows.join(ledger, ["batch_date", *DIGEST], "left")
                         .withColumn("copies", F.col("copies") - F.coalesce("before", F.lit(0))).where("copies > 0").drop("before"), "pending-rows")
        n_new = pending.select("batch_date").distinct().count()
        if n_new == 0:
            return 0
        version = (self.table.latest_batch() or 0) + 1
        copies = pending.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*columns)
        merged = _merge(self.table.read(), weekly_partials(clean_detections(copies)))
        pending.select(*DIGEST, "copies", "batch_date").write.mode("overwrite").partitionBy("batch_date").parquet(f"{self.root}/merged/version={version}")
        self.table.commit(merged, version)
        discard(pending)
        return n_new

    def facts(self) -> DataFrame:
        """The weekly facts table (means, maxima, sums) of everything merged."""
        return facts_from_partials(self.table.read())
