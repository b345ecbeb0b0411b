"""Streaming jobs over landed detection files (Parquet, raw detection schema)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.functions.calendar import parse_pass_time
from pyrocast.operators.cleaning import clean_detections, deduplicate_detections
from pyrocast.schema import DETECTION_COLUMNS, DETECTION_SCHEMA, WEEKLY_KEYS
from pyrocast.sources.stored import discard, stored
from pyrocast.streaming.snapshots import SnapshotTable


def detection_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Detections landing as Parquet files in ``landing``, schema declared."""
    reader = spark.readStream.schema(DETECTION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    return q


# --- first-arrival deduplication -------------------------------------------------

def dedup_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Append the batch's new detection ids (their earliest row) to ``out``.

    Ids already stored by earlier batches are dropped. The write goes to
    ``batch=<id>``, overwritten on a retry, and earlier batches are the only
    ones consulted, so a replayed batch gives the same rows.
    """
    batch = batch.select(*DETECTION_COLUMNS)
    try:
        seen = spark.read.parquet(out).where(F.col("batch") < batch_id).select("detection_id")
    except AnalysisException:
        seen = None
    repeated = [] if seen is None else _seen_before(batch, seen)
    if repeated:
        batch = batch.join(repeated[-1], "detection_id", "left_anti")
    deduplicate_detections(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    discard(*repeated)


def _seen_before(batch: DataFrame, seen: DataFrame) -> list[DataFrame]:
    """Stored tables, the last with the ids of ``seen`` that ``batch`` has too.

    All stored ids are looked through for every batch, so only their hashes are
    shuffled; the ids themselves are compared where hashes meet.
    """
    digest = F.xxhash64("detection_id").alias("digest")
    met = stored(batch.select(digest).join(seen.select(digest), "digest", "left_semi").distinct(), "met-digests")
    ids = seen.withColumn("digest", digest).join(met, "digest", "left_semi").select("detection_id").distinct()
    return [met, stored(ids, "seen-ids")]


def run_stream_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Deduplicate the detection stream by id with no watermark: every id seen
    is remembered, so a re-delivery months later is still dropped. Files must
    land in ingestion order; the earliest delivery of an id is kept."""
    stream = detection_stream(spark, landing, files_per_batch)
    _run(stream.writeStream.foreachBatch(lambda df, i: dedup_batch(spark, df, i, out)), checkpoint)
    return read_stream_dedup(spark, out)


def read_stream_dedup(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*DETECTION_COLUMNS)


# --- running totals ------------------------------------------------------------------

TOTAL_KEYS = ["municipality", "state", "biome", "month"]


def running_totals(stream: DataFrame) -> DataFrame:
    """Per (municipality, state, biome, month), NULL a value of each: rows,
    located rows and coordinate sums. State is bounded by places x biomes x 12."""
    month = F.month(parse_pass_time("pass_time"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (stream.withColumn("month", month).groupBy(*TOTAL_KEYS)
            .agg(F.count(F.lit(1)).alias("detections"),
                 F.count_if(located).alias("located"),
                 F.sum(F.when(located, F.col("latitude"))).alias("latitude_sum"),
                 F.sum(F.when(located, F.col("longitude"))).alias("longitude_sum")))


def run_running_totals(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Keep the totals table current; each batch rewrites it from the full
    state and republishes the biome, month and state counts and the
    centroids derived from it (``<out>/count_by_*``, ``<out>/centroids``)."""
    totals = running_totals(detection_stream(spark, landing, files_per_batch))
    table = SnapshotTable(spark, out, TOTAL_KEYS)

    def sink(df: DataFrame, batch_id: int) -> None:
        table.commit(df, batch_id)
        state = table.read()
        for key in ("biome", "month", "state"):
            totals_by(state, key).write.mode("overwrite").parquet(f"{out}/count_by_{key}")
        centroids_from_totals(state).write.mode("overwrite").parquet(f"{out}/centroids")

    _run(totals.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)
    return read_totals(spark, out)


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    table = SnapshotTable(spark, out, TOTAL_KEYS).read()
    cols = TOTAL_KEYS + ["detections", "located", "latitude_sum", "longitude_sum"]
    return table.select(*cols)


def totals_by(totals: DataFrame, key: str) -> DataFrame:
    """Detections per non-NULL ``key`` (biome, month or state) from the totals."""
    return (totals.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum("detections").alias("detections")))


def centroids_from_totals(totals: DataFrame) -> DataFrame:
    """Mean coordinates per (municipality, state, biome) from the totals."""
    keys = ["municipality", "state", "biome"]
    return (totals.where(F.col("municipality").isNotNull() & F.col("state").isNotNull()
                         & F.col("biome").isNotNull())
            .groupBy(*keys)
            .agg(F.try_divide(F.sum("latitude_sum"), F.sum("located")).alias("latitude"),
                 F.try_divide(F.sum("longitude_sum"), F.sum("located")).alias("longitude"),
                 F.sum("detections").alias("detections")))


# --- weekly facts --------------------------------------------------------------------

def weekly_partials(clean: DataFrame) -> DataFrame:
    """Mergeable weekly state: sums, counts and maxima per weekly key."""
    keyed = clean
    for k in WEEKLY_KEYS:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.groupBy(*WEEKLY_KEYS).agg(
        F.sum("frp").alias("frp_sum"), F.count(F.lit(1)).alias("rows"),
        F.max("frp").alias("frp_max"), F.sum("precipitation").alias("precipitation_total"),
        F.max("dry_days").alias("dry_days_max"),
        F.sum("latitude").alias("latitude_sum"), F.count("latitude").alias("latitude_n"),
        F.sum("longitude").alias("longitude_sum"), F.count("longitude").alias("longitude_n"))


def facts_from_partials(partials: DataFrame) -> DataFrame:
    """Weekly facts (means, maxima, sums) from stored partial aggregates."""
    return partials.select(
        *WEEKLY_KEYS, (F.col("frp_sum") / F.col("rows")).alias("frp_mean"), "frp_max",
        "precipitation_total", "dry_days_max",
        F.try_divide(F.col("latitude_sum"), F.col("latitude_n")).alias("latitude"),
        F.try_divide(F.col("longitude_sum"), F.col("longitude_n")).alias("longitude"))


def merge_partials(partials: DataFrame) -> DataFrame:
    """One row of sums, counts and maxima for each weekly key from several."""
    maxima = ("frp_max", "dry_days_max")
    return partials.groupBy(*WEEKLY_KEYS).agg(*[
        (F.max(c) if c in maxima else F.sum(c)).alias(c) for c in partials.columns if c not in WEEKLY_KEYS])


def run_weekly_facts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Keep weekly facts current: the stored snapshot table holds every week's
    sums and counts, and each batch adds its own to them, so a late row updates
    its week however late it is."""
    table = SnapshotTable(spark, out, WEEKLY_KEYS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(weekly_partials(clean_detections(batch)), batch_id, merge_partials)

    _run(detection_stream(spark, landing, files_per_batch).writeStream.foreachBatch(sink), checkpoint)
    return read_weekly_facts(spark, out)


def read_weekly_facts(spark: SparkSession, out: str) -> DataFrame:
    return facts_from_partials(SnapshotTable(spark, out, WEEKLY_KEYS).read())
