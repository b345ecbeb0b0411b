"""A stored detection table that export files are loaded into exactly once.

Every load writes its new rows, its quarantined lines and its report on files
to folders of its own, and then one line into ``loads``. Readers see only what
``loads`` names, so a load that was stopped leaves nothing behind and can be
run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.schema import DETECTION_COLUMNS, DETECTION_SCHEMA
from pyrocast.sources.exports import ingest_lines
from pyrocast.sources.stored import file_system, stored

QUARANTINE = "file_name string, line_no long, line string, reason string"
FILES = "file_name string, digest decimal(38,0), added long, already_stored long"


class DetectionStore:
    """Detections under ``root``, one row for each detection id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _loads(self) -> list[str]:
        """Names of all finished loads; there is one for each run."""
        path, files = file_system(self.spark, f"{self.root}/loads")
        return [row.name for row in self.spark.read.schema("name string").json(f"{self.root}/loads").collect()] if files.exists(path) else []

    def _read(self, part: str, schema) -> DataFrame:
        paths = [f"{self.root}/{part}/{name}" for name in self._loads()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """All stored detections."""
        return self._read("detections", DETECTION_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Lines that were not loaded, with the reason."""
        return self._read("quarantine", QUARANTINE)

    def loaded_files(self) -> DataFrame:
        """Per loaded file: a digest of its lines, the rows it added and those whose id was stored already."""
        return self._read("files", FILES)

    def _finish(self, detections: DataFrame, quarantine: DataFrame, files: DataFrame) -> int:
        name = uuid.uuid4().hex
        for part, table in (("detections", detections), ("quarantine", quarantine), ("files", files)):
            table.write.parquet(f"{self.root}/{part}/{name}")
        added = self.spark.read.parquet(f"{self.root}/detections/{name}").count()
        self.spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").json(f"{self.root}/loads")
        return added

    def add(self, detections: DataFrame) -> int:
        """Stores detections with one row an id, but for ids stored already; returns how many were new."""
        new = detections.select(*DETECTION_COLUMNS).join(self.read().select("detection_id"), "detection_id", "left_anti")
        return self._finish(new.select(*DETECTION_COLUMNS), self.spark.createDataFrame([], QUARANTINE), self.spark.createDataFrame([], FILES))

    def load_exports(self, lines: DataFrame) -> int:
        """Adds the detections of export files (file_name, line_no, line) whose ids are new; returns their number.

        Files already loaded with the same lines are passed over. A stored row
        never changes. Of several new lines with one id, that of the smallest
        file name and line number counts. Malformed lines and lines without an
        id go to the quarantine.
        """
        digest = F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)"))
        files = lines.groupBy("file_name").agg(digest.alias("digest"))
        files = stored(files.join(self.loaded_files().select("file_name", "digest"), ["file_name", "digest"], "left_anti"), "new-files")
        good, quarantine = ingest_lines(lines.join(files.select("file_name"), "file_name", "left_semi"))
        unnamed = lines.join(good.where("detection_id IS NULL").select(F.col("source_file").alias("file_name"), "line_no"),
                             ["file_name", "line_no"], "left_semi").withColumn("reason", F.lit("missing_id"))
        good = good.where("detection_id IS NOT NULL")
        values = [c for c in DETECTION_COLUMNS if c not in ("detection_id", "ingested_at", "source_file")]
        first = F.min_by(F.struct("source_file", "line_no", *values), F.struct("source_file", "line_no"))
        new = good.join(self.read().select("detection_id"), "detection_id", "left_anti").groupBy("detection_id").agg(first.alias("first"))
        new = stored(new.select("detection_id", "first.*").withColumn("ingested_at", F.current_timestamp()), "new-detections")
        added = new.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("added"))
        rows = good.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
        report = (files.join(added, "file_name", "left").join(rows, "file_name", "left").fillna(0, ["added", "rows"])
                  .select("file_name", "digest", "added", (F.col("rows") - F.col("added")).alias("already_stored")))
        return self._finish(new.select(*DETECTION_COLUMNS), quarantine.unionByName(unnamed.select(quarantine.columns)), report)
