"""Alerts for places whose fires turn intense while detections stream in."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pyrocast.operators.cleaning import clean_detections
from pyrocast.schema import WEEKLY_KEYS
from pyrocast.streaming.detections import detection_stream

ALERTS = "week int, municipality string, state string, year int, month int, biome string, alerted_us long, detections long, frp_mean double"
STATE = "detections long, frp_sum double, alerted boolean"
# A mean this close to the limit, relative to it, counts as reaching it.
TOLERANCE = 1e-9


def fire_alerts(detections: DataFrame, high: float, year: int) -> DataFrame:
    """One row for every place and week of ``year`` when its mean intensity first reaches ``high``.

    ``detections`` is a stream in load order. Each key keeps the number and sum
    of its detections; the mean is looked at after every load time, all rows of
    one load time together, and an alert is given once, even if the mean falls
    again or late rows arrive. Only sums by load time are held in memory, so a
    batch may have any number of detections for one place.
    """

    def watch(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        count, total, alerted = state.get if state.exists else (0, 0.0, False)
        if alerted:
            return
        loads = pd.concat([chunk.groupby("loaded_us")["frp"].agg(["count", "sum"]) for chunk in chunks])
        for load in loads.groupby(level=0).sum().sort_index().itertuples():
            count, total = count + int(load.count), total + float(load.sum)
            if total / count >= high - abs(high) * TOLERANCE:
                alerted = True
                yield pd.DataFrame([(*key, load.Index, count, total / count)], columns=[c.split()[0] for c in ALERTS.split(", ")])
                break
        state.update((count, total, alerted))

    clean = clean_detections(detections).where(F.col("year") == year).dropna(subset=WEEKLY_KEYS)
    alerts = (clean.select(*WEEKLY_KEYS, "frp", F.unix_micros("ingested_at").alias("loaded_us")).groupBy(*WEEKLY_KEYS)
              .applyInPandasWithState(watch, ALERTS, STATE, "append", GroupStateTimeout.NoTimeout))
    return alerts.select(*WEEKLY_KEYS, F.timestamp_micros("alerted_us").alias("alerted_at"), "detections", "frp_mean")


def run_fire_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str, high: float, year: int,
                    files_per_batch: int | None = None) -> DataFrame:
    """Appends the alerts of all files landed since the last run to the table ``out`` and returns it.

    Files are taken in the order they landed; rows of one load time must lie in
    one batch. A run after a stop goes on from ``checkpoint`` and neither
    repeats nor loses an alert, since ``out`` counts only files of finished
    batches."""
    alerts = fire_alerts(detection_stream(spark, landing, files_per_batch), high, year)
    (alerts.writeStream.format("parquet").outputMode("append").option("path", out).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(alerts.schema).parquet(out)
