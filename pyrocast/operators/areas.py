"""Where fires cluster, and where brigades reach most of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.functions.calendar import parse_pass_time
from pyrocast.operators.cleaning import deduplicate_detections
from pyrocast.operators.links import EARTH_KM
from pyrocast.sources.stored import stored

# Cells to a degree of latitude and longitude.
CELLS = 2
SIGNIFICANT = 1.96
BASES = "state string, position int, municipality string, latitude double, longitude double, places long, detections long, covered_share double"
# Distances computed at a time when the gain of every place is added up.
DISTANCES = 1 << 22


def on_the_map(detections: DataFrame) -> DataFrame:
    """Detections once each, with valid coordinates."""
    return deduplicate_detections(detections).where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def fire_hot_spots(detections: DataFrame) -> DataFrame:
    """Detections per half-degree cell and year, with the Getis-Ord score of the cell and its neighbours.

    Every cell that ever burned has a row for every year with detections. A
    high ``z`` says that the neighbourhood has more fires than chance would
    put there; it is null where all cells have equal counts. The grid is flat
    and has at most 260,000 cells.
    """
    rows = on_the_map(detections).select(
        F.year(parse_pass_time("pass_time")).alias("year"), F.floor(F.col("latitude") * CELLS).alias("row"),
        F.floor(F.col("longitude") * CELLS).alias("column")).where("year IS NOT NULL")
    counts = stored(rows.groupBy("row", "column", "year").agg(F.count(F.lit(1)).alias("n")), "cell-counts")
    years = F.array(*[F.lit(r.year) for r in counts.select("year").distinct().collect()]).cast("array<int>")
    by_year = F.map_from_entries(F.collect_list(F.struct("year", "n")))
    cells = (counts.groupBy("row", "column").agg(by_year.alias("by_year")).withColumn("year", F.explode(years))
             .select("row", "column", "year", F.coalesce(F.try_element_at("by_year", "year"), F.lit(0)).alias("n")))
    steps = F.array(*[F.struct(F.lit(i).alias("down"), F.lit(j).alias("right")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    own = F.when((F.col("s.down") == 0) & (F.col("s.right") == 0), F.col("n"))
    near = (cells.withColumn("s", F.explode(steps))
            .groupBy("year", (F.col("row") + F.col("s.down")).alias("row"), (F.col("column") + F.col("s.right")).alias("column"))
            .agg(F.max(own).alias("detections"), F.sum("n").cast("double").alias("around"), F.count(F.lit(1)).cast("double").alias("k"))
            .where("detections IS NOT NULL"))
    of_year = Window.partitionBy("year")
    count = F.col("detections").cast("double")
    near = near.withColumns({"cells": F.count(F.lit(1)).over(of_year).cast("double"), "total": F.sum(count).over(of_year),
                             "squares": F.sum(count * count).over(of_year)})
    spread = F.expr("sqrt(try_divide((cells * squares - total * total) * (cells * k - k * k), cells - 1))")
    z = F.try_divide(F.expr("cells * around - k * total"), spread)
    return near.select("year", (F.col("row") / CELLS).alias("cell_lat"), (F.col("column") / CELLS).alias("cell_lon"), "detections",
                       z.alias("z"), F.coalesce(z >= SIGNIFICANT, F.lit(False)).alias("hot"))


def _choose_bases(places: pd.DataFrame, bases: int, reach_km: float) -> pd.DataFrame:
    """The bases of one state, each where it adds most detections to those in reach."""
    places = places.assign(order=places["municipality"].map(str.encode)).sort_values("order", ignore_index=True)
    latitude, longitude = np.radians(places["latitude"].to_numpy()), np.radians(places["longitude"].to_numpy())
    fires, open_ = places["n"].to_numpy(), np.ones(len(places), bool)

    def in_reach(these: slice) -> np.ndarray:
        a = np.sin((latitude[these, None] - latitude) / 2) ** 2
        a += np.cos(latitude[these, None]) * np.cos(latitude) * np.sin((longitude[these, None] - longitude) / 2) ** 2
        near = 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(a, 1))) <= reach_km
        near[np.arange(len(near)), np.arange(len(places))[these]] = True
        return near

    found, step = [], max(1, DISTANCES // len(places))
    while open_.any() and len(found) < bases:
        gains = np.concatenate([in_reach(slice(at, at + step)) @ (fires * open_) for at in range(0, len(places), step)])
        best = int(gains.argmax())
        new = in_reach(slice(best, best + 1))[0] & open_
        open_ &= ~new
        place = places.iloc[best]
        found.append((place["state"], len(found) + 1, place["municipality"], place["latitude"], place["longitude"],
                      int(new.sum()), int(gains[best]), float(fires[~open_].sum() / fires.sum())))
    return pd.DataFrame(found, columns=[field.split()[0] for field in BASES.split(", ")])


def brigade_base_plan(detections: DataFrame, bases: int = 5, reach_km: float = 150.0) -> DataFrame:
    """Where each state should station its brigades: places chosen in turn, each for the detections it newly reaches.

    Detections are first summed up by municipality, so a state's task holds one row for each of its places."""
    places = on_the_map(detections).dropna(subset=["municipality", "state"]).groupBy("state", "municipality").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"), F.count(F.lit(1)).alias("n"))
    return places.groupBy("state").applyInPandas(lambda state: _choose_bases(state, bases, reach_km), BASES)
