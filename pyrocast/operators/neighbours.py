"""Exact nearest neighbours among many vectors, by a k-d tree of cells.

The tree is planned from a bounded sample and cuts space at medians, so cells
follow the local density: an outlier stretches no cell but its own. A query
first looks around its own cell; the distance found there says which other
cells can hold anything nearer, and only those are searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.sources.stored import discard, stored

# Vectors that plan the tree, at most; vectors in a cell on average while the sample allows it.
SAMPLE, CELL_VECTORS, SAMPLED_IN_CELL = 1 << 16, 2048, 16
DISTANCES_AT_ONCE = 1 << 20


class Cut(NamedTuple):
    """Vectors whose ``axis`` is at most ``value`` lie below; a leaf of the tree is the number of its cell."""

    axis: int
    value: float
    below: Cut | int
    above: Cut | int


def plan_cells(sample: np.ndarray, cells: int, first: int = 0) -> Cut | int:
    """Cuts at medians into up to ``cells`` cells, numbered from ``first``."""
    if cells > 1:
        for axis in np.argsort(-np.subtract(*np.percentile(sample, (90, 10), axis=0)), kind="stable"):
            values = np.unique(sample[:, axis])
            if len(values) > 1:
                value = min(np.median(sample[:, axis]), values[-2])
                low = sample[:, axis] <= value
                share = min(cells - 1, max(1, round(cells * low.mean())))
                return Cut(int(axis), float(value), plan_cells(sample[low], share, first),
                           plan_cells(sample[~low], cells - share, first + share))
    return first


def visit(tree: Cut | int, points: np.ndarray, radius: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(cell, rows) for every cell that comes within a point's radius; with radius -1 only the cell it lies in."""

    def go(node: Cut | int, rows: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if not len(rows):
            return
        if not isinstance(node, Cut):
            yield node, rows
            return
        offset = points[rows, node.axis] - node.value
        for child, outside in ((node.below, np.maximum(offset, 0)), (node.above, np.maximum(-offset, 0))):
            further = gaps.copy()
            further[:, node.axis] = np.maximum(further[:, node.axis], outside)
            inside = (offset <= 0) if child is node.below else (offset > 0)
            # A little more than the radius, against rounding.
            near = np.sqrt((further ** 2).sum(axis=1)) <= radius[rows] * (1 + 1e-9)
            own = (gaps == 0).all(axis=1) & inside
            stay = own | near
            yield from go(child, rows[stay], further[stay])

    yield from go(tree, np.arange(len(points)), np.zeros(points.shape))


def _matrix(table: pa.Table | pa.RecordBatch, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([table.column(f"f{i}").to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch)
                            else table[f"f{i}"].to_numpy() for i in range(len(features))])


def _deal(tree: Cut | int, features: Sequence[str]):
    def deal(batches):
        for batch in batches:
            names = batch.schema.names
            found = list(visit(tree, _matrix(batch, features), batch.column(names.index("radius")).to_numpy(zero_copy_only=False)))
            rows = np.concatenate([rows for _, rows in found]) if found else np.zeros(0, np.int64)
            cells = np.repeat([cell for cell, _ in found], [len(rows) for _, rows in found]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cells), *batch.take(pa.array(rows)).columns], names=["cell", *names])

    return deal


def _search(features: Sequence[str]):
    """For each query in a cell its nearest other vectors there, as many as it needs at most."""

    def search(table: pa.Table) -> pa.Table:
        need, ids, copies = (table[name].to_numpy() for name in ("need", "id", "copies"))
        vectors = _matrix(table, features)
        points, queries = np.flatnonzero(need == 0), np.flatnonzero(need > 0)
        points = points[np.argsort(ids[points])]
        most, parts = int(need.max(initial=0)), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        rows = max(1, DISTANCES_AT_ONCE // max(1, len(points)))
        for at in range(0, len(queries) if len(points) else 0, rows):
            some = queries[at:at + rows]
            distance = np.sqrt(sum((vectors[some, i][:, None] - vectors[points, i][None, :]) ** 2 for i in range(len(features))))
            distance[ids[some][:, None] == ids[points][None, :]] = np.inf
            limit = np.partition(distance, min(most, len(points)) - 1, axis=1)[:, min(most, len(points)) - 1]
            q, p = np.nonzero((distance <= limit[:, None]) & np.isfinite(distance))
            order = np.lexsort((p, distance[q, p], q))  # points are in order of their ids
            q, p = q[order], p[order]
            first = np.searchsorted(q, q)
            kept = np.arange(len(q)) - first < need[some][q]
            parts.append((some[q[kept]], points[p[kept]], distance[q[kept], p[kept]]))
        q, p, distance = (np.concatenate(column) for column in zip(*parts))
        return pa.table({"id": pa.array(ids[q], pa.string()), "need": pa.array(need[q], pa.int64()), "near": pa.array(ids[p], pa.string()),
                         "copies": pa.array(copies[p], pa.int64()), "distance": pa.array(distance, pa.float64())})

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, features: Sequence[str]) -> DataFrame:
    """For each query vector, its nearest other vectors until their copies
    cover the query's ``_need`` rows: (``_vid``, ``_nbr``, ``_before``, ``_through``).

    ``vectors`` holds distinct feature vectors with ``_vid`` and copy count
    ``_m``; ``queries`` holds ``_vid``, the features and ``_need`` (> 0).
    Neighbours are ordered by distance, ties by id; ``_before`` and
    ``_through`` are the copies counted before and through each neighbour.
    """
    columns = [F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)]
    points = stored(vectors.select(F.col("_vid").alias("id"), F.col("_m").cast("long").alias("copies"), F.lit(0).cast("long").alias("need"),
                                   F.lit(-1.0).alias("radius"), *columns), "vectors")
    asked = queries.select(F.col("_vid").alias("id"), F.lit(0).cast("long").alias("copies"), F.col("_need").cast("long").alias("need"),
                           F.lit(-1.0).alias("radius"), *columns)
    total = points.count()
    sample = np.array([row[4:] for row in points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]).reshape(-1, len(features))
    tree = plan_cells(sample, max(1, min(math.ceil(total / CELL_VECTORS), len(sample) // SAMPLED_IN_CELL))) if total else 0
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema)

    def search(some: DataFrame) -> DataFrame:
        dealt = points.unionByName(some).mapInArrow(_deal(tree, features), f"cell long, {schema}")
        return dealt.groupBy("cell").applyInArrow(_search(features), "id string, need long, near string, copies long, distance double")

    order = Window.partitionBy("id").orderBy("distance", "near")  # a few rows from each cell visited

    def counted(found: DataFrame) -> DataFrame:
        through = F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, 0))
        return found.withColumn("through", through).where(F.col("through") - F.col("copies") < F.col("need"))

    home = stored(counted(search(asked)), "nearest-in-cell")
    reach = home.groupBy("id").agg(F.max("distance").alias("reach"), F.max("through").alias("held"))
    # Without enough vectors in its own cell a query looks everywhere.
    wide = F.when(F.col("held") >= F.col("need"), F.col("reach")).otherwise(float("inf"))
    again = asked.join(reach, "id", "left").withColumn("radius", F.coalesce(wide, F.lit(float("inf")))).select(asked.columns)
    nearest = stored(counted(search(again).drop("through")), "nearest")
    discard(home, points)
    return nearest.select(F.col("id").alias("_vid"), F.col("near").alias("_nbr"), (F.col("through") - F.col("copies")).alias("_before"),
                          F.col("through").alias("_through"))
