"""Per-round evaluation of a boosted-tree ensemble.

The error after each boosting round needs every prefix of the ensemble.
The ensemble itself is model-sized (trees x nodes) and shipped to the tasks;
the scored rows stay distributed. Each task walks its batches through all
trees with NumPy, keeps the running sum of tree outputs, and emits per-round
error sums; Spark adds them up across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrocast.ml.boosting import Ensemble, feature_values


def round_rmse(ensemble: Ensemble, rows: DataFrame, features: Sequence[str], label: str, log_target: bool) -> DataFrame:
    """RMSE of the first r trees for every round r: (round, test_rmse)."""
    n_rounds = len(ensemble.value)
    data = rows.select(*[v.alias(f"f{i}") for i, v in enumerate(feature_values(features))],
                       F.col(label).cast("double").alias("y"))

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sse = np.zeros(n_rounds)
        count = 0
        for pdf in batches:
            if pdf.empty:
                continue
            y = pdf["y"].to_numpy(dtype=float)
            running = np.zeros(len(pdf))
            for r, output in enumerate(ensemble.outputs([pdf[f"f{i}"].to_numpy(dtype=float) for i in range(len(features))])):
                running += output
                pred = np.expm1(running) if log_target else running
                sse[r] += float(np.sum((y - pred) ** 2))
            count += len(pdf)
        yield pd.DataFrame({"round": np.arange(1, n_rounds + 1, dtype=np.int32), "sse": sse,
                            "n": np.full(n_rounds, count, dtype=np.int64)})

    per_task = data.mapInPandas(errors, "round int, sse double, n long")
    return (per_task.groupBy("round").agg(F.sum("sse").alias("sse"), F.sum("n").alias("n"))
            .select("round", F.sqrt(F.col("sse") / F.col("n")).alias("test_rmse")))
