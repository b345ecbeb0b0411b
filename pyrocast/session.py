"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every pyrocast session wants: adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting), UTC wall time, and
# removal of the session's own checkpoint files once nothing references them.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pyrocast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with pyrocast's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, bundles and stored tables.

    It is ``spark.checkpoint.dir`` when the cluster names one. A local
    session without that setting gets a fresh folder of its own for the
    life of the application; a cluster session without it is an error,
    since a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if sc.applicationId not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="pyrocast-")
    return _LOCAL_ROOTS[sc.applicationId]


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the work root, named ``name-<unique>``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure RDD-level checkpoints (used by iterative fits) have a home."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")
