"""Session settings the jobs rely on, applied only where the caller left them unset."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from concurrent.futures import Executor, Future

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings that keep large runs healthy: adaptive execution re-plans
# joins from measured sizes (turning a small side into a broadcast only when its
# real size is under the threshold), coalesces small shuffle partitions, and splits
# skewed join partitions such as the hot subscription's payments.
ADAPTIVE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join partition even when doing so needs an extra shuffle: one key may
    # hold a third of all rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`ADAPTIVE_DEFAULTS` for keys the session does not set explicitly."""
    for key, value in ADAPTIVE_DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Warehouses created by the query entry points live under it, so every executor
    sees the same files. It must be set by the cluster (or by a test harness).
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for warehouse output"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_root` for one job's warehouse."""
    return f"{shared_root(spark)}/ledgerline-{label}-{uuid.uuid4().hex[:12]}"


_held = threading.local()


def hold(frame: DataFrame) -> DataFrame:
    """Persist a frame that a load reads several times, until its thread calls :func:`release`."""
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    _held.frames = [*getattr(_held, "frames", []), frame]
    return frame


def release() -> None:
    """Unpersist the frames this thread has held so far; tables that the caller cached stay cached."""
    for frame in getattr(_held, "frames", []):
        frame.unpersist()
    _held.frames = []


def start(spark: SparkSession, pool: Executor, work: Callable, *args) -> Future:
    """Run ``work(*args)`` in a thread of ``pool``, with this thread's Spark properties and tags."""
    return pool.submit(inheritable_thread_target(spark)(work), *args)
