"""Spark session settings and shared storage locations.

Jobs read ``spark.checkpoint.dir`` from the running session: on a cluster it
must name shared storage (HDFS, S3, ...).  Only a local session without that
setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, adaptive execution with skew-join
# splitting, and Arrow for the few pandas-backed steps.
SESSION_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # JSON lap records may repeat a key; the last value wins, as in common JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "laptrace",
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.setdefault("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Pin the runtime SQL settings the operators depend on (UTC above all)."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written stage tables.

    Uses the session's ``spark.checkpoint.dir``.  If it is unset, a local
    session gets a new scratch folder; a cluster session must set it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="laptrace-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Where whole jobs write their tables when no path is given.

    ``laptrace.output.dir`` wins; otherwise a new folder under the checkpoint root.
    """
    configured = spark.conf.get("laptrace.output.dir", None)
    if configured:
        return configured.rstrip("/") + "/" + uuid.uuid4().hex[:12]
    return scratch_path(spark, "laptrace-out")


def side_by_side(spark: SparkSession, calls: list[Callable[[], object]], most: int | None = None) -> list:
    """The results of calls that start Spark jobs, ``most`` of them at a time (by default all).

    Fitting a boosted model is a long row of small jobs, which leaves most of a cluster idle.
    """
    checkpoint_root(spark)
    own = inheritable_thread_target(spark)
    with ThreadPool(max(1, min(len(calls), most or len(calls)))) as pool:
        return [running.get() for running in [pool.apply_async(own(call)) for call in calls]]
