"""Spark session settings and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for.  AQE re-plans joins at runtime (small
# aggregated sides become broadcasts, skewed partitions are split), and the
# session time zone is pinned so that timestamps print as UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (deduplicated round keys, first arrival per match
    # number) grows with the log; RocksDB keeps it on local disk instead of
    # the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "roundlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Jobs that must cut lineage or keep scratch tables write below this folder
    so that every executor can read them back.  It comes from
    ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).  On a
    cluster a missing setting is an error rather than a silent fall-back to
    a machine-local folder; only a ``local[...]`` session, whose executors all
    share one machine, gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    ck = sc.getCheckpointDir()
    if not ck:
        ck = spark.conf.get("spark.checkpoint.dir", None)
        if ck:
            sc.setCheckpointDir(ck)
    if not ck and sc.master.startswith("local"):
        ck = tempfile.mkdtemp(prefix="roundlens-")
        sc.setCheckpointDir(ck)
        ck = sc.getCheckpointDir() or ck
    if not ck:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            "or call SparkContext.setCheckpointDir")
    return ck.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder."""
    return f"{shared_dir(spark)}/roundlens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return it, so
    that a result used by several later steps is computed once and survives
    the loss of an executor.  The lineage is cut; the partitioning is kept.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df, max_rows: int = 1_000_000):
    """``df``, marked to be sent to every task if a count finds few enough rows.

    Larger tables are left to Spark's own choice of join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
