"""Session settings and the shared working folder.

All order times are UTC.  Date and hour derivations (``to_date``,
``date_trunc``, ``date_format``) follow the session time zone, so every job
pins it to UTC before building its plan.

Jobs that write (archive runs, ingest sinks, streaming checkpoints, export
round trips) place their output under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``.  On a local master with no folder configured, a
fresh temporary folder is taken once per session; on a cluster the setting
is required, because executors must all see the same path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are designed for: adaptive execution (coalescing small
#: shuffle partitions, splitting skewed join and rebalance partitions), UTC
#: time, and removal of checkpoint files once their DataFrames are gone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "orderlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Make date and hour derivations read order times as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job output and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``).  Only a local master may fall back
    to a new temporary folder, which is then registered as the context's
    checkpoint folder so that later ``checkpoint()`` calls use it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/orderlake/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Where a named table lives inside a table folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
