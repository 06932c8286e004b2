"""Spark session helpers shared by jobs, tests and streaming queries."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every hitlens job relies on: UTC session time (stored times are UTC
# instants; local time is always derived explicitly), adaptive execution for
# runtime coalescing and skew splitting, and ANSI-safe parsing of user data.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


# Session settings the operators rely on wherever the session comes from: stored
# times are bucketed in UTC, and header maps may repeat a name in another case.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def ensure_required_conf(spark: SparkSession) -> None:
    """Apply :data:`REQUIRED_CONF` to a session created elsewhere."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "hitlens", **conf) -> SparkSession:
    """Create (or reuse) a session configured for hitlens jobs."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, creating a scratch one only when unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is (and handed to the SparkContext for ``DataFrame.checkpoint``).  A local
    scratch folder is made only when nothing is configured, as in tests.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current and not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="hitlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.removeprefix("file:")


_CREATED: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint directory for a job's own tables (remembered as made here)."""
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex}")
    _CREATED.add(os.path.normpath(path))
    return path


def created_here(path: str) -> bool:
    """Whether this process made the folder (only such tables are ever rewritten in place)."""
    return os.path.normpath(path.removeprefix("file:")) in _CREATED
