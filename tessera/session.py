"""Session construction and shared storage locations.

Jobs that write tables or keep streaming state need a durable folder that every
executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session and never replaced.  Only
when a session has none (a laptop, a unit test) is a fresh private folder made
and registered.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Long texts make large Arrow batches.  Spark's own limit, if nobody has changed it, gives way to a smaller one.
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SPARK_BATCH_BYTES, BATCH_BYTES = "67108864b", str(4 << 20)


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE, Arrow, no UI."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses the session's ``spark.checkpoint.dir``.  When it is unset, a new private
    folder is created once and recorded in the session, so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str = "") -> str:
    """Output folder of one job over one source; stable across reruns of the same job."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12] if source else "default"
    return os.path.join(checkpoint_root(spark), "jobs", job, tag)


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder name under the shared folder that no other run has."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (executors) of the session, and bound their batches.

    Zips the installed package once per application and registers it with
    ``addPyFile``; jobs that run Python on executors call this first.
    """
    import shutil

    if spark.conf.get(BATCH_CONF, SPARK_BATCH_BYTES) == SPARK_BATCH_BYTES:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="tessera-pkg-")
    archive = shutil.make_archive(os.path.join(out, "tessera"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="tessera")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
