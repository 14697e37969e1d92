"""Session helpers: a sensible local session for tests and a shared work folder.

Work folders (checkpoints, written intermediate tables, job outputs) live under
``spark.checkpoint.dir`` so that every executor of a cluster sees them.  The
setting is read from the session; only a local session without it gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "rentflow") -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UTC, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must be set by whoever starts the session (it has to be
    on storage every executor can reach); a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at storage shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="rentflow-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared checkpoint folder for one run of a job."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/rentflow/{purpose}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, name: str) -> str:
    """The lasting folder of a job's outputs under the checkpoint setting, the same for every session."""
    base = ensure_checkpoint_dir(spark)
    return f"{spark.conf.get(CHECKPOINT_CONF, base).rstrip('/')}/rentflow/output/{name}"
