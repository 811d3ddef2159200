"""Session helpers: a tuned session for scripts and tests, and shared folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "linesift"
) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution re-plans joins at runtime (broadcast when a side turns
    out small, split skewed partitions otherwise) and coalesces small shuffle
    partitions. ``shuffle_partitions`` is only set when given (a local run
    wants about one per core; a cluster keeps a high starting count and lets
    coalescing shrink it). The UI stays off: batch jobs have no use for it.
    """
    builder = SparkSession.builder.master(master).appName(app)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` (or set on the context) is
    used as is. Only a local-mode session without one gets a fresh folder of
    its own; a cluster session must be given a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ranking or export jobs")
        configured = tempfile.mkdtemp(prefix="linesift-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"
