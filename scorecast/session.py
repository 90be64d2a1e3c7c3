"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "scorecast", driver_memory: str = "8g") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE, no web UI.

    Model tuning runs many short jobs; the status store keeps a bounded
    history of them so that the driver heap does not grow with the run.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.retainedJobs", "200")
        .config("spark.ui.retainedStages", "200")
        .config("spark.ui.retainedTasks", "5000")
        .config("spark.sql.ui.retainedExecutions", "50")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session names.

    On a cluster ``spark.checkpoint.dir`` must name a shared file system.
    Only a local-mode session without the setting gets a private folder, so
    that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints, written tables and models")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="scorecast-ckpt-")
    sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return sc.getCheckpointDir() or _LOCAL_FALLBACK[key]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder for written tables and models."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    # The checkpoint folder Spark reports is a per-application subfolder;
    # keep outputs beside it so that later applications can reuse them.
    root = base.rsplit("/", 1)[0] if "/" in base else base
    return "/".join([root, "scorecast", *parts])


def fingerprint(*values: object) -> str:
    """A short stable name for a set of inputs, used to key reusable outputs."""
    text = "\x1f".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def materialize(df):
    """Write a derived table to the shared checkpoint folder and read it from there.

    Used for derived tables that later steps read several times or join to many rows.  They
    are computed once, and a lost executor does not send the job back to the raw scan.  Joins
    know the size of the files, and can split a heavy key over tasks, which they can't
    while the other side is still an aggregate by that key.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/derived-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

