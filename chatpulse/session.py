"""Session helpers: a local session for tests and scripts, UTC pinning, and the shared work folder.

Streaming checkpoints, replayed topics and stored tables live under one work root.  On a cluster
that root is the shared folder named by ``spark.checkpoint.dir``; only a local session without
that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "chatpulse") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All day keys, hours and formatted times of the library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is local, a private folder
    is made once per application and registered as the checkpoint dir; on a cluster an unset
    value is an error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    app_id = sc.applicationId
    if app_id not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="chatpulse-")
        sc.setCheckpointDir(root + "/rdd")
        _LOCAL_ROOTS[app_id] = root
    return _LOCAL_ROOTS[app_id]


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
