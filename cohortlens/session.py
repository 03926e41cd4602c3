"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_WORK_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "cohortlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no web UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only when a local-mode session has none (a test
    run) is a fresh local folder created and registered as the checkpoint dir;
    a cluster session without one is an error.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(_WORK_DIR_CONF, None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="cohortlens-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", base)
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/cohortlens/{job}/{uuid.uuid4().hex}"
