"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC timestamps, adaptive execution with
# skew handling, Arrow for the Python-side batch steps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "prognos",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


# Temporary folders of local sessions without a checkpoint folder, by application.
_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local-mode session
    without the setting gets a fresh temporary folder, so that tests and
    single-machine runs work out of the box.
    """
    application = spark.sparkContext.applicationId
    root = spark.conf.get("spark.checkpoint.dir", None) or _local_roots.get(application)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        root = _local_roots[application] = tempfile.mkdtemp(prefix="prognos-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder where jobs write their tables: ``prognos.output.dir`` if set,
    else a ``prognos`` folder inside the checkpoint folder."""
    configured = spark.conf.get("prognos.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/prognos"


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job that writes ``name``.

    Jobs write into folders they create themselves, so they never replace data
    that an earlier run or another user left behind.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    run_id = f"{stamp}-{os.getpid()}-{uuid.uuid4().hex[:8]}"
    return f"{output_root(spark)}/{name}/run={run_id}"


def spread(df, *keys: str):
    """``df`` dealt to all shuffle partitions by ``keys``. Adaptive execution
    merges small partitions, which leaves cores idle when the steps that follow
    do much work per row and shuffle nothing."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), *keys)


def pin(df):
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint
    folder: later steps read the written rows instead of recomputing (and
    re-planning) the whole lineage, and a lost executor cannot change them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
