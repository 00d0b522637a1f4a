"""Session helpers: where jobs may write, and the defaults a job session should carry."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs stage tables and streaming progress beneath it, so it must be shared storage that
    every executor and the Spark driver can reach.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for staged tables"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` beneath the shared folder."""
    return f"{shared_dir(spark)}/effort_ledger/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder when it is not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/effort_ledger/rdd")
