"""Where jobs write their tables and reports.

Jobs that persist output (reports, ingested tables, scored tables, lineage
cuts) write below the shared folder the cluster names in
``spark.checkpoint.dir``. When that setting is absent, the session's
warehouse folder is used, which on a cluster is shared storage as well.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of one job."""
    return f"{shared_root(spark)}/reelfit/{purpose}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, purpose: str, folder: str) -> str:
    """The one folder for what a job keeps of an input folder: a rerun finds and replaces it."""
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/reelfit/{purpose}/{source}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, reusing the configured folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = new_output_dir(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder
