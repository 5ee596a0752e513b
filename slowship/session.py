"""Where jobs keep their state and outputs.

Jobs write only below the shared folder that the cluster names in
``spark.checkpoint.dir``, read from the session.  Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

PACKAGE_DIR = "slowship"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def source_tag(source: str) -> str:
    """Short stable tag for an input location, so state of different inputs never mixes."""
    norm = source.rstrip("/")
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for a job's state over one input (kept across restarts)."""
    return os.path.join(checkpoint_root(spark), PACKAGE_DIR, "state", job, source_tag(source))


def run_dir(spark: SparkSession, job: str) -> str:
    """Fresh folder for one run of a job."""
    return os.path.join(checkpoint_root(spark), PACKAGE_DIR, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
