"""Where jobs keep state: checkpoints, tier tables written by the examples, scratch.

Everything a job writes for itself lives under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``. On a cluster that setting must
name shared storage; a job refuses to pick a machine-local folder there. In
local mode (tests, a laptop) an unset value is filled with a new temporary
folder, once per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    return value or spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a new local folder only in local mode."""
    value = _configured(spark)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
        value = tempfile.mkdtemp(prefix="memtier-")
        spark.conf.set(CHECKPOINT_KEY, value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/memtier/{job}-{uuid.uuid4().hex[:12]}"
    local = spark.sparkContext.master.startswith("local")
    if local and ("://" not in path or path.startswith("file:")):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
