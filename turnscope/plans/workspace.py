"""Where jobs put their outputs when the caller gives no folder.

Outputs go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach. Each run gets a
fresh sub-folder, so a run never removes anything an earlier run wrote. Only
a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="turnscope-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``."""
    return os.path.join(shared_folder(spark), "turnscope-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh shared folder and read it back, so that later steps start from files."""
    path = new_run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
