"""Session helpers: where jobs may write their own intermediate and output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory; raises when neither is set, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/reelframe/{name}-{uuid.uuid4().hex[:12]}"


def use_checkpoint_root(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
