"""Where jobs put the tables they write when the caller names no folder.

The folder is the cluster's shared checkpoint folder (`spark.checkpoint.dir`, or
the one set on the SparkContext), so every executor can read what another wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # The context appends its own unique subfolder; use its parent.
        return root.rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "tickforge", f"{purpose}-{uuid.uuid4().hex[:12]}")
