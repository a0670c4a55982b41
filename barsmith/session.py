"""Session helpers: where jobs keep their tables, checkpoints and state.

Jobs write their outputs and streaming checkpoints under a folder every
executor can reach.  That folder is the session's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  Only a
local-mode session without one gets a fresh temporary folder; on a cluster a
missing setting is an error, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a shared folder: jobs keep their tables "
                "and streaming checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="barsmith-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return _join(root, f"barsmith-{label}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)
