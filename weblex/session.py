"""Session settings and shared scratch folders.

Jobs that write intermediate or report output without an explicit path
put it under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder,
so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: the caller must configure a
    folder every executor can reach.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; set it to a folder shared by the cluster"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one run of one job."""
    return f"{shared_root(spark)}/weblex/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` as checkpoint folder only when the session names none.

    ``spark.checkpoint.dir`` cannot be changed on a running session, so the
    folder is set on the SparkContext, where :func:`shared_root` finds it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(default)
        root = spark.sparkContext.getCheckpointDir()
    return root
