"""Where jobs put the folders they create: under the cluster's checkpoint dir.

On a cluster ``spark.checkpoint.dir`` names a shared, fault-tolerant folder.
Only when a session has none (a local test, say) do we create one ourselves.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only if none is set.

    ``spark.checkpoint.dir`` is read first; failing that, the folder already
    given to ``SparkContext.setCheckpointDir``. Only when neither exists is a
    temporary folder created and registered for ``DataFrame.checkpoint``, and
    only if driver and executors are one process; on a cluster this is an error.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if root:
        if current is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError(f"{CHECKPOINT_DIR_CONF} must name a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
    context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/salesmart/{label}-{uuid.uuid4().hex[:12]}"
