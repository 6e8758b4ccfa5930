"""Where jobs keep intermediate data.

Jobs cut lineage and store intermediate tables under the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster must be a location every
executor can reach. Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

BROADCAST_ROWS_CONF = "scorecard.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, making sure Spark uses it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scorecard-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder no other run uses, under the checkpoint folder, for one job's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/scorecard/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_max_rows(spark: SparkSession) -> int:
    """Largest row count a side may have and still be broadcast to every task."""
    value = spark.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS
