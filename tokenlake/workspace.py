"""Shared work folders and size-checked broadcasts.

Jobs that write tables (sinks, cursor logs, checkpoints) put them under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage. Only when it is unset (local runs and tests) is a local folder made
and set.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables (set only when unset)."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tokenlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if spark.sparkContext.master.startswith("local") and ("://" not in path or path.startswith("file:")):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows. Above the bound the frame is
    returned unhinted and Spark plans a shuffle join (which adaptive execution
    may still turn into a broadcast from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
