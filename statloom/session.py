"""Session helpers: shared scratch space and the session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write staged tables, stream checkpoints and snapshots below it, so every executor
    sees the same files.  Only a local-mode session without the setting gets a fresh private
    folder; a cluster session without it is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="statloom-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of one job (never reused, never cleared)."""
    return f"{checkpoint_root(spark)}/statloom/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and continue from the stored copy.

    Used where a job derives many small tables from one intermediate result: later plans start
    from the stored rows, so they stay shallow to analyse, and a lost executor does not force
    recomputation of everything before this point.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def stored(df, purpose: str):
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps read only the columns they need, and the planner knows the size of the table, so it
    broadcasts it only when it is small.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
