"""Shared working folders.

Jobs that need scratch space (a staging store for a one-off report, a
streaming checkpoint) take it under the session's checkpoint directory, which
a cluster points at shared storage.  Only a local session without that setting
gets a temporary folder.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory (``spark.checkpoint.dir``)."""
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not folder and context.master.startswith("local") and "cluster" not in context.master:
        folder = tempfile.mkdtemp(prefix="run-")  # one machine: every task can reach it
        context.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "no shared working folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder path under the shared working folder."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_once(df: DataFrame, prefix: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that later
    steps neither compute it again nor depend on the executors that did."""
    path = new_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
