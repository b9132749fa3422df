"""Intermediate tables in the folder that all executors share."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from trafficlake.sources.workspace import new_folder


def working_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; on a
    cluster the setting is required, because executors do not share disks.
    """
    context = spark.sparkContext
    unset = not context.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None)
    if unset and context.master.startswith("local") and "cluster" not in context.master:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return new_folder(spark, name)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table and read back.

    Later steps then start from files that survive lost executors, and rows
    that depend on partition order stay as they were written.
    """
    path = working_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
