"""User-hour byte totals kept up to date while log lines stream in.

The stream parses each arriving line and folds it into a stateful
aggregation keyed by proxy, site key, UTC hour, login, client address and
status.  No watermark is set: a line is never dropped for arriving late, at
the price of keeping every group in the state store (use the RocksDB state
store provider for large state).  State and progress live in the
checkpoint, so a restart continues where the stream stopped and counts each
line once.

Each micro-batch writes the groups it changed, tagged with the batch id,
into a Parquet table; replays of a batch overwrite their own partition.
``read_user_hour_rollup`` returns the latest version of every group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlake.functions import hour_index, site_key
from trafficlake.operators.logs import parse_access_log

GROUP_KEYS = ["numproxy", "site", "_hour", "login", "ipaddress", "httpstatus"]
OUTPUT = ["numproxy", "date", "site", "login", "ipaddress", "httpstatus", "sizeinbytes"]


def user_hour_totals(lines: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregation of raw lines into user-hour totals."""
    records = parse_access_log(lines)
    keyed = records.select("numproxy", "date", "login", "ipaddress", "httpstatus", "sizeinbytes",
                           site_key(F.col("site")).alias("site"), hour_index(F.col("date")).alias("_hour"))
    return keyed.groupBy(*GROUP_KEYS).agg(F.min("date").alias("date"),
                                          F.sum("sizeinbytes").alias("sizeinbytes"))


def _write_changes(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(sink))
    return write


def start_user_hour_rollup(lines: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = False, processing_time: str | None = None):
    """Start the rollup over a stream of raw lines; returns the query."""
    writer = (user_hour_totals(lines).writeStream.outputMode("update")
              .foreachBatch(_write_changes(sink))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_user_hour_rollup(spark: SparkSession, sink: str) -> DataFrame:
    """The current totals: for every group, its row from the latest batch."""
    changes = spark.read.parquet(sink)
    latest = changes.groupBy(*GROUP_KEYS).agg(
        F.max_by(F.struct("date", "sizeinbytes"), "batch_id").alias("_latest"))
    return latest.select("numproxy", F.col("_latest.date").alias("date"), "site", "login",
                         "ipaddress", "httpstatus", F.col("_latest.sizeinbytes").alias("sizeinbytes"))
