"""Cursors and filters of an incremental load.

A load resumes per proxy from two cursors read from the store: the newest
stored request time (the high watermark of the facts) and the start of the
latest summarised day (where the rollups are recomputed from).  Cursors are
one value per proxy, so they are collected to the driver and turned into
literal per-proxy filters, which prune partitions of the stored tables.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake import schemas
from trafficlake.functions import day_floor, utc_day
from trafficlake.operators.joins import broadcast_if_small, per_proxy

EPOCH = datetime.date(1970, 1, 1)


def high_watermark(traffic: DataFrame) -> DataFrame:
    """Newest stored request time per proxy: ``numproxy, watermark``."""
    return traffic.groupBy("numproxy").agg(F.max("date").alias("watermark"))


def last_rollup_day(rollup: DataFrame) -> DataFrame:
    """Per proxy, the epoch second of the UTC midnight that starts the day of
    its newest summary row: ``numproxy, last_day``."""
    return (rollup.groupBy("numproxy").agg(F.max("date").alias("_last"))
            .select("numproxy", day_floor(F.col("_last")).alias("last_day")))


def collect_cursor(cursor: DataFrame, value: str) -> dict:
    """A per-proxy cursor as ``{numproxy: value}`` (one row per proxy)."""
    return {r["numproxy"]: r[value] for r in cursor.collect() if r["numproxy"] is not None}


def latest_watermarks(traffic: DataFrame) -> dict:
    """``{numproxy: watermark}``: ``high_watermark``, collected.  It reads the
    dates of all facts; a store keeps its watermarks (see ``plans.loader``)."""
    return collect_cursor(high_watermark(traffic), "watermark")


def watermark_rows(spark, marks: dict) -> DataFrame:
    """``numproxy, watermark`` of collected watermarks."""
    return spark.createDataFrame(list(marks.items()), schemas.CURSORS)


def latest_rollup_days(rollup: DataFrame) -> dict:
    """``{numproxy: last_day}`` of a summary table partitioned by day: the
    epoch second that starts each proxy's newest summarised day, read from
    partition values only."""
    days = collect_cursor(rollup.groupBy("numproxy").agg(F.max("day").alias("_d")), "_d")
    return {p: (d - EPOCH).days * 86400 for p, d in days.items() if d is not None}


def with_watermark(records: DataFrame, traffic: DataFrame) -> DataFrame:
    """Add each record's proxy watermark (null for a proxy without facts)."""
    return records.join(broadcast_if_small(high_watermark(traffic)), "numproxy", "left")


def is_new(date_col="date", mark_col="watermark"):
    """Kept by the resume rule: at or after the watermark, or no watermark.
    Rows that tie the watermark are kept; the replay guard removes copies."""
    return F.col(mark_col).isNull() | (F.col(date_col) >= F.col(mark_col))


def filter_new_records(records: DataFrame, traffic: DataFrame) -> DataFrame:
    """Records dated at or after their proxy's newest stored fact.  Older
    records are dropped even if they were never loaded."""
    return with_watermark(records, traffic).where(is_new()).select(*records.columns)


def late_rows_report(records: DataFrame, traffic: DataFrame) -> DataFrame:
    """Per proxy with accepted records: how many were dropped as late, the
    range of their dates and the watermark they were compared with."""
    marked = with_watermark(records, traffic)
    late = ~is_new()
    return marked.groupBy("numproxy").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(late).alias("late"),
        F.min(F.when(late, F.col("date"))).alias("first_late"),
        F.max(F.when(late, F.col("date"))).alias("last_late"),
        F.max("watermark").alias("watermark"),
    )


def since_condition(starts: dict, otherwise: bool):
    """Per-proxy filter ``date >= start`` for the proxies in ``starts``
    (``otherwise`` for the rest), written as three conjuncts: one on the
    partition columns only (``numproxy``, ``day``), which prunes partitions;
    one per row; and a plain lower bound on ``date`` that the Parquet reader
    uses to skip row groups."""
    if not starts:
        return F.lit(otherwise)

    def first_day(start):
        return F.date_from_unix_date(F.lit(int(start) // 86400).cast("int"))

    partitions = per_proxy(starts, lambda start: F.col("day") >= first_day(start), otherwise)
    rows = per_proxy(starts, lambda start: F.col("date") >= F.lit(start).cast(schemas.DATE_TYPE), otherwise)
    condition = partitions & rows
    if not otherwise:
        condition = condition & (F.col("date") >= F.lit(min(starts.values())).cast(schemas.DATE_TYPE))
    return condition


def rollup_window_condition(last_days: dict):
    """Per-proxy filter selecting the facts whose summaries are recomputed:
    whole days from the last summarised day on (all facts of a proxy
    without summaries)."""
    return since_condition(last_days, True)


def filter_rollup_window(traffic: DataFrame, rollup: DataFrame) -> DataFrame:
    """Facts from each proxy's last summarised day on, repeats kept."""
    last_days = collect_cursor(last_rollup_day(rollup), "last_day")
    return traffic.where(rollup_window_condition(last_days))


def scope_proxy(df: DataFrame, proxy: int) -> DataFrame:
    """Rows of one proxy (a partition filter on stored tables)."""
    return df.where(F.col("numproxy") == F.lit(proxy))


def tag_proxy(df: DataFrame, proxy: int) -> DataFrame:
    """Tag rows read from one proxy's log with its number."""
    return df.withColumn("numproxy", F.lit(proxy).cast("int"))


REPLICATE_CHUNK = 100_000
"""Copies of one row produced by one task when a multiset is re-expanded."""


def expand_counts(counted: DataFrame, cols, count_col: str) -> DataFrame:
    """Turn ``(row, n)`` back into ``n`` copies of each row.

    A row with very many copies is first cut into chunks of at most
    REPLICATE_CHUNK copies, and the chunks are rebalanced across tasks, so
    no single task produces all copies of a hot row.  All other rows stay where
    they are."""
    chunk = F.lit(REPLICATE_CHUNK)
    copy = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(count_col).cast("bigint"))).alias("_copy")
    few = counted.where(F.col(count_col) <= chunk).select(*cols, copy).drop("_copy")
    chunks = counted.where(F.col(count_col) > chunk).select(
        *cols, F.col(count_col),
        F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk).cast("bigint"))).alias("_chunk"))
    sized = chunks.select(
        *cols, F.least(chunk, F.col(count_col) - F.col("_chunk") * chunk).alias("_n"))
    many = (sized.hint("rebalance")
            .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
            .drop("_copy"))
    return few.unionByName(many)


def replay_guard(encoded: DataFrame, traffic: DataFrame, earliest=None) -> DataFrame:
    """Drop encoded rows that an earlier load of the same proxy stored.

    The result is the multiset difference of the batch and the stored facts
    over all ten columns, nulls equal to nulls: a row present b times in the
    batch and s times in the store is kept ``max(b - s, 0)`` times, so genuine
    identical requests in one batch survive while a re-loaded batch adds
    nothing.  Both sides are counted together in one grouping, which reduces
    copies before the shuffle.  ``earliest``, the date of the first encoded
    row, may be passed when known; older facts are not read.
    """
    cols = schemas.columns(schemas.TRAFFIC)
    encoded = encoded.select(*cols)
    if earliest is None:
        earliest = encoded.agg(F.min("date")).first()[0]
    if earliest is None:
        return encoded.limit(0)

    first_day = F.date_from_unix_date(F.lit(int(earliest) // 86400).cast("int"))
    stored = traffic.select(*cols).where(
        (F.col("day") >= first_day) & (F.col("date") >= F.lit(earliest).cast(schemas.DATE_TYPE)))
    both = encoded.withColumn("_one", F.lit(1)).unionByName(stored.withColumn("_one", F.lit(-1)))
    kept = both.groupBy(*cols).agg(F.sum("_one").alias("_keep")).where("_keep > 0")
    return expand_counts(kept, cols, "_keep")


def day_of(df: DataFrame) -> DataFrame:
    """Add ``day``, the UTC day of ``date`` (the partition column)."""
    return df.withColumn("day", utc_day(F.col("date")))
