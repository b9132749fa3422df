"""The Parquet store of the loader.

A store is a folder holding one table per name (``<root>/<name>.parquet``):
the fact table ``traffic`` and the summaries ``quick_rollup``, partitioned
by ``numproxy`` and ``day``; ``staging`` and ``rejects``, partitioned by
``numproxy``; the dictionaries ``dim_login``, ``dim_ipaddress`` and
``dim_httpstatus``; and ``run_log``.  A folder of plain Parquet files with
the same names (for example an export of an existing database) reads the
same way.

Every read applies the table's declared schema, never inference, and a table
not yet written reads as empty.  Writes go through Spark's file commit
protocol: appends add files, and replacements overwrite whole partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from trafficlake import schemas
from trafficlake.operators.joins import broadcast_if_small
from trafficlake.sources.workspace import new_folder

SUFFIX = ".parquet"

ROWS_PER_FILE = 1_000_000
"""Rows of one file after a merge.  The task that writes a file sorts its rows, so
this bounds the memory it takes."""


class Store:
    """Tables of one loader store under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{SUFFIX}"

    # --- reads ---------------------------------------------------------

    def read(self, name: str) -> DataFrame:
        """The table with its declared schema; empty if never written."""
        return read_store_table(self.spark, self.path(name), schemas.STORE_TABLES[name])

    def exists(self, name: str) -> bool:
        """Whether the table has been written."""
        try:
            self.spark.read.schema(schemas.STORE_TABLES[name]).parquet(self.path(name))
        except AnalysisException as err:
            if _is_missing_path(err):
                return False
            raise
        return True

    def dictionaries(self) -> dict:
        """``{fact column: dictionary}`` for login, ipaddress and httpstatus."""
        return {column: self.read(table) for column, table in schemas.DICTIONARY_OF.items()}

    # --- writes --------------------------------------------------------

    def _writer(self, name: str, df: DataFrame, laid_out: bool = False):
        schema = schemas.STORE_TABLES[name]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        parts = schemas.PARTITIONING.get(name)
        if parts and not laid_out:
            # One writer per partition value would put a hot proxy's whole
            # day into one task; rebalancing lets adaptive execution split
            # large partitions and merge small ones into files of the
            # advisory size, instead of one file per task and partition.
            out = out.hint("rebalance", *parts)
        writer = out.write.format("parquet")
        if parts:
            writer = writer.partitionBy(*parts)
        return writer

    def append(self, name: str, df: DataFrame, laid_out: bool = False) -> None:
        """Add the rows as new files; stored files are not touched.  Rows that are
        ``laid_out``, each task holding few partitions, are written as they lie."""
        self._writer(name, df, laid_out).mode("append").save(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, laid_out: bool = False) -> None:
        """Overwrite exactly the partitions that ``df`` has rows for; the
        others stay as they are.  For ``laid_out`` see ``append``."""
        (self._writer(name, df, laid_out).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").save(self.path(name)))

    def clear_partition(self, name: str, values: dict) -> None:
        """Empty one partition (e.g. ``{"numproxy": 3}``) by overwriting it
        with no rows; other partitions stay.  Plain Parquet has no DELETE,
        and a dynamic overwrite with no rows would clear nothing."""
        schema = schemas.STORE_TABLES[name]
        parts = schemas.PARTITIONING[name]
        if set(values) != set(parts[:len(values)]):
            raise ValueError(f"{name} is partitioned by {parts}")
        data_cols = [f for f in schema.fields if f.name not in values]
        empty = self.spark.createDataFrame([], schemas.T.StructType(data_cols))
        sub = "/".join(f"{k}={values[k]}" for k in parts[:len(values)])
        remaining = parts[len(values):]
        writer = empty.write.format("parquet").mode("overwrite")
        if remaining:
            writer = writer.partitionBy(*remaining)
        writer.save(f"{self.path(name)}/{sub}")

    def change_rows(self, name: str, marked: DataFrame, added: DataFrame | None = None,
                    added_to: DataFrame | None = None) -> None:
        """Delete the rows of a partitioned table whose ``_drop`` is true, and add
        ``added``.  ``marked`` is the whole table with that column, and ``added_to``
        lists the partitions of ``added`` if they are known without it.  Partitions
        without a change are not touched; the others are replaced by one write,
        and those left without rows are emptied before."""
        parts = schemas.PARTITIONING[name]
        touched = marked.where("_drop").select(*parts)
        rows = marked.where("not _drop").drop("_drop")
        if added is not None:
            touched = touched.unionByName((added if added_to is None else added_to).select(*parts))
            rows = rows.unionByName(added.select(*rows.columns))
        self.rewrite(name, rows, touched)

    def rewrite(self, name: str, rows: DataFrame, touched: DataFrame | None = None,
                keeps_rows: bool = False, merge: bool = False) -> None:
        """Replace stored files by new ones, in a way that a stop cannot harm.

        ``rows`` is the whole table as it should be, and ``touched`` lists the
        partitions to replace; the others are neither read nor written.  A table
        without partitions is replaced whole.  The new rows are written to the
        shared working folder and noted in ``rewrites`` before any stored file
        goes.  If the job stops after that, ``finish_rewrite`` completes it, so
        the working folder has to outlive the job.  With ``keeps_rows``, a copy
        whose number of rows differs from the stored one is refused.  With
        ``merge``, the rows are shuffled into as few files as they need."""
        parts = schemas.PARTITIONING.get(name)
        path, stored = new_folder(self.spark, "rewrite"), self.read(name)
        if parts:
            touched.select(*parts).distinct().write.parquet(f"{path}/partitions")
            touched = self.spark.read.parquet(f"{path}/partitions")
            if touched.isEmpty():
                return
            if "day" in parts:  # literals let the scan skip all other days
                days = F.col("day").between(*[F.lit(day) for day in touched.agg(F.min("day"), F.max("day")).first()])
                rows, stored = rows.where(days), stored.where(days)
            listed = broadcast_if_small(touched)
            rows, stored = rows.join(listed, parts, "left_semi"), stored.join(listed, parts, "left_semi")
        rows.select(*schemas.columns(schemas.STORE_TABLES[name])).write.parquet(f"{path}/rows")
        if keeps_rows:
            before, after = stored.count(), self.spark.read.parquet(f"{path}/rows").count()
            if before != after:
                raise RuntimeError(f"{name} has {before} rows, but its copy has {after}; nothing was replaced")
        self.overwrite("rewrites", self.spark.createDataFrame([(name, path, merge)], schemas.REWRITES))
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Put the rows of a noted rewrite in place, from the start if a job
        stopped while doing so.  Every job that changes the store begins with
        this."""
        noted = self.read("rewrites").collect()  # at most one
        for name, path, merge in noted:
            rows = self.spark.read.schema(schemas.STORE_TABLES[name]).parquet(f"{path}/rows")
            parts = schemas.PARTITIONING.get(name)
            if parts:
                touched = self.spark.read.parquet(f"{path}/partitions")
                for emptied in touched.join(rows.select(*parts).distinct(), parts, "left_anti").collect():
                    self.clear_partition(name, {k: str(v) for k, v in emptied.asDict().items()})
            # An unpartitioned table is small.
            merged = in_large_files(rows, parts or []) if merge or not parts else rows
            writer = merged.write.mode("overwrite")
            if parts:
                writer = writer.partitionBy(*parts).option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path(name))
        if noted:
            self.overwrite("rewrites", self.spark.createDataFrame([], schemas.REWRITES))

    def scattered(self, name: str) -> DataFrame:
        """The partitions (for a table without any: one row) that have more files
        than their rows need.  Reads no column of the files."""
        parts = schemas.PARTITIONING.get(name, [])
        if not self.exists(name):
            return self.spark.createDataFrame([], schemas.STORE_TABLES[name]).select(*parts)
        rows = self.spark.read.schema(schemas.STORE_TABLES[name]).parquet(self.path(name))
        files = rows.groupBy(*parts, F.col("_metadata.file_path").alias("_file")).agg(F.count("*").alias("_rows"))
        return (files.groupBy(*parts).agg(F.count("*").alias("_files"), F.sum("_rows").alias("_rows"))
                .where(F.col("_files") > F.ceil(F.col("_rows") / ROWS_PER_FILE)))

    def overwrite(self, name: str, df: DataFrame, laid_out: bool = False) -> None:
        """Replace a whole table: small ones, or to create a store from an export.
        For ``laid_out`` see ``append``."""
        (self._writer(name, df, laid_out).mode("overwrite")
         .option("partitionOverwriteMode", "static").save(self.path(name)))


def in_large_files(rows: DataFrame, parts: list) -> DataFrame:
    """``rows``, read from files, dealt so that a write leaves at most one file
    per started ``ROWS_PER_FILE`` rows of a partition.  Each file is written by a
    task of its own.  Rows are dealt by their place in the files read, so a
    repeated task deals them alike."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    columns = rows.columns
    # One row per partition.
    sizes = rows.groupBy(*parts).agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("_files")).collect()
    firsts, total = [], 0
    for size in sizes:
        firsts.append((*size, total))
        total += size["_files"]
    dealt = rows.select("*", place.alias("_place"))
    kinds = [rows.schema[part] for part in parts]
    kinds = T.StructType([*kinds, T.StructField("_files", T.LongType()), T.StructField("_first", T.LongType())])
    listed = F.broadcast(rows.sparkSession.createDataFrame(firsts, kinds))
    dealt = dealt.join(listed, parts) if parts else dealt.crossJoin(listed)
    task = F.col("_first") + F.pmod("_place", "_files")
    return dealt.repartitionById(max(total, 1), task.cast("int")).select(*columns)


def read_store_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stored table with a declared schema; a missing table reads as
    empty with the same schema.  Partition columns come from folder names
    when the table is partitioned, and from the files otherwise."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _is_missing_path(err: AnalysisException) -> bool:
    condition = None
    for getter in ("getCondition", "getErrorClass"):
        if hasattr(err, getter):
            condition = getattr(err, getter)()
            if condition:
                break
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(err)
