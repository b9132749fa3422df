"""Tailing log files that are still being written.

``logtail`` is a streaming data source that remembers, per file, how many
bytes it has delivered.  Each micro-batch reads only the complete lines
appended since then (a line is complete once its LF is written), so a file
can be loaded while the proxy keeps writing it.  Large appends are cut into
byte ranges read in parallel; a range reader starts at the first line that
begins inside its range and finishes the last one, as Hadoop's line reader
does.  Rows carry the file's key and the byte offset of the line in it, which
identify the line even though the total line count is never computed.

A file is known by its inode and first line, not by its name.  When a log is
rotated, the lines not yet delivered are read from the renamed file, which must
stay in its folder, uncompressed, until then, and the new file is read from its
start.  So is a log that was created and rotated since the last micro-batch, even
while the stream was stopped; its new name must begin with the live one
(``access.log.1``, ``access.log-20240101``).

Files are read with ordinary file I/O, so the folder must be visible to the
executors (a local folder in local mode, a shared mount on a cluster).
"""

import fnmatch
import glob
import os
import re
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from trafficlake.plans.loader import IncrementalLoader
from trafficlake.sources.store import Store

PROXY_PATTERN = r"proxy(\d+)/[^/]*$"
"""The folder holding a file names its proxy, e.g. ``.../proxy4/access.log``."""

TAIL_SCHEMA = "numproxy int, file_name string, offset bigint, value string, file_key string"
RANGE_BYTES = 16 * 1024 * 1024
"""Appended bytes of one file read by one task."""

ROTATION_MARK = re.compile(r"[-._](?=old$|.*\d)(?!.*\.(gz|bz2|xz|zst|lz4|lzma|zip|Z)$)")
"""Where a rotated file's name goes on after the live name: a number, a date or
``old`` follows, and the file is not compressed."""

SCAN_BACK = 64 * 1024

BATCH_BYTES = 4 * 1024 * 1024
"""Text handed to Spark at once."""


class FileRange(InputPartition):
    """Bytes ``start`` to ``end`` of the file ``key``, first seen as ``path``."""

    def __init__(self, key: str, path: str, start: int, end: int, first: bool):
        self.key, self.path, self.start, self.end, self.first = key, path, start, end, first


def file_key(path: str) -> str | None:
    """Names a file by its inode and its first line (at most 4 KB of it), so
    that it is known after a rename and not mistaken for a later file with the
    same inode.  None while the first line is incomplete."""
    with open(path, "rb") as fh:
        line = fh.readline(4096)
        whole = line.endswith(b"\n") or len(line) == 4096
        return f"{os.fstat(fh.fileno()).st_ino}-{zlib.crc32(line)}" if whole else None


def files_in(folder: str) -> dict[str, int]:
    """Paths and inodes of the files in a folder."""
    with os.scandir(folder or ".") as entries:
        return {e.path: e.inode() for e in entries if e.is_file()}


def open_by_key(path: str, key: str):
    """Opens the file ``key``, last seen as ``path``, under its present name."""
    for candidate in [path, *sorted(files_in(os.path.dirname(path)))]:
        if os.path.exists(candidate) and file_key(candidate) == key:
            return open(candidate, "rb")
    raise FileNotFoundError(f"{path} was rotated and removed before all its lines were read")


def complete_length(path: str) -> int:
    """Bytes of ``path`` up to and including its last LF."""
    size = os.path.getsize(path)
    with open(path, "rb") as fh:
        pos = size
        while pos > 0:
            step = min(SCAN_BACK, pos)
            fh.seek(pos - step)
            chunk = fh.read(step)
            cut = chunk.rfind(b"\n")
            if cut >= 0:
                return pos - step + cut + 1
            pos -= step
    return 0


class LogTailReader(DataSourceStreamReader):
    def __init__(self, options):
        self.pattern = options.get("path")
        self.root = (options.get("root") or "").rstrip("/")
        self.proxy_pattern = options.get("proxyPattern") or PROXY_PATTERN
        self.range_bytes = int(options.get("rangeBytes") or RANGE_BYTES)

    def _files(self):
        """Inode, and whether the name matches the pattern, of every file in
        the folders that the pattern covers."""
        live = set(glob.glob(self.pattern, recursive=True))
        folders = glob.glob(os.path.dirname(self.pattern), recursive=True)
        return {path: (inode, path in live) for folder in folders if os.path.isdir(folder)
                for path, inode in files_in(folder).items()}

    def _live_name(self, path):
        """The name that a rotated file had while it was written; None for a
        file that is not a rotated log."""
        folder, name = os.path.split(path)
        for mark in reversed(list(ROTATION_MARK.finditer(name))):
            live = name[:mark.start()]
            if live and fnmatch.fnmatchcase(live, os.path.basename(self.pattern)):
                return os.path.join(folder, live)
        return None

    def initialOffset(self):
        """No ``files`` at all, unlike the offset of a poll that found none."""
        return {}

    def latestOffset(self):
        """Per file its path, its bytes in complete lines and whether its name
        matches the pattern.  Other files in the same folders are listed too,
        since one of them may be a log renamed a moment ago."""
        while True:
            listed, files = self._files(), {}
            try:
                for path, (_, live) in listed.items():
                    key = file_key(path)
                    if key:
                        files[key] = [path, complete_length(path), live]
            except FileNotFoundError:
                continue
            if self._files() == listed:  # nothing was renamed meanwhile
                return {"files": files}

    def partitions(self, start, end):
        done, found = start.get("files", {}), end.get("files", {})
        # A live file that was copied and then emptied goes on in the copy,
        # which has the same first line.
        emptied = {(path, key.split("-")[1]): length for key, (path, length, live) in done.items()
                   if live and key not in found}
        parts = []
        for key, (path, length, live) in sorted(found.items(), key=lambda kv: kv[1][0]):
            begin = 0
            if key in done:
                path, begin, _ = done[key]
            elif not live:
                path = self._live_name(path)
                if path is None or "files" not in start:
                    continue  # not a log, or an archive from before the first batch
                begin = emptied.get((path, key.split("-")[1]), 0)
            pos = begin
            while pos < length:
                stop = min(length, pos + self.range_bytes)
                parts.append(FileRange(key, path, pos, stop, pos == begin))
                pos = stop
        return parts

    def read(self, partition):
        name = partition.path[len(self.root):] if self.root and partition.path.startswith(self.root) \
            else partition.path
        found = re.search(self.proxy_pattern, name)
        proxy = int(found.group(1)) if found else None

        def batch(offsets, values):
            n = len(values)
            return pa.RecordBatch.from_arrays(
                [pa.array([proxy] * n, pa.int32()), pa.array([name] * n, pa.string()),
                 pa.array(offsets, pa.int64()), pa.array(values, pa.string()),
                 pa.array([partition.key] * n, pa.string())],
                ["numproxy", "file_name", "offset", "value", "file_key"])

        with open_by_key(partition.path, partition.key) as fh:
            pos = partition.start
            fh.seek(pos)
            if not partition.first:
                fh.seek(pos - 1)
                skipped = fh.readline()
                pos = pos - 1 + len(skipped)
            while pos < partition.end:
                text = fh.read(min(BATCH_BYTES, partition.end - pos))
                if not text.endswith(b"\n"):
                    text += fh.readline()
                ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
                if not len(ends):
                    break
                values = text[:ends[-1] - 1].decode("utf-8", errors="replace").split("\n")
                yield batch(pos + np.append(0, ends[:-1]), [value.removesuffix("\r") for value in values])
                pos += len(text)

    def commit(self, end):
        pass


class LogTailDataSource(DataSource):
    """``spark.readStream.format("logtail").option("path", glob)``: complete
    lines appended to the matching files."""

    @classmethod
    def name(cls):
        return "logtail"

    def schema(self):
        return TAIL_SCHEMA

    def streamReader(self, schema):
        return LogTailReader(self.options)


def tail_stream(spark: SparkSession, pattern: str, root: str | None = None) -> DataFrame:
    """Lines appended to the files matching ``pattern`` (a glob)."""
    # Ship the reader's code with the query, so Python workers need not
    # have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LogTailDataSource)
    reader = spark.readStream.format("logtail").option("path", pattern)
    if root:
        reader = reader.option("root", root)
    return reader.load()


def load_tail_batch(loader: IncrementalLoader, batch: DataFrame) -> None:
    """Load one micro-batch of lines.  They have no line number; rejected ones
    are known by their file's key and byte offset instead."""
    loader.run(batch.select("numproxy", "file_name", F.lit(None).cast("bigint").alias("line_no"), "value",
                            "file_key", "offset"))


def start_tail_load(spark: SparkSession, pattern: str, store_root: str, checkpoint: str,
                    root: str | None = None, processing_time: str = "10 seconds"):
    """Load lines appended to live log files into the store, one incremental
    load per micro-batch."""
    store = Store(spark, store_root)

    def run(batch: DataFrame, batch_id: int) -> None:
        load_tail_batch(IncrementalLoader(batch.sparkSession, store), batch)

    return (tail_stream(spark, pattern, root).writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=processing_time).start())
