"""Lines that log rotation copied from the end of one file to the next one's head.

The copied stretch is the longest end of a file that the next file begins with.
No task needs a whole file to find it: lines are sorted into ranges, each range
is summed up as a polynomial of its lines' hashes, and the sums of neighbouring
ranges add up.  The last ``m`` lines before a file's start and the first ``m``
behind it are then compared by two numbers, for every ``m`` that can fit.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlake.operators.joins import broadcast_if_small
from trafficlake.sources.workspace import write_once

MODULI = (2_147_483_647, 2_147_483_629)
"""Primes below 2**31, so products fit 64 bits.  Together with the lines'
64-bit hashes they tell different stretches apart."""

BASES = (1_103_515_245, 1_664_525_013)

SUMS = "part int, nth long, power0 long, power1 long, before0 long, before1 long"


def _powers(base: int, modulus: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``."""
    found = np.ones(1, np.int64)
    while len(found) < count:
        found = np.concatenate([found, found * pow(base, len(found), modulus) % modulus])
    return found[:count]


def _sum_up(batches):
    """Each line's place in its range, the powers of the bases there, and the
    sums of the hashes before it."""
    part, nth, sums, powers = TaskContext.get().partitionId(), 0, [0, 0], [1, 1]
    for batch in batches:
        hashes, count, columns = batch["hash"].to_numpy(), len(batch), []
        for i, (base, modulus) in enumerate(zip(BASES, MODULI)):
            here = _powers(base, modulus, count) * powers[i] % modulus
            ends = np.concatenate([[0], np.cumsum(hashes % modulus * here % modulus)]) + sums[i]
            columns.append((here, ends[:-1] % modulus))
            sums[i], powers[i] = int(ends[-1] % modulus), powers[i] * pow(base, count, modulus) % modulus
        (power0, before0), (power1, before1) = columns
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(count, part, np.int32)), pa.array(np.arange(nth, nth + count)),
             *map(pa.array, (power0, power1, before0, before1))],
            [*batch.schema.names, "part", "nth", "power0", "power1", "before0", "before1"])
        nth += count


def _after(i: int) -> F.Column:
    """The sum up to and with a line."""
    modulus = F.lit(MODULI[i])
    return (F.col(f"before{i}") + F.pmod("hash", modulus) * F.col(f"power{i}")) % modulus


def _placed(lines: DataFrame) -> DataFrame:
    """``numproxy, file_name, line_no, hash`` of all lines with their place in
    the order of all files (``at``) and the sums before it."""
    order = ["numproxy", "file_name", "line_no"]
    hashed = lines.select(*order, F.xxhash64("value").alias("hash"))
    ranges = write_once(hashed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _sum_up, f"numproxy int, file_name string, line_no long, hash long, {SUMS}"), "line-sums")
    last = F.max_by(F.struct("nth", _after(0).alias("sum0"), _after(1).alias("sum1")), "nth").alias("last")
    at, sums, offsets = 0, [0, 0], []
    for part, (nth, *more) in sorted(ranges.groupBy("part").agg(last).collect()):  # one row per range
        shift = [pow(base, at, modulus) for base, modulus in zip(BASES, MODULI)]
        offsets.append((part, at, *shift, *sums))
        at += nth + 1
        sums = [(s + f * m) % modulus for s, f, m, modulus in zip(sums, shift, more, MODULI)]
    offsets = lines.sparkSession.createDataFrame(
        offsets, "part int, first long, shift0 long, shift1 long, sum0 long, sum1 long")
    return ranges.join(broadcast_if_small(offsets), "part").select(
        *order, "hash", (F.col("first") + F.col("nth")).alias("at"),
        *(F.expr(f"shift{i} * power{i} % {m}").alias(f"power{i}") for i, m in enumerate(MODULI)),
        *(F.expr(f"(sum{i} + shift{i} * before{i}) % {m}").alias(f"before{i}") for i, m in enumerate(MODULI)))


def rotation_copies(lines: DataFrame) -> DataFrame:
    """``numproxy, file_name, last_copied``: for each file that begins with
    lines from the end of the file before it, the number of the last of them."""
    placed = _placed(lines)
    start = F.struct("at", "hash", "power0", "power1", "before0", "before1")
    files = placed.groupBy("numproxy", "file_name").agg(F.min_by(start, "line_no").alias("start"), F.count("*").alias("size"))
    earlier = F.lag("file_name").over(Window.partitionBy("numproxy").orderBy("file_name"))
    # One row per file.
    files = write_once(files.withColumn("earlier", earlier).where("earlier is not null").select(
        F.col("numproxy").alias("proxy"), F.col("file_name").alias("file"), "earlier", "start", "size"), "file-starts")
    # A copied stretch begins with the file's first line.
    begins = placed.join(broadcast_if_small(files), (F.col("numproxy") == F.col("proxy")) & (F.col("file_name") == F.col("earlier"))
                         & (F.col("hash") == F.col("start.hash")) & (F.col("start.at") - F.col("at") <= F.col("size")))
    begins = begins.select(
        "proxy", "file", (F.col("start.at") - F.col("at")).alias("copied"), (2 * F.col("start.at") - F.col("at") - 1).alias("end"),
        *(F.col(f"start.before{i}").alias(f"middle{i}") for i in (0, 1)), *(F.col(f"power{i}").alias(f"left{i}") for i in (0, 1)),
        *(F.expr(f"pmod(start.before{i} - before{i}, {m}) * start.power{i} % {m}").alias(f"sum{i}") for i, m in enumerate(MODULI)))
    ends = placed.select("numproxy", "file_name", "line_no", "at", _after(0).alias("after0"), _after(1).alias("after1"))
    same = [F.expr(f"pmod(after{i} - middle{i}, {m}) * left{i} % {m} = sum{i}") for i, m in enumerate(MODULI)]
    found = begins.join(ends, (F.col("proxy") == F.col("numproxy")) & (F.col("file") == F.col("file_name"))
                        & (F.col("end") == F.col("at"))).where(same[0] & same[1])
    return found.groupBy("numproxy", "file_name").agg(F.max_by("line_no", "copied").alias("last_copied"))


def remove_rotation_copies(lines: DataFrame) -> DataFrame:
    """``lines`` without those that log rotation copied from the end of a
    proxy's file to the head of its next file (by name).

    Files are compared as given.  Lines must be the same to the last character;
    identical lines elsewhere stay, as does a proxy's first file."""
    # At most one row per file; written, so that the files are compared only once.
    copies = write_once(rotation_copies(lines).select(
        F.col("numproxy").alias("_proxy"), F.col("file_name").alias("_file"), "last_copied"), "rotation-copies")
    matched = lines.join(broadcast_if_small(copies), (lines["numproxy"] == F.col("_proxy")) & (lines["file_name"] == F.col("_file")), "left")
    return matched.where(F.col("last_copied").isNull() | (F.col("line_no") > F.col("last_copied"))).select(
        *[lines[name] for name in lines.columns])
