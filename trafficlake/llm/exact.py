"""Exact deduplication with a two-pass Bloom filter.

The first pass marks, for every text's hash, its cells in a filter and keeps
the cells marked more than once.  The second pass looks every hash up: a text
whose cells were all marked more than once may have a copy and is shuffled to
its possible copies; every other text is certainly unique and passes straight
through.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.storage import materialise

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

FILTER_BITS = 1 << 27
"""Size of the filter, 16 MB on each executor.  It separates tens of millions
of texts; raise it for more.  A full filter only lets more rows be shuffled,
the result stays the same."""

HASHES = 2
PAGE_BITS = 32768  # of the bitmap functions


def text_key(text: Column) -> Column:
    """SHA-256 of the text after lower-casing A-Z only; null counts as empty."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.sha2(folded.cast("binary"), 256)


def _cells(key: Column, bits: int) -> list[Column]:
    """Where a key's hashes fall in a filter of ``bits`` bits, counted from 1
    as the bitmap functions do."""
    part = bits // HASHES
    return [F.pmod(F.xxhash64(F.lit(i), key), F.lit(part)) + i * part + 1 for i in range(HASHES)]


def maybe_repeated(keys: DataFrame, column: str, bits: int = FILTER_BITS):
    """A function of a key column: false only for keys that ``keys`` holds once."""
    cell = F.col("cell")
    pages = (keys.select(F.explode(F.array(*_cells(F.col(column), bits))).alias("cell"))
             .groupBy("cell").count().where("count > 1")
             .groupBy(F.bitmap_bucket_number(cell).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bitmap")))
    table = np.zeros(bits // 8 + PAGE_BITS // 8, np.uint8)
    for page, bitmap in pages.toLocalIterator():
        at = (page - 1) * PAGE_BITS // 8
        table[at:at + len(bitmap)] = np.frombuffer(bytes(bitmap), np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def marked(cell: pd.Series) -> pd.Series:
        at = cell.to_numpy() - 1
        return pd.Series((shared.value[at // 8] >> (at % 8).astype(np.uint8) & 1).astype(bool))

    def test(key: Column) -> Column:
        first, *rest = [marked(c) for c in _cells(key, bits)]
        for more in rest:
            first = first & more
        return first

    return test


def exact_groups(docs: DataFrame, id: str = "doc_id", text: str = "text",
                 bits: int = FILTER_BITS) -> DataFrame:
    """One row per input row: ``id``, ``keep_id`` (the largest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are after lower-casing A-Z; null equals the
    empty text.  Of rows that repeat both id and text, one is kept.  Null ids
    are smaller than any other.
    """
    keys = materialise(docs.select(F.col(id).alias("id"), text_key(F.col(text)).alias("key")), "text-keys")
    repeated = maybe_repeated(keys, "key", bits)
    keys = keys.withColumn("maybe", repeated(F.col("key")))
    single = keys.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "key")

    copies = materialise(keys.where("maybe").groupBy("key", "id").agg(F.count("*").alias("rows")), "copies")
    groups = materialise(copies.groupBy("key").agg(
        F.max("id").alias("keep_id"), F.sum("rows").alias("group_size")), "copy-groups")
    nth = F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("nth")
    several = (copies.join(groups, "key").select("*", nth).select(
        "id", "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "key"))
    return single.unionByName(several).select(
        F.col("id").alias(id), "keep_id", "group_size", "kept", F.col("key").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text",
                      bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row of each set of equal texts: that with the largest
    id.  All columns are kept as they are."""
    rows = docs.select(F.struct("*").alias("row"), text_key(docs[text]).alias("key"))
    repeated = maybe_repeated(rows.select("key"), "key", bits)
    rows = rows.withColumn("maybe", repeated(F.col("key")))
    # Each task reduces its part of a group to one row before the shuffle.
    best = F.max_by("row", F.struct(F.col("row")[id].isNotNull(), F.col("row")[id])).alias("row")
    kept = rows.where("maybe").groupBy("key").agg(best)
    return rows.where(~F.col("maybe")).select("row.*").unionByName(kept.select("row.*"))
