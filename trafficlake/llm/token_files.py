"""Token-id files with variable-length coding.

Ids are replaced by their frequency rank, so the common ones take one byte.
Each rank is stored in one to four bytes; the byte counts stand apart, four to
a control byte, so a reader finds all lengths of a document by one table
lookup.  The files are Parquet, one row per document in ascending id order:

``id``, ``first`` (tokens before it in its file), ``n_tokens``, ``control``,
``data`` and ``file`` (the file's place in the order).

A small table beside them, ``files``, holds the tokens before each file, and
another, ``ranks``, the id of each rank.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficlake.llm.storage import materialise, working_folder
from trafficlake.llm.words import load_tokenizer, word_encoder

LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
"""Bytes of the four numbers that a control byte describes."""


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[:len(numbers)] = extra
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def few_rows(batches, rows: int = 256):
    """The batches cut small, since ids take several times a text's memory."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int = 1,
                      id: str = "doc_id", text: str = "text") -> None:
    """Encodes every text with the tokenizer at ``path``, appends ``end_id``
    and writes the files to ``folder``.  Null ids come first; rows with equal
    ids keep any order among themselves."""
    spark = docs.sparkSession

    # Ids of a small vocabulary are kept in two bytes until they are coded.
    held = "<u4" if max(end_id, load_tokenizer(path).get_vocab_size()) >> 16 else "<u2"

    def tokens(batches):
        encoder = word_encoder(path)
        for batch in few_rows(batches, 1024):
            ids = [np.append(x, end_id).astype(held).tobytes() for x in encoder.encode(batch[1])]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(ids, pa.binary())], ["id", "ids"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = materialise(rows.mapInArrow(tokens, f"id {kind}, ids binary"), "token-ids")

    def count(batches):
        seen = np.zeros(0, np.int64)
        for batch in few_rows(batches, 1024):
            more = np.bincount(np.frombuffer(b"".join(batch[0].to_pylist()), held), minlength=len(seen))
            more[:len(seen)] += seen
            seen = more
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["token", "count"])

    counts = encoded.select("ids").mapInArrow(count, "token long, count long")
    # At most one row per vocabulary entry.
    order = [r["token"] for r in counts.groupBy("token").agg(F.sum("count").alias("n"))
             .orderBy(F.desc("n"), "token").collect()]
    spark.createDataFrame(enumerate(order), "rank long, token long").coalesce(1).write.parquet(f"{folder}/ranks")
    ranks = np.zeros(max(order, default=0) + 1, np.uint32)
    ranks[order] = np.arange(len(order))
    shared = spark.sparkContext.broadcast(ranks)

    def code(batches):
        for batch in few_rows(batches):
            ids = [np.frombuffer(x.as_buffer(), held) for x in batch[1]]
            coded = [encode_numbers(shared.value[x]) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(map(len, ids), pa.int64()), pa.array((c for c, _ in coded), pa.binary()),
                 pa.array((d for _, d in coded), pa.binary())], ["id", "n_tokens", "control", "data"])

    def place(batches):
        total, file = 0, TaskContext.get().partitionId()
        for batch in batches:
            ends = np.cumsum(batch["n_tokens"].to_numpy()) + total
            first = np.concatenate([[total], ends[:-1]])[:len(batch)]
            total = int(ends[-1]) if len(ends) else total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(first), pa.array([file] * len(batch), pa.int32())],
                ["id", "n_tokens", "control", "data", "first", "file"])

    columns = f"id {kind}, n_tokens long, control binary, data binary, first long, file int"
    # Finding the ranges reads all rows once more, so ids are coded after it.
    (encoded.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(lambda batches: place(code(batches)), columns)
     .write.parquet(f"{folder}/tokens"))

    # One row per file.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spark.read.parquet(f"{folder}/tokens").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    sizes.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()
    token = spark.sparkContext.broadcast(np.array([r["token"] for r in ranks], "<u4"))

    def run(batches):
        for batch in few_rows(batches):
            rows = zip(batch["control"], batch["data"], batch["n_tokens"].to_numpy())
            ids = [token.value[decode_numbers(c.as_buffer(), d.as_buffer(), n)].tobytes() for c, d, n in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["start"], batch["n_tokens"], pa.array(ids, pa.binary())],
                ["id", "start", "n_tokens", "ids"])

    tokens = spark.read.parquet(f"{folder}/tokens").join(spark.read.parquet(f"{folder}/files"), "file")
    rows = tokens.select("id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "control", "data")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, start long, n_tokens long, ids binary")


def token_file_digest(docs: DataFrame, path: str, end_id: int = 1, id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Writes the files, reads them back and returns per document ``id``,
    ``start``, ``n_tokens`` and ``ids_crc32`` of the ids read."""
    folder = working_folder(docs.sparkSession, "token-files")
    write_token_files(docs, folder, path, end_id, id, text)

    def digest(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array((zlib.crc32(x.as_buffer()) for x in batch[3]), pa.int64())],
                ["id", "start", "n_tokens", "ids_crc32"])

    rows = read_token_files(docs.sparkSession, folder)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        digest, f"id {kind}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id)
