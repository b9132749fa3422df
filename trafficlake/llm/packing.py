"""Packing documents into training sequences of one length.

Documents longer than a sequence are cut into full sequences and a rest.  The
rests are packed shortest pack first over the histogram of their lengths:
from the longest length down, pieces go to the emptiest kind of pack that has
room, and only the number of packs of each kind is kept.  The histogram has at
most as many entries as a sequence has tokens, whatever the size of the
corpus.  Each piece then finds its place by its rank among pieces of its
length.
"""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficlake.llm.storage import materialise
from trafficlake.llm.words import word_encoder

SEQUENCE_TOKENS = 4096
PIECE_COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long, task int, nth long"


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Kinds of packs as (number of packs, their lengths) that hold exactly
    the pieces counted in ``histogram`` (length to number of pieces)."""
    packs = defaultdict(list)  # free tokens -> [(number, lengths)]
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            free = max((f for f, kinds in packs.items() if kinds), default=0)
            if free < length:  # open as few packs as hold the rest
                each = size // length
                full, rest = divmod(left, each)
                for number, count in ((full, each), (1, rest)):
                    if number and count:
                        packs[size - length * count].append((number, [length] * count))
                break
            number, lengths = packs[free].pop()
            filled = min(number, left)
            if number > filled:
                packs[free].append((number - filled, lengths))
            packs[free - length].append((filled, lengths + [length]))
            left -= filled
    return [kind for kinds in packs.values() for kind in kinds]


class Places:
    """Finds the sequence and offset of a piece from its length and rank."""

    def __init__(self, packs: list[tuple[int, list[int]]], size: int):
        slots, used, first = [], defaultdict(int), 0
        for number, lengths in packs:
            offset = 0
            for length in lengths:
                slots.append((length, used[length], first, offset))
                used[length] += number
                offset += length
            first += number
        slots.sort()
        table = np.array(slots, np.int64).reshape(-1, 4)
        self.length, self.rank, self.sequence, self.offset = table.T
        self.begins = np.searchsorted(self.length, np.arange(size + 2))

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.zeros(len(length), np.int64)
        for one in np.unique(length):
            here, low, high = length == one, self.begins[one], self.begins[one + 1]
            at[here] = low + np.searchsorted(self.rank[low:high], rank[here], side="right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def cut_pieces(docs: DataFrame, path: str, end_id: int, size: int, id: str, text: str) -> DataFrame:
    """The pieces of all documents, numbered per task and length (``nth``)."""
    def run(batches):
        encoder, seen, task = word_encoder(path), np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            rows, columns = [], []
            for row, ids in enumerate(encoder.encode(batch[1])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    rows.append(row)
                    columns.append((start, len(piece), zlib.crc32(piece), len(ids), task, seen[len(piece)]))
                    seen[len(piece)] += 1
            values = np.array(columns, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(pa.array(rows, pa.int64())), *map(pa.array, values[:4]),
                 pa.array(values[4].astype(np.int32)), pa.array(values[5])],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {PIECE_COLUMNS}")


def pack_documents(docs: DataFrame, path: str, end_id: int = 2, size: int = SEQUENCE_TOKENS,
                   id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``id``, ``start`` (its document's tokens before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there).

    Every document ends with ``end_id``, so an empty or null text is a piece of
    one token.  Repeated rows are packed each for itself.
    """
    pieces = materialise(cut_pieces(docs, path, end_id, size, id, text), "pieces")
    counts = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialise(counts.select(
        "length", "task", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(Places(pack_lengths(histogram, size), size))

    def run(batches):
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = places.value.find(length, rank)
            kept = [batch[name] for name in ("id", "start", "length", "ids_crc32", "doc_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    ranked = pieces.join(counts, ["length", "task"]).select(
        "id", "start", "length", "ids_crc32", "doc_tokens", (F.col("base") + F.col("nth")).alias("rank"))
    kind = ranked.schema["id"].dataType.simpleString()
    return ranked.mapInArrow(
        run, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
             "sequence_id long, offset long").withColumnRenamed("id", id)
