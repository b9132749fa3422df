"""Packing documents into as few training sequences as possible.

Only documents longer than a sequence are cut.  Full pieces are sequences of
their own.  For the others, a linear program over their length histogram
decides how often each configuration (lengths that share a sequence) is used:

* multiplicative weights give every length a price, which falls by a factor as its
  pieces are placed; a knapsack dynamic program finds the configuration worth
  most at these prices;
* the fractional solution is rounded down, and what is left over is placed one
  configuration at a time, the longest piece with what fills its sequence best.

The histogram has fewer entries than a sequence has tokens, whatever the size of
the corpus.  Each piece then finds its place by its rank among its length.
"""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficlake.llm.byte_words import byte_encoder
from trafficlake.llm.packing import Places
from trafficlake.llm.storage import materialise

SEQUENCE_TOKENS = 1024
LONG_FIRST = 1.2
"""Prices start as this power of the length.  Above 1, long pieces are placed
while there are still short ones to fill their sequences."""

RATE = 0.1
"""How fast the price of a length falls while its pieces are placed."""

PIECE = "piece int, start long, length long, ids_crc32 long, task int, nth long"


def best_configuration(prices: np.ndarray) -> list[int]:
    """The lengths, repeats included, that are worth most together and fit;
    ``prices[n]`` is that of length ``n``, -inf without pieces."""
    size = len(prices) - 1
    worth, last = np.full(size + 1, -np.inf), np.zeros(size + 1, np.int64)
    worth[0] = 0
    for used in range(1, size + 1):
        gains = prices[1:used + 1] + worth[used - 1::-1] if used < size else prices[1:] + worth[-2::-1]
        last[used] = gains.argmax() + 1
        worth[used] = gains[last[used] - 1]
    left, chosen = int(worth.argmax()), []
    while left:
        chosen.append(int(last[left]))
        left -= chosen[-1]
    return chosen


def fractional_packs(histogram: dict[int, int], size: int) -> dict[tuple[int, ...], float]:
    """How often to use which configuration so that all pieces have a place, but
    for less than half a piece of each length."""
    needed = np.zeros(size + 1)
    needed[list(histogram)] = list(histogram.values())
    start = (np.arange(size + 1) / size) ** LONG_FIRST
    left, used = needed.copy(), Counter()
    while len(open := np.flatnonzero(left >= 0.5)):
        prices = np.full(size + 1, -np.inf)
        prices[open] = start[open] * np.exp(RATE * left[open] / needed[open])
        chosen = best_configuration(prices)
        counts = np.bincount(chosen, minlength=size + 1)
        kinds = np.flatnonzero(counts)
        step = (left[kinds] / counts[kinds]).min()
        left -= step * counts
        used[tuple(chosen)] += step
    return dict(used)


def fullest(histogram: dict[int, int], size: int) -> list[int]:
    """The longest piece and those of the others that fill its sequence best."""
    longest = max(histogram)
    reached, steps = 1, []  # bit n: n tokens can be used
    for length in sorted(histogram, reverse=True):
        for _ in range(min(histogram[length] - (length == longest), (size - longest) // length)):
            more = reached | reached << length & (1 << size - longest + 1) - 1
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
            if reached >> size - longest & 1:
                break
    left, chosen = reached.bit_length() - 1, [longest]
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen


def configure(histogram: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Kinds of packs as (number of packs, their lengths) that hold exactly the
    pieces counted in ``histogram`` (length to number of pieces)."""
    left, packs = Counter(histogram), []

    def place(lengths, most):
        counts = Counter(lengths)
        number = min([most, *(left[n] // count for n, count in counts.items())])
        if number > 0:
            packs.append((number, list(lengths)))
            for n, count in counts.items():
                left[n] -= number * count
                if not left[n]:
                    del left[n]

    if left:
        for lengths, number in sorted(fractional_packs(histogram, size).items(), key=lambda x: (-x[1], x[0])):
            place(lengths, int(number))
    while left:
        place(fullest(left, size), max(left.values()))
    return packs


def _pieces(path: str, end_id: int, size: int):
    """The pieces of all documents, numbered per task and length (``nth``)."""
    def run(batches):
        encoder, seen, task = byte_encoder(path), np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            rows, columns = [], []
            for row, ids in enumerate(encoder.encode(batch[1])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for piece, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                    rows.append(row)
                    columns.append((piece, start, end - start, zlib.crc32(ids[start:end]), task, seen[end - start]))
                    seen[end - start] += 1
            values = np.array(columns, np.int64).reshape(-1, 6).T
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(pa.array(rows, pa.int64())), *(pa.array(v).cast(k) for v, k in zip(values, kinds))],
                ["id", "piece", "start", "length", "ids_crc32", "task", "nth"])
    return run


def pack_best(docs: DataFrame, path: str, end_id: int = 2, size: int = SEQUENCE_TOKENS,
              id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``id``, ``piece`` (from 0), ``start`` (its document's
    tokens before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit integers), ``sequence_id`` and ``offset`` (its place there).

    A document with more than ``size`` tokens is cut into full pieces behind a
    first one that may be shorter.  Every document ends with ``end_id``, so an
    empty or null text is a piece of one token.  Repeated rows are packed each
    for itself.  Full pieces have negative sequence numbers.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    pieces = materialise(rows.mapInArrow(_pieces(path, end_id, size), f"id {kind}, {PIECE}"), "pieces")
    short = pieces.where(F.col("length") < size)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialise(short.groupBy("length", "task").count().select(
        "length", "task", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")), "piece-counts")
    # At most one row per length.
    histogram = {r["length"]: r["n"] for r in bases.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(Places(configure(histogram, size), size))
    kept = ["id", "piece", "start", "length", "ids_crc32"]

    def run(batches):
        for batch in batches:
            found = places.value.find(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *map(pa.array, found)],
                                             [*kept, "sequence_id", "offset"])

    ranked = short.join(bases, ["length", "task"]).select(*kept, (F.col("base") + F.col("nth")).alias("rank"))
    placed = ranked.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
    number = -1 - F.shiftleft(F.col("task").cast("long"), 36) - F.col("nth")
    full = pieces.where(F.col("length") == size).select(*kept, number.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(full).withColumnRenamed("id", id)
