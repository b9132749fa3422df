"""Removal of long passages that occur more than once in a corpus.

Every run of ``length`` bytes belongs to one anchor (see ``anchors``), and equal
runs to anchors with equal grams.  So all that can repeat meets when segments of
text are grouped by gram:

* segments that occur more than once are repeated as a whole, and only their
  digests are shuffled;
* where different segments share a gram, one of each is kept with its text.
  They are put end to end in shards of a bounded size, each shard gets a suffix
  array, and runs whose neighbours have ``length`` bytes in common are repeated;
* a gram with more text than a shard holds is settled by counting digests of
  its runs, which needs no group in one place.
"""

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.anchors import segments
from trafficlake.llm.exact import FILTER_BITS, maybe_repeated
from trafficlake.llm.storage import materialise
from trafficlake.llm.suffixes import common_prefixes, suffix_array

PASSAGE_BYTES = 400
SHARD_BYTES = 1 << 20
SPANS = "key binary, begin long, end long"


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    """``key`` and ``text`` (bytes) of every row."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.select(F.unhex(F.md5(data)).alias("key"), data.alias("text"))


def _segments(length: int):
    def run(batches):
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                data = text.as_buffer()
                grams, begins, ends = segments(np.frombuffer(data, np.uint8), length)
                whole = memoryview(data)
                digests = [xxhash.xxh3_128_digest(whole[b:e]) for b, e in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(grams), pa.binary()), pa.array(grams.view(np.int64)),
                     pa.array(digests, pa.binary()), pa.array(begins), pa.array(ends)],
                    ["key", "gram", "digest", "begin", "end"])
    return run


def _joined(run):
    """Many small record batches as fewer large ones."""
    def joined(batches):
        waiting, rows = [], 0
        for batch in run(batches):
            waiting.append(batch)
            rows += len(batch)
            if rows >= 20_000:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, rows = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
    return joined


def _cut_segments(batches):
    """The text of the wanted segments of each document."""
    for batch in batches:
        for key, text, wanted in zip(batch["key"], batch["text"], batch["wanted"]):
            data, wanted = memoryview(text.as_buffer()), wanted.values
            begins, ends = wanted.field("begin"), wanted.field("end")
            found = [data[b:e].tobytes() for b, e in zip(begins.to_pylist(), ends.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([key.as_py()] * len(found), pa.binary()), wanted.field("gram"), wanted.field("large"),
                 begins, pa.array(found, pa.binary())], ["key", "gram", "large", "begin", "segment"])


def repeated_runs(keys: list[bytes], begins: np.ndarray, found: list[bytes], length: int) -> np.ndarray:
    """Rows of (segment, begin, end), positions in the segment's document, of
    runs that occur at more than one place in the given segments."""
    sizes = np.array([len(x) + 1 for x in found])
    text = np.frombuffer(b"\0".join(found) + b"\0", np.uint8).astype(np.int64) + 2
    firsts = np.cumsum(sizes) - sizes
    text[firsts + sizes - 1] = 1
    owner = np.repeat(np.arange(len(found)), sizes)
    within = np.arange(len(text)) - firsts[owner]
    order = suffix_array(text, length)
    _, common = common_prefixes(text, order)
    order = order[1:]  # without the end
    classes = np.flatnonzero(common[order] < length)
    numbers = {key: i for i, key in enumerate(dict.fromkeys(keys))}
    document = np.array([numbers[key] for key in keys])
    place = (document[owner] << 40) + begins[owner] + within
    least, most = (f.reduceat(place[order], classes) for f in (np.minimum, np.maximum))
    several = np.repeat(least != most, np.diff(np.append(classes, len(order))))
    repeated = np.zeros(len(text), bool)
    repeated[order[several]] = True
    repeated &= within + length < sizes[owner]
    starts = np.flatnonzero(repeated)
    new = np.concatenate([[True], (np.diff(starts) > 1) | (np.diff(owner[starts]) > 0)])[:len(starts)]
    first, last = starts[new], starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1] if len(starts) else starts
    return np.array([owner[first], begins[owner[first]] + within[first],
                     begins[owner[first]] + within[last] + length]).T


def _shards(length: int, most: int):
    """Suffix arrays over whole grams, ``most`` bytes or a single gram each;
    rows come sorted by gram."""
    def settle(rows):
        keys, begins, found = zip(*rows)
        runs = repeated_runs(keys, np.array(begins), found, length)
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[i] for i in runs[:, 0]], pa.binary()), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
            ["key", "begin", "end"])

    def run(batches):
        shard, size, last = [], 0, None
        for batch in batches:
            for gram, *row in zip(*(batch[name].to_pylist() for name in ("gram", "key", "begin", "segment"))):
                if gram != last and size >= most:
                    yield settle(shard)
                    shard, size = [], 0
                last = gram
                shard.append(row)
                size += len(row[2])
        if shard:
            yield settle(shard)
    return run


def _runs(length: int):
    """A digest of every run of the segments."""
    def run(batches):
        for batch in batches:
            for key, begin, text in zip(*(batch[name].to_pylist() for name in ("key", "begin", "segment"))):
                count = len(text) - length + 1
                digests = [xxhash.xxh3_128_digest(text[i:i + length]) for i in range(count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * count, pa.binary()), pa.array(np.arange(begin, begin + count)),
                     pa.array(digests, pa.binary())], ["key", "begin", "digest"])
    return run


def repeated_spans(docs: DataFrame, length: int = PASSAGE_BYTES, text: str = "text",
                   shard: int = SHARD_BYTES, bits: int = FILTER_BITS) -> DataFrame:
    """``key`` (MD5 of a text) and ``spans``, an array of (``begin``, ``end``)
    in bytes that cover all that is repeated in texts of that key; they may
    overlap.  Keys of texts without repeats are missing."""
    texts = _keyed(docs, text).where(F.octet_length("text") >= length)
    found = materialise(texts.mapInArrow(
        _joined(_segments(length)), "key binary, gram long, digest binary, begin long, end long"), "segments")
    repeated = maybe_repeated(found, "gram", bits)
    found = materialise(found.where(repeated(F.col("gram"))), "repeated-grams")

    one = F.min(F.struct("key", "begin", "end")).alias("one")
    distinct = materialise(found.groupBy("gram", "digest").agg(F.count("*").alias("number"), one), "distinct-segments")
    whole = (found.join(distinct.where("number > 1"), ["gram", "digest"], "left_semi")
             .select("key", "begin", "end").distinct())

    size = F.sum(F.col("one.end") - F.col("one.begin"))
    shared = materialise(distinct.groupBy("gram").agg(F.count("*").alias("segments"), size.alias("size"))
                         .where("segments > 1").select("gram", (F.col("size") > shard).alias("large")), "shared-grams")
    wanted = (distinct.join(shared, "gram").groupBy(F.col("one.key").alias("key"))
              .agg(F.collect_list(F.struct("gram", "large", "one.begin", "one.end")).alias("wanted")))
    texts = texts.groupBy("key").agg(F.first("text").alias("text"))
    cut = materialise(texts.join(wanted, "key").mapInArrow(
        _joined(_cut_segments), "key binary, gram long, large boolean, begin long, segment binary"), "shared-segments")
    sorted_out = (cut.where("not large").repartition("gram").sortWithinPartitions("gram")
                  .mapInArrow(_shards(length, shard), SPANS))

    runs = materialise(cut.where("large").mapInArrow(
        _joined(_runs(length)), "key binary, begin long, digest binary"), "runs")
    place = F.struct("key", "begin")
    several = materialise(runs.groupBy("digest").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                          .where("a != b").select("digest"), "repeated-runs")
    counted = runs.join(several, "digest").select("key", "begin", (F.col("begin") + length).alias("end")).distinct()
    return (whole.unionByName(sorted_out).unionByName(counted)
            .groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))


def kept_parts(size: int, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of what the given spans leave of ``size`` bytes."""
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(np.concatenate([[0], ends[order]]))
    lows, highs = reach, np.append(begins, size)
    return lows[lows < highs], highs[lows < highs]


def _cleaned(batch: pa.RecordBatch):
    """For each row its bytes, those kept, and the number of removed runs."""
    for text, spans in zip(batch["text"], batch["spans"]):
        data = text.as_buffer()
        if not spans.is_valid:
            yield len(data), data.to_pybytes(), 0
            continue
        begins, ends = (spans.values.field(i).to_numpy() for i in (0, 1))
        lows, highs = kept_parts(len(data), begins, ends)
        whole = memoryview(data)
        kept = b"".join([whole[a:b] for a, b in zip(lows.tolist(), highs.tolist())])
        gaps = len(lows) + 1 - (len(lows) and lows[0] == 0) - (len(lows) and highs[-1] == len(data))
        yield len(data), kept, int(gaps)


def removal_report(docs: DataFrame, length: int = PASSAGE_BYTES, id: str = "doc_id", text: str = "text",
                   shard: int = SHARD_BYTES) -> DataFrame:
    """One row per input row: ``id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept_sha256`` (of the bytes left).

    A byte is removed if a run of ``length`` bytes that covers it also starts
    anywhere else in the table, the same text included.  A null text is empty.
    """
    def run(batches):
        for batch in batches:
            rows = [(size, size - len(kept), spans, hashlib.sha256(kept).hexdigest())
                    for size, kept, spans in _cleaned(batch)]
            sizes, removed, spans, digests = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
                 pa.array(digests, pa.string())], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    spans = materialise(repeated_spans(docs, length, text, shard), "spans")
    ids = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    rows = ids.withColumn("key", F.unhex(F.md5("text"))).join(spans, "key", "left").select("id", "text", "spans")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, "
                           "n_spans long, kept_sha256 string").withColumnRenamed("id", id)


def remove_repeats(docs: DataFrame, length: int = PASSAGE_BYTES, text: str = "text",
                   shard: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with all repeated passages taken out of their texts.  Rows that
    lose all text stay, empty; a character cut in two goes altogether."""
    def run(batches):
        for batch in batches:
            kept = [data.decode("utf-8", "ignore") for _, data, _ in _cleaned(batch)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(kept, pa.string())], ["row", "text"])

    spans = materialise(repeated_spans(docs, length, text, shard), "spans")
    others = [name for name in docs.columns if name != text]
    rows = docs.select(F.struct(*(docs[name] for name in others)).alias("row"),
                       F.coalesce(docs[text], F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("key", F.unhex(F.md5("text"))).join(spans, "key", "left").select("row", "text", "spans")
    cleaned = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return cleaned.select(*(F.col("text" if name == text else f"row.`{name}`").alias(name) for name in docs.columns))
