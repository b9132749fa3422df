"""Runs of repeated words: stretches that say the same few words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
the same) of at least four periods and six words, which no neighbouring word
continues.  Runs are found scale by scale:

* each document is cut into overlapping tiles for each octave of periods
  (``step`` to ``2 * step - 1``).  A tile lies around a boundary, has a few
  periods' length and is kept only if the words at its boundary recur one
  period later, so ordinary text leaves almost no tiles;
* tiles are dealt to all tasks and solved alone.  Z-functions forward and
  backward from the boundary tell for every period how far the repetition goes;
* the fragments found are shuffled by document and period, and those that
  overlap by a period are stitched to runs.

However long a document is, no task holds more of it than its words and tiles.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficlake.llm.storage import materialise
from trafficlake.llm.words import slices

LEAST_WORDS = 6
LEAST_PERIODS = 4
TILES = "array<struct<step: long, at: long, first: long, words: array<int>>>"
RUNS = "array<struct<start: long, period: long, length: long>>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts, end to end, and where
    each text's words begin."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    kept = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False))])
    bounds = split.offsets.to_numpy()
    return words.filter(kept), before[bounds - bounds[0]]


def z_function(items: list[int]) -> list[int]:
    """For each place how many items from there on equal the first ones."""
    found, left, right = [len(items)] + [0] * (len(items) - 1), 0, 0
    for at in range(1, len(items)):
        same = min(found[at - left], right - at) if at < right else 0
        if at + same >= right:
            while at + same < len(items) and items[same] == items[at + same]:
                same += 1
            left, right = at, at + same
        found[at] = same
    return found


def _joined(blocks: np.ndarray, step: int) -> np.ndarray:
    """Hashes of stretches twice as long as those of ``step`` words."""
    return blocks[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + blocks[step:]


def tiles(words: np.ndarray, longest: int) -> Iterator[tuple[int, int, int, int]]:
    """``step``, boundary, begin and end of the tiles that may hold part of a
    run; ``longest`` is the number of words of the longest document.

    Every run whose period is in the octave of ``step`` has a boundary with
    ``block`` words behind it that recur one period later.  Equal words give
    equal hashes, so no run is missed; a chance match costs one tile.
    """
    blocks = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    blocks ^= blocks >> np.uint64(31)
    step = 1
    while LEAST_PERIODS * step <= longest and len(blocks) > step:
        block, tested = step, blocks
        if step == 1:  # six equal words: four of them follow a boundary
            block, tested = 4, _joined(_joined(blocks, 1), 2) if len(blocks) > 3 else blocks[:0]
        width = 2 * step
        missing = -len(tested) % width
        if missing:  # filled with what differs from the last boundary
            tested = np.append(tested, np.full(missing, ~tested[-(width - missing)]))
        grid = tested.reshape(-1, width)
        for at in (np.flatnonzero((grid[:, step:] == grid[:, :1]).any(axis=1)) * width).tolist():
            yield step, at, max(0, at - width), min(len(words), at + 2 * width + block)
        blocks = _joined(blocks, step)
        step = width


def solve_tile(step: int, at: int, words: list[int]) -> Iterator[tuple[int, int, int]]:
    """``period``, begin and end of what repeats around place ``at`` of a tile,
    for the smallest periods from ``step`` to ``2 * step - 1``."""
    before, after = words[:at][::-1], words[at:]
    near = after[:2 * step]
    ahead = z_function(after)
    behind = z_function(before + [-1] + near[::-1] + before)
    powers = set()  # periods whose words repeat a shorter period
    for period in range(1, min(step, len(after))):
        if ahead[period] >= period and period not in powers:
            powers.update(range(2 * period, min(2 * step, period + ahead[period] + 1), period))
    for period in range(step, min(2 * step, len(after))):
        if ahead[period] >= step and period not in powers:
            back = behind[len(before) + 1 + len(near) - period] if before else 0
            yield period, at - back, at + period + ahead[period]


def _text_of(words: pa.Array, digest: bool) -> str:
    text = " ".join(words.to_pylist())
    return hashlib.sha256(text.encode()).hexdigest() if digest else text


def _cut(digest: bool):
    """Every row with its tiles.  Only rows with tiles keep their text; the
    others are done, and have their words in ``collapsed``."""
    tile = pa.struct([("step", pa.int64()), ("at", pa.int64()), ("first", pa.int64()), ("words", pa.list_(pa.int32()))])

    def cut(texts: pa.Array):
        words, bounds = split_words(texts)
        coded, nth = words.dictionary_encode(), np.arange(len(texts))
        # A number of its own after each text keeps repeats from crossing.
        numbers = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int32), bounds[1:],
                            (len(coded.dictionary) + nth).astype(np.int32))
        starts, ends = bounds[:-1] + nth, bounds[1:] + nth
        found = [[] for _ in nth]
        for step, at, begin, end in tiles(numbers, int(np.diff(bounds).max())):
            text = int(np.searchsorted(ends, at))
            begin, end = max(begin, int(starts[text])), min(end, int(ends[text]))
            if at < end:
                found[text].append({"step": step, "at": at - begin, "first": begin - int(starts[text]),
                                    "words": numbers[begin:end]})
        plain = np.array([not some for some in found])
        collapsed = [_text_of(words[a:b], digest) if done else None for a, b, done in zip(bounds[:-1], bounds[1:], plain)]
        return [pa.array(np.diff(bounds)), texts.cast(pa.string()).take(pa.array(nth, mask=plain)),
                pa.array(collapsed, pa.string()), pa.array(found, pa.list_(tile))]

    def run(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, texts in slices(batch[1]):
                rows = pa.array(np.arange(row, row + len(texts)))
                yield pa.RecordBatch.from_arrays([batch[0].slice(first, len(texts)), rows, *cut(texts)],
                                                 ["id", "row", "n_words", "text", "collapsed", "tiles"])
                row += len(texts)
    return run


def _solve(batches):
    """The fragments of each tile, with places counted in their document."""
    for batch in batches:
        found = []
        for row, step, at, first, words in zip(*(column.to_pylist() for column in batch.columns)):
            found += [(row, period, first + begin, first + end) for period, begin, end in solve_tile(step, at, words)]
        columns = zip(*found) if found else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "period", "begin", "end"])


def stitch(fragments: DataFrame) -> DataFrame:
    """``row`` and ``runs`` (start, period, length) from ``row, period, begin,
    end``: fragments of one period that overlap by it belong together."""
    order = Window.partitionBy("row", "period").orderBy("begin", "end")
    apart = F.coalesce(F.col("begin") + F.col("period") > F.lag("end").over(order), F.lit(True))
    numbered = fragments.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
    length = (F.col("end") - F.col("begin")).alias("length")
    found = (numbered.groupBy("row", "period", "run").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
             .select("row", F.col("begin").alias("start"), "period", length)
             .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period"))))
    return found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _drop_repeats(digest: bool):
    """The words of each text without those that a run repeats."""
    def run(batches):
        for batch in batches:
            words, bounds = split_words(batch["text"])
            kept = []
            for text, runs in enumerate(batch["runs"].to_pylist()):
                here = words[bounds[text]:bounds[text + 1]]
                stays = np.ones(len(here), bool)
                for found in runs or []:
                    stays[found["start"] + found["period"]:found["start"] + found["length"]] = False
                kept.append(_text_of(here.filter(pa.array(stays)), digest))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_words"], batch["runs"], pa.array(kept, pa.string())],
                                             ["id", "n_words", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """One row per input row: ``id``, ``n_words``, ``runs`` (an array of start,
    period and length in words, by start) and ``collapsed``, the text's words
    joined by one space without those that a run repeats.

    A null text has no words.  Repeated rows and ids are kept apart.  With
    ``digest``, ``collapsed`` is the SHA-256 of that text instead, and only
    texts that may hold runs are written between the steps.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    cut = materialise(rows.mapInArrow(
        _cut(digest), f"id {kind}, row long, n_words long, text string, collapsed string, tiles {TILES}"), "tiles")
    each = cut.select("row", F.explode("tiles").alias("tile")).select("row", "tile.step", "tile.at", "tile.first", "tile.words")
    fragments = each.repartition("row", "step", "first").mapInArrow(_solve, "row long, period long, begin long, end long")
    several = cut.where("text is not null").join(stitch(fragments), "row", "left").select("id", "n_words", "text", "runs")
    done = several.mapInArrow(_drop_repeats(digest), f"id {kind}, n_words long, runs {RUNS}, collapsed string")
    plain = cut.where("text is null").select("id", "n_words", F.lit(None).cast(RUNS).alias("runs"), "collapsed")
    return plain.unionByName(done).select(
        F.col("id").alias(id), "n_words", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), "collapsed")


def run_report(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``n_runs``, the longest run (``start``,
    ``length``, ``period``, ``exponent_milli``; nulls without one; of equal
    ones the first), ``runs_sha256`` (of a line ``start,length,period`` for
    each run) and ``collapsed_sha256``."""
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    best = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("less"), run["start"].alias("start"), run["period"].alias("period"))))
    return collapse_runs(docs, id, text, digest=True).withColumn("best", best).select(
        id, F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        (-F.col("best.less")).alias("length"), F.col("best.period").alias("period"),
        F.expr("-1000 * best.less div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.col("collapsed").alias("collapsed_sha256"))
