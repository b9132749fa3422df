"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with cosine ``c`` lie ``sqrt(2 - 2c)`` apart; that distance is the
width of a grid over the leading principal dimensions.  Vectors sorted by grid
cell are cut into blocks, whose bounding boxes form a tree of intervals of the
sequence.  From the root down, pairs of intervals are split into pairs of their
parts, and those whose boxes are farther apart than the distance are skipped.
What is left are pairs of blocks, compared by one matrix product each.  They are
gathered into pairs of tiles, long stretches of the sequence, so that a block is
sent once for each tile it is compared with instead of once for each block.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.components import connected_components
from trafficlake.llm.storage import materialise
from trafficlake.operators.joins import broadcast_if_small

GRID_DIMENSIONS = 6
BLOCK = 512
FAN_OUT = 16

TILES = 8
"""The sequence is cut into this many tiles, or more if they get too large."""

LARGEST_TILE = 128
"""Blocks of one tile; a task holds two tiles."""


def usable(vector: Column) -> Column:
    """Neither null nor zero nor with null, infinite or undefined parts."""
    big = float("inf")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < big))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    return normalised(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width))


def normalised(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)  # squares of huge parts overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_dimensions(vectors: DataFrame, width: int, count: int) -> np.ndarray:
    """The leading eigenvectors of the second moments of all vectors."""
    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            rows = unit_rows(batch[0], width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "x"])

    moments = np.zeros(width * width)
    for row in vectors.select("vector").mapInArrow(run, "at long, x double").groupBy("at").agg(F.sum("x")).collect():
        moments[row[0]] = row[1]
    return np.linalg.eigh(moments.reshape(width, width))[1][:, ::-1][:, :count]


def number_type(vectors: DataFrame) -> str:
    """How the numbers of the vectors are kept in a block."""
    return "<f4" if vectors.schema["vector"].dataType.simpleString() == "array<float>" else "<f8"


def make_blocks(vectors: DataFrame, width: int, distance: float, size: int) -> DataFrame:
    """Blocks of ``size`` neighbours in grid order: ``task`` and ``nth`` (their
    place in the sequence), ``nodes``, ``weights``, ``vectors`` (as given,
    floats or doubles) and the corners ``low`` and ``high`` of their box."""
    axes = principal_dimensions(vectors, width, min(GRID_DIMENSIONS, width))

    def place(batches):
        for batch in batches:
            cells = np.floor(unit_rows(batch["vector"], width) @ axes / distance).astype(np.int32)
            cell = pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), cells.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cell], ["node", "weight", "vector", "cell"])

    def cut(batches):
        task, nth, waiting = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            while len(waiting) >= size:
                yield block(waiting.slice(0, size).combine_chunks(), task, nth)
                waiting, nth = waiting.slice(size), nth + 1
        if waiting is not None and len(waiting):
            yield block(waiting.combine_chunks(), task, nth)

    def block(rows, task, nth):
        given = rows["vector"].combine_chunks()
        seen = unit_rows(given, width) @ axes
        return pa.RecordBatch.from_pylist([{
            "task": task, "nth": nth, "nodes": rows["node"].to_numpy().astype("<i8").tobytes(),
            "weights": rows["weight"].to_numpy().astype("<i8").tobytes(), "vectors": given.flatten().to_numpy(zero_copy_only=False).astype(number).tobytes(),
            "low": seen.min(axis=0).tolist(), "high": seen.max(axis=0).tolist()}],
            pa.schema([("task", pa.int64()), ("nth", pa.int64()), ("nodes", pa.binary()), ("weights", pa.binary()),
                       ("vectors", pa.binary()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]))

    kind, number = vectors.schema["vector"].dataType.simpleString(), number_type(vectors)
    ordered = (vectors.select("node", "weight", "vector")
               .mapInArrow(place, f"node long, weight long, vector {kind}, cell array<int>")
               .repartitionByRange("cell", "node").sortWithinPartitions("cell", "node").drop("cell"))
    return materialise(ordered.mapInArrow(
        cut, "task long, nth long, nodes binary, weights binary, vectors binary, "
             "low array<double>, high array<double>"), "blocks")


def near_blocks(blocks: DataFrame, distance: float) -> DataFrame:
    """Pairs ``(a, b)`` of block numbers, ``a <= b``, whose boxes are within
    ``distance``, found from the root of the interval tree down."""
    def parent(column, level):
        return F.floor(F.col(column) / F.lit(FAN_OUT ** level)).cast("long")

    top, root = blocks.agg(F.max("block")).first()[0] or 0, 1
    while FAN_OUT ** root <= top:
        root += 1
    axes = range(len(blocks.select("low").first()[0]))
    pairs = None
    for level in range(root - 1, -1, -1):
        nodes = materialise(blocks.groupBy(parent("block", level).alias("n")).agg(
            F.array(*(F.min(F.col("low")[i]) for i in axes)).alias("low"),
            F.array(*(F.max(F.col("high")[i]) for i in axes)).alias("high"))
            .withColumn("up", parent("n", 1)), "intervals")
        if pairs is None:
            pairs = nodes.where("n = 0 or up = 0").select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).limit(1)
        left = nodes.select(F.col("up").alias("a"), F.col("n").alias("x"), F.col("low").alias("la"), F.col("high").alias("ha"))
        right = nodes.select(F.col("up").alias("b"), F.col("n").alias("y"), F.col("low").alias("lb"), F.col("high").alias("hb"))
        gap = [F.greatest(F.lit(0.0), F.col("la")[i] - F.col("hb")[i], F.col("lb")[i] - F.col("ha")[i]) for i in axes]
        apart = sum((g * g for g in gap[1:]), gap[0] * gap[0])
        pairs = materialise(pairs.join(left, "a").join(right, "b").where("x <= y")
                            .where(apart <= distance * distance * (1 + 1e-9)).select(F.col("x").alias("a"), F.col("y").alias("b")), "pairs")
    return pairs


def compare_blocks(left: tuple, right: tuple, least: float, same: bool) -> tuple[list, list]:
    """Weighted link counts of each block, and links that connect linked nodes.  A
    block is given as its nodes, weights and unit vectors."""
    nodes, weights, vectors = zip(left, right)
    near = vectors[0] @ vectors[1].T >= least
    if same:
        np.fill_diagonal(near, False)
    if not near.any():
        return [], []
    counts = [near @ weights[1]] + ([] if same else [weights[0] @ near])
    one, other = near.any(axis=1), near.any(axis=0)
    near, a, b = near[one][:, other], nodes[0][one], nodes[1][other]
    label_a, label_b = a.copy(), b.copy()
    while True:  # the smallest node reachable within the two blocks
        most = np.iinfo(np.int64).max
        new_b = np.minimum(label_b, np.where(near, label_a[:, None], most).min(axis=0))
        new_a = np.minimum(label_a, np.where(near, new_b[None, :], most).min(axis=1))
        if (new_a == label_a).all() and (new_b == label_b).all():
            break
        label_a, label_b = new_a, new_b
    return counts, [(a, label_a), (b, label_b)]


class LinkSet:
    """Distinct links between different nodes."""

    def __init__(self):
        self.links, self.waiting, self.size = np.empty((0, 2), np.int64), [], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        new = np.stack([a, b], axis=1)[a != b]
        self.waiting.append(new)
        self.size += len(new)
        if self.size > max(len(self.links), 1_000_000):
            self.all()

    def all(self) -> np.ndarray:
        """The links so far, as two rows."""
        self.links = np.unique(np.concatenate([self.links, *self.waiting]), axis=0)
        self.waiting, self.size = [], 0
        return self.links.T


def tile_pairs(pairs: DataFrame, size: int) -> DataFrame:
    """Which blocks each pair of tiles (``one``, ``other``) needs: ``block``, and
    the blocks ``partners`` that it is compared with there."""
    tiles = [F.floor(F.col(c) / size).cast("long").alias(name) for c, name in (("a", "one"), ("b", "other"))]
    compared = pairs.select(*tiles, F.explode(F.array(
        F.struct(F.col("a").alias("block"), F.col("b").alias("partner")),
        F.struct(F.col("b").alias("block"), F.lit(None).cast("long").alias("partner")))).alias("_"))
    return compared.groupBy("one", "other", "_.block").agg(F.collect_list("_.partner").alias("partners"))


def linked_vectors(vectors: DataFrame, least: float, size: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """For distinct usable ``vectors`` of one length (``node``, ``weight``,
    ``vector``): the weight linked to each node, and links between nodes that
    connect every pair of cosine ``least`` or more."""
    width, number = vectors.select(F.size("vector")).first()[0], number_type(vectors)
    distance = float(np.sqrt(max(2 - 2 * least, 1e-12)))
    blocks = make_blocks(vectors, width, distance, size)
    each = (blocks.agg(F.max("nth")).first()[0] or 0) + 1
    blocks = blocks.withColumn("block", F.col("task") * each + F.col("nth"))
    pairs = near_blocks(blocks, distance)
    last = blocks.agg(F.max("block")).first()[0] or 0
    needed = tile_pairs(pairs, min(last // TILES + 1, LARGEST_TILE))
    work = blocks.select("block", "nodes", "weights", "vectors").join(broadcast_if_small(needed, bound=pairs), "block")

    def run(tiles):
        held = {}
        for row in range(len(tiles)):
            block, nodes, weights, vectors = (tiles[c][row].as_py() for c in ("block", "nodes", "weights", "vectors"))
            held[block] = (np.frombuffer(nodes, "<i8"), np.frombuffer(weights, "<i8"),
                           normalised(np.frombuffer(vectors, number).reshape(-1, width)))
        linked, links = {block: np.zeros(len(rows[0]), np.int64) for block, rows in held.items()}, LinkSet()
        for a, partners in zip(tiles["block"].to_pylist(), tiles["partners"].to_pylist()):
            for b in partners:
                counts, found = compare_blocks(held[a], held[b], least, a == b)
                for block, count in zip((a, b), counts):
                    linked[block] += count
                for nodes, labels in found:
                    links.add(nodes, labels)
        nodes = np.concatenate([rows[0] for rows in held.values()])
        counts = np.concatenate([linked[block] for block in held])
        nodes, counts, (a, b) = nodes[counts > 0], counts[counts > 0], links.all()
        return pa.table({"a": np.concatenate([nodes, a]), "b": np.concatenate([nodes, b]),
                         "n": np.concatenate([counts, np.zeros(len(a), np.int64)])})

    found = materialise(work.groupBy("one", "other").applyInArrow(run, "a long, b long, n long"), "near-vectors")
    return (found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("linked")),
            found.where("a != b").select("a", "b"))


def near_embeddings(table: DataFrame, least: float = 0.95, id: str = "vec_id", vector: str = "embedding",
                    size: int = BLOCK) -> DataFrame:
    """One row per input row: ``id``, ``n_links`` (other vectors of cosine
    ``least`` or more), ``component_id`` (the smallest id reachable by links)
    and ``kept`` (whether that is its own).

    Vectors that are null, zero or hold null or non-finite parts link with
    nothing, like rows without an id.  Others link only with vectors of their own
    length, so each length is searched by itself.  Identical vectors are compared once and counted with their number.
    """
    rows = table.select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    good = usable(F.col("vector")) & F.col("id").isNotNull()
    rows = materialise(rows.select("id", F.when(good, F.sha2(F.col("vector").cast("string"), 256)).alias("key"),
                                   F.when(good, F.col("vector")).alias("vector")), "vectors")
    nodes = materialise(rows.where("key is not null").groupBy("key").agg(
        F.min("id").cast("long").alias("node"), F.count("*").alias("weight"),
        F.min("vector").alias("vector")), "distinct-vectors")
    alone = rows.where("key is null").select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id"))
    widths = nodes.groupBy(F.size("vector").alias("width")).count().where("count > 1").orderBy("width").collect()
    spark = table.sparkSession
    linked, links = spark.createDataFrame([], "node long, linked long"), spark.createDataFrame([], "a long, b long")
    for (width, _) in widths:
        more, pairs = linked_vectors(nodes.where(F.size("vector") == width), least, size)
        linked, links = linked.unionByName(more), links.unionByName(pairs)
    classes = materialise(
        nodes.join(linked, "node", "left").join(connected_components(links), "node", "left").select(
            "key", (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id")), "classes")
    alone = alone.unionByName(rows.where("key is not null").join(classes, "key").select(
        "id", "n_links", "component_id"))
    return alone.select(F.col("id").alias(id), "n_links", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
