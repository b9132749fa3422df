"""Near-duplicate texts by SimHash fingerprints.

Fingerprints within the radius agree on at least one of ``radius + 1`` parts
of their bits, so only those that share a part are compared.  A part shared by
too many is split again: within it, one of ``radius + 1`` parts of the other
bits must agree as well.

Comparison is bit-sliced: bit planes are stored vertically, one bit per
fingerprint, so one bitwise operation serves eight fingerprints a byte.
Differing bits are added up in carry-save counters, plane after plane, until
all distances in the block exceed the radius.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.components import connected_components
from trafficlake.llm.storage import materialise

MOST_COMPARED = 1024
"""Fingerprints that are compared all with all; larger groups are split."""


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z is lower-cased; words are separated by ASCII white space.  A bit is set
    when over half of the shingles' XXH64 hashes (seed 42) have it.  A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words = [b" ".join(words)]
        shingle = 1
    digest = xxhash.xxh64_intdigest
    grams = zip(*(words[i:] for i in range(shingle)))
    counts, total, hashes = np.zeros(64, np.int64), len(words) - shingle + 1, iter(grams)
    for start in range(0, total, 8192):
        some = min(8192, total - start)
        values = np.fromiter((digest(b" ".join(next(hashes)), 42) for _ in range(some)), ">u8", some)
        counts += np.unpackbits(values.view(np.uint8).reshape(some, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes())


def fingerprints(docs: DataFrame, shingle: int, id: str, text: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            values = [fingerprint(t.as_py() or "", shingle) for t in batch[1]]
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def split_mask(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` runs of its unset bits added in turn."""
    free = [1 << b for b in range(64) if not mask >> b & 1]
    return [mask | sum(int(b) for b in run) for run in np.array_split(np.array(free, object), parts)]


def _narrow(radius: int):
    """Rows of ``(node, fingerprint, mask)``, each once for every finer mask."""
    def run(batches):
        for batch in batches:
            masks = batch["mask"].to_numpy().view(np.uint64)
            for mask in np.unique(masks):
                rows = batch.filter(pa.array(masks == mask))
                for finer in split_mask(int(mask), radius + 1):
                    column = pa.array(np.full(len(rows), finer, np.uint64).view(np.int64))
                    yield pa.RecordBatch.from_arrays([rows[0], rows[1], column], ["node", "fingerprint", "mask"])
    return run


def close_pairs(values: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``radius`` bits of each
    other in the same group; ``groups`` holds equal numbers side by side."""
    found, root = [], np.arange(len(values))
    sizes = np.bincount(groups)[groups]
    shift, rows = 1, np.arange(len(values))
    while len(rows := rows[sizes[rows] > shift]):
        planes = _planes(values[rows])
        for shift in range(shift, min(2 * shift, int(sizes[rows].max()))):
            if shift >= len(rows):
                break
            near = _near(planes, shift, groups[rows], radius)
            left, right = rows[near], rows[near + shift]
            apart = root[left] != root[right]
            for a, b in zip(left[apart].tolist(), right[apart].tolist()):
                x, y = a, b
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                if x != y:
                    found.append((a, b))
                    root[max(x, y)] = min(x, y)
            if apart.any():
                while (further := root[root]).tolist() != root.tolist():
                    root = further
        shift += 1
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _planes(values: np.ndarray) -> list[np.ndarray]:
    """The bit planes of ``values``, once for each start from 0 to 7, so that
    any shift is a matter of whole bytes."""
    bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).T
    return [np.packbits(bits[:, start:], axis=1) for start in range(min(8, len(values)))]


def _near(planes: list[np.ndarray], shift: int, groups: np.ndarray, radius: int) -> np.ndarray:
    """Rows that are within ``radius`` of the row ``shift`` further on."""
    count = len(groups) - shift
    width = -(-count // 8)
    left, right = planes[0][:, :width], planes[shift % 8][:, shift // 8:shift // 8 + width]
    over = ~np.packbits(groups[:count] == groups[shift:])
    # The counters start so high that they overflow beyond the radius.
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius
    counters = [np.full(width, 255 if start >> d & 1 else 0, np.uint8) for d in range(digits)]
    for plane in range(64):
        carry = left[plane] ^ right[plane]
        for d in range(digits):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        over |= carry
        if plane % 8 == 7 and over.all() and (over == 255).all():
            return np.zeros(0, np.int64)
    return np.flatnonzero(np.unpackbits(~over)[:count])


def _compare(radius: int):
    """Links within groups of equal ``mask`` and ``part``, which come side by
    side; the last group of a batch waits for the next one."""
    def run(batches):
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]) if waiting is not None else table
            mask, part = table["mask"].to_numpy(), table["part"].to_numpy()
            new = np.concatenate([[False], (mask[1:] != mask[:-1]) | (part[1:] != part[:-1])])[:len(mask)]
            last = int(np.flatnonzero(new)[-1]) if new.any() else 0
            waiting = table.slice(last)
            yield _links(table.slice(0, last), np.cumsum(new)[:last], radius)
        if waiting is not None:
            yield _links(waiting, np.zeros(len(waiting), np.int64), radius)
    return run


def _links(rows: pa.Table, groups: np.ndarray, radius: int) -> pa.RecordBatch:
    node = rows["node"].to_numpy()
    a, b = close_pairs(rows["fingerprint"].to_numpy().view(np.uint64), groups, radius)
    return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])


def near_links(nodes: DataFrame, radius: int = 3, most: int = MOST_COMPARED) -> DataFrame:
    """Links ``(a, b)`` that connect all ``nodes`` (``node``, a distinct
    ``fingerprint`` each) within ``radius`` bits, directly or through others."""
    links, rows = None, nodes.select("node", "fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        rows = materialise(rows.mapInArrow(_narrow(radius), "node long, fingerprint long, mask long")
                           .withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask"))), "parts")
        sizes = materialise(rows.groupBy("mask", "part").count().where("count > 1"), "part-sizes")
        # Where few bits are free, there are few distinct fingerprints.
        large = (F.col("count") > most) & (F.bit_count("mask") < 52)
        shared = rows.join(sizes, ["mask", "part"])
        found = (shared.where(~large).select("node", "fingerprint", "mask", "part")
                 .repartition("mask", "part").sortWithinPartitions("mask", "part")
                 .mapInArrow(_compare(radius), "a long, b long"))
        found = materialise(found, "near")
        links = found if links is None else links.unionByName(found)
        if sizes.where(large).isEmpty():
            return links
        rows = shared.where(large).select("node", "fingerprint", "mask")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable through texts whose
    fingerprints differ in at most ``radius`` bits.

    Ids must be whole numbers.  Rows without an id get the component of rows
    with the same fingerprint, or null, and link no others.
    """
    rows = materialise(fingerprints(docs, shingle, id, text), "fingerprints")
    nodes = materialise(rows.groupBy("fingerprint").agg(F.min("id").cast("long").alias("node")), "nodes")
    components = connected_components(near_links(nodes.where("node is not null"), radius))
    classes = materialise(nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")), "classes")
    return rows.join(classes, "fingerprint").select(
        F.col("id").alias(id), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with
    the smallest id, all columns as they are.  Rows without an id stay."""
    found = near_duplicates(docs, shingle, radius, id, text)
    gone = materialise(found.where(F.col(id) != F.col("component_id")).select(F.col(id).alias("gone")), "copies")
    return docs.join(gone, docs[id] == gone["gone"], "left_anti")
