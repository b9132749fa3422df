"""Near-duplicate operators against comparisons of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.texts import no_documents, odd_documents, odd_texts, words
from trafficlake.llm.components import connected_components
from trafficlake.llm.grid_join import near_embeddings, tile_pairs
from trafficlake.llm.simhash import (close_pairs, drop_near_duplicates, fingerprint, near_duplicates, near_links,
                                     split_mask)


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


@pytest.mark.parametrize("kind", ["path", "star", "random"])
def test_components(spark, kind):
    rng = random.Random(1)
    links = {"path": [(i, i + 1) for i in range(40)], "star": [(99, i) for i in range(40)],
             "random": [(rng.randrange(80), rng.randrange(80)) for _ in range(60)]}[kind]
    found = connected_components(spark.createDataFrame(links + links[:3] + [(7, 7), (None, 3)], "x long, y long"))
    want = smallest_reachable({n for link in links for n in link}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert dict(rows) == {n: c for n, c in want.items() if n in linked}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or [" ".join(found)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in odd_texts() + ["one", "one two three", words(50, 9)]:
        assert fingerprint(text or "") == plain_fingerprint(text)


def near_values(count, seed, flips):
    rng = random.Random(seed)
    values = {rng.getrandbits(64) for _ in range(count // 8)}
    while len(values) < count:
        value = rng.choice(sorted(values)[:40])
        for bit in rng.sample(range(64), rng.randint(1, flips)):
            value ^= 1 << bit
        values.add(value)
    return sorted(values, key=lambda v: v * 7919 % 104729)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_comparison(radius):
    values = near_values(150, radius, 6)
    groups = np.sort(np.random.default_rng(0).integers(0, 4, len(values)))
    a, b = close_pairs(np.array(values, np.uint64), groups, radius)
    near = [(i, j) for i in range(len(values)) for j in range(i)
            if groups[i] == groups[j] and (values[i] ^ values[j]).bit_count() <= radius]
    nodes = range(len(values))
    assert all((values[i] ^ values[j]).bit_count() <= radius for i, j in zip(a, b))
    assert smallest_reachable(nodes, list(zip(a.tolist(), b.tolist()))) == smallest_reachable(nodes, near)


def test_masks_split_the_free_bits():
    finer = split_mask(0xFFFF, 4)
    assert [m & 0xFFFF for m in finer] == [0xFFFF] * 4
    assert sum(m >> 16 for m in finer) == (1 << 48) - 1


@pytest.mark.parametrize("most", [1024, 5])  # the latter splits most groups again
def test_links_connect_all_near_fingerprints(spark, most):
    values = near_values(400, 3, 5)
    rows = [(i, int(np.uint64(v).astype(np.int64))) for i, v in enumerate(values)]
    nodes = spark.createDataFrame(rows, "node long, fingerprint long")
    found = [(r.a, r.b) for r in near_links(nodes, 3, most).collect()]
    near = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3]
    assert all((values[a] ^ values[b]).bit_count() <= 3 for a, b in found)
    assert smallest_reachable(range(len(values)), found) == smallest_reachable(range(len(values)), near)


def test_near_duplicate_documents(spark):
    docs = odd_documents(spark)
    values = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect() if r.doc_id is not None}
    near = [(a, b) for a in values for b in values if a < b and (values[a] ^ values[b]).bit_count() <= 3]
    want = smallest_reachable(values, near)
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (f"{values[row.doc_id]:016x}", want[row.doc_id])
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {None, *want.values()}
    assert near_duplicates(no_documents(spark)).count() == 0


def test_near_embeddings(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = [list(map(float, centres[i % 12] + rng.normal(size=8) * (0.02 + 0.1 * (i % 3)))) for i in range(150)]
    vectors += [vectors[3]] * 20 + [[2 * x for x in vectors[4]], [1e300 * float(x) for x in centres[0]]]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0] * 3, []]
    rows = [(i, v, i, 1) for i, v in enumerate(vectors + odd)] + [(None, vectors[0], 0, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node long, weight int")
    unit = np.array(vectors) / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(len(rows)), list(zip(*map(np.ndarray.tolist, np.nonzero(near)))))
    for size in (512, 8):
        found = near_embeddings(table, size=size).collect()
        assert len(found) == len(rows)
        for row in found:
            i = row.vec_id
            if i is None:
                assert (row.n_links, row.component_id) == (0, None)
                continue
            links = int(near[i].sum()) if i < len(vectors) else 0
            assert (row.n_links, row.component_id, row.kept) == (links, want[i], want[i] == i)
    assert near_embeddings(table.limit(0)).count() == 0
    assert near_embeddings(table.where("embedding is null")).count() == 1


def test_near_embeddings_of_every_length(spark):
    vectors = [[1.0, 0.0], [0.0, 1.0], [2.0, 0.0], [1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_embeddings(table).collect()}
    assert found == {0: (1, 0), 1: (0, 1), 2: (1, 0), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_a_block_is_sent_once_per_tile(spark):
    count, size = 64, 8
    pairs = spark.createDataFrame([(a, b) for a in range(count) for b in range(a, count)], "a long, b long")
    found = tile_pairs(pairs, size).collect()
    assert len(found) == count * count // size
    assert all(row.block // size in (row.one, row.other) for row in found)
    assert sorted((row.block, b) for row in found for b in row.partners) == sorted(map(tuple, pairs.collect()))
