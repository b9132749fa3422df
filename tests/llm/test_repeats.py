import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.texts import no_documents, odd_documents, words
from trafficlake.llm.repeats import remove_repeats, removal_report


def brute_force(texts, length):
    """Removed bytes, runs and kept bytes of each text."""
    places = defaultdict(list)
    for number, data in enumerate(texts):
        for i in range(len(data) - length + 1):
            places[data[i:i + length]].append((number, i))
    covered = [bytearray(len(data)) for data in texts]
    for same in places.values():
        if len(same) > 1:
            for number, i in same:
                covered[number][i:i + length] = b"\1" * length
    for data, flags in zip(texts, covered):
        kept = bytes(b for b, f in zip(data, flags) if not f)
        runs = sum(f and not (i and flags[i - 1]) for i, f in enumerate(flags))
        yield len(data), sum(flags), runs, hashlib.sha256(kept).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """Passages around the limit in different surroundings, near copies, exact
    copies, text that repeats itself, and odd rows."""
    rng = random.Random(2)
    passages = [words(200, 100 + i).encode()[:size].decode("utf-8", "ignore")
                for i, size in enumerate((399, 400, 401, 450, 700, 900))]
    texts = [words(rng.randint(0, 60), i) + rng.choice(passages) + words(rng.randint(0, 60), -i) for i in range(40)]
    long = words(900, 77)
    texts += [long, long, long[:2000] + "x" + long[2001:], long[500:], "abc" * 300, "z" * 401, "z" * 300, words(70, 5) * 2]
    rows = [(100 + i, t, "k", i, "i") for i, t in enumerate(texts)]
    return odd_documents(spark).unionByName(
        spark.createDataFrame(rows, "doc_id long, text string, key string, length long, id string")).repartition(5)


@pytest.mark.parametrize("shard", [1 << 20, 3000, 1])  # 1: every shared gram is settled by counting
def test_report_equals_brute_force(spark, docs, shard):
    given = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    want = sorted(zip([str(i) for i, _ in given], brute_force([t for _, t in given], 400)))
    got = [(str(r[0]), tuple(r[1:])) for r in removal_report(docs, shard=shard).collect()]
    assert sorted(got) == want


def test_removal_keeps_rows_and_columns(spark, docs):
    cleaned = remove_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    report = {r.doc_id: r for r in removal_report(docs).where("doc_id >= 100").collect()}
    for row in cleaned.where("doc_id >= 100").collect():
        assert len(row.text.encode()) <= report[row.doc_id].n_bytes - report[row.doc_id].n_removed
        assert row.length == row.doc_id - 100


def test_no_documents(spark):
    assert removal_report(no_documents(spark)).count() == 0
    assert remove_repeats(no_documents(spark)).count() == 0
