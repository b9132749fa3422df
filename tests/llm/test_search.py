"""Ranked search, checked against scores of all documents."""

import math
import random
import re
from collections import Counter

import numpy as np

from tests.llm.texts import no_documents, odd_documents
from trafficlake.llm import search as module
from trafficlake.llm.search import read_until_resolved, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(FOLD))


def ranked(docs, queries, k):
    """Every score by its formula, then the best ``k``."""
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    counted = [(doc_id, terms) for doc_id, terms in counted if terms]
    number, total = len(counted), sum(sum(terms.values()) for _, terms in counted)
    holding = Counter(term for _, terms in counted for term in terms)
    rows = []
    for item, text in queries:
        scores = []
        for doc_id, terms in counted:
            m = 100 - 50 + (50 * sum(terms.values()) * number) // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                        * ((1000000000 * terms[t]) // (1000 * terms[t] + 20 * m)) for t in set(terms_of(text)) & set(terms))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


def small_corpus():
    """Few words, so that many scores tie, and texts of very different length."""
    rng = random.Random(3)
    words = ["the", "The", "of", "é", "É", "a1", "b_c", "naïve", "don't", "本語", "x"] + [f"w{i}" for i in range(60)]
    weights = [40, 5, 30] + [3] * 8 + [1] * 60
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([1, 3, 10, 10, 50, 2000]))) for _ in range(400)]
    return list(enumerate(texts + texts[:40] + [None, "", "  ...", "the " * 5000]))


def test_ranks_equal_all_scores(spark, monkeypatch):
    docs = small_corpus()
    queries = [(i, text) for i, (_, text) in enumerate(docs[:30])] + [
        (100, None), (101, ""), (102, "nowhere"), (103, "THE the"), (104, "of the é naïve 本語 w1 w2"), (None, "x")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
              spark.createDataFrame(queries, "item_id int, text string"))
    want = Counter(ranked(docs, queries, 7))
    assert Counter(tuple(r) for r in search(*frames, k=7).collect()) == want
    monkeypatch.setattr(module, "QUERIES_AT_ONCE", 10)
    assert Counter(tuple(r) for r in search(*frames, k=7).collect()) == want


def test_reading_stops_only_when_scores_are_final(monkeypatch):
    monkeypatch.setattr(module, "FIRST_READ", 2)
    rng = np.random.default_rng(1)
    for _ in range(200):
        size, k = int(rng.integers(1, 60)), int(rng.integers(1, 12))
        scores, lists = np.zeros(size, np.int64), []
        for _ in range(rng.integers(0, 6)):
            held = rng.permutation(size)[:rng.integers(0, size + 1)]
            gains = np.sort(rng.integers(0, 9, len(held)))[::-1]
            scores[held] += gains
            lists.append((held, gains))
        found, final = read_until_resolved(lists, size, k)
        assert (final == scores[found]).all()
        assert sorted(final)[::-1][:k] == [s for s in sorted(scores)[::-1][:k] if s > 0]


def test_odd_tables(spark):
    docs = odd_documents(spark)
    queries = spark.createDataFrame([("q", "one two"), ("r", "a")], "item string, body string")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = search(docs, queries, query_id="item", query_text="body").collect()
    assert Counter(map(tuple, got)) == Counter(ranked(rows, [("q", "one two"), ("r", "a")], 50))
    empty = no_documents(spark)
    assert search(empty, queries, query_id="item", query_text="body").count() == 0
    assert search(docs, queries.limit(0), query_id="item", query_text="body").count() == 0
