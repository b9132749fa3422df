"""Ranked lexical search over whole corpora.

Documents are dealt to shards.  A shard keeps, for each term of the queries, a
list of its documents with the largest share of a score first, and reads all
lists of a query front to back, never looking a document up.  What was read
gives each document's least possible score, and the next unread entries the
most it can still gain.  A query is done when every document that may still
reach the best ``k`` has its final score; the shards' best are then merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficlake.llm.runs import split_words
from trafficlake.llm.storage import materialise
from trafficlake.llm.words import slices

QUERIES_AT_ONCE = 5000
"""Queries whose terms are sent to all tasks together; more of them are
answered in several rounds."""

SHARD_POSTINGS = 8_000_000
FIRST_READ = 512

FOLDED = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
"""ASCII letters in lower case, everything in ASCII but letters and digits as a
blank, all other bytes as they are."""


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts, end to end, and where each text's terms begin."""
    texts = pa.concat_arrays([texts])  # without an offset into other texts
    _, offsets, data = texts.buffers()
    begin, end = (np.frombuffer(offsets, np.int64)[i] for i in (0, len(texts))) if len(texts) else (0, 0)
    folded = np.frombuffer(data, np.uint8).copy() if data else np.zeros(0, np.uint8)
    folded[begin:end] = FOLDED[folded[begin:end]]
    return split_words(pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(folded)))


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def shares(weight, count, length, documents: int, terms: int):
    """What a term adds to a document's score: ``count`` times in it, among
    ``length`` terms, in a corpus of ``documents`` with ``terms`` in all."""
    norm = 50 + 50 * length * documents // terms
    return weight * (1_000_000_000 * count // (1000 * count + 20 * norm))


def read_until_resolved(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (of ``size``) and final scores of all that can be among the
    best ``k``; ``lists`` hold documents and their shares, largest first."""
    least, seen = np.zeros(size, np.int64), np.zeros((len(lists), size), bool)
    begin, end = 0, FIRST_READ
    while True:
        bounds = np.zeros(len(lists), np.int64)
        for i, (documents, gains) in enumerate(lists):
            some = documents[begin:end]
            least[some] += gains[begin:end]
            seen[i, some] = True
            bounds[i] = gains[end] if end < len(gains) else 0
        needed = max(1, np.partition(least, size - k)[size - k] if size > k else 1)
        open_to = np.flatnonzero(least + bounds.sum() >= needed)
        gain = bounds @ ~seen[:, open_to]
        able = least[open_to] + gain >= needed
        if not gain[able].any():
            return open_to[able], least[open_to[able]]
        begin, end = end, 4 * end


def _postings(vocabulary: pa.Array):
    """Each document's number of terms, and its terms in ``vocabulary``."""
    def run(batches):
        for batch in batches:
            for first, texts in slices(batch[1]):
                words, bounds = split_terms(texts)
                coded = words.dictionary_encode()
                numbers = pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1).to_numpy()
                terms = numbers[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
                owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[terms >= 0]
                pairs, counts = np.unique(owner * len(vocabulary) + terms[terms >= 0], return_counts=True)
                owner, terms = np.divmod(pairs, max(1, len(vocabulary)))
                offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch[0].slice(first, len(texts)), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], ["id", "n_terms", "terms", "counts"])
    return run


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, terms: int, k: int):
    """The best documents of each shard for each query."""
    def settle(shard: pa.Table):
        shard = shard.combine_chunks()
        held, counts = (shard[name].combine_chunks() for name in ("terms", "counts"))
        owner = np.repeat(np.arange(len(shard)), pc.list_value_length(held).to_numpy())
        held, counts = held.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        gains = shares(weights[held], counts, shard["n_terms"].to_numpy()[owner], documents, terms)
        order = np.lexsort((-gains, held))
        owner, gains = owner[order], gains[order]
        begins = np.searchsorted(held[order], np.arange(len(weights) + 1))
        # Places in ascending order of id settle ties among equal scores.
        place = np.empty(len(shard), np.int64)
        place[pc.sort_indices(shard["id"]).to_numpy()] = np.arange(len(shard))
        for number, query in enumerate(queries):
            lists = [(owner[begins[t]:begins[t + 1]], gains[begins[t]:begins[t + 1]]) for t in query]
            found, scores = read_until_resolved(lists, len(shard), k)
            best = np.lexsort((place[found], -scores))[:k]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(best), pa.int32()), shard["id"].combine_chunks().take(pa.array(found[best])),
                 pa.array(scores[best])], ["query", "id", "score"])

    def run(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch["terms"].flatten())
            if size >= SHARD_POSTINGS:
                yield from settle(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if sum(map(len, waiting)):
            yield from settle(pa.Table.from_batches(waiting))
    return run


def _answer(rows: DataFrame, items: list, k: int) -> DataFrame:
    """``query`` (its place in ``items``), ``rank``, ``id`` and ``score``."""
    words, bounds = split_terms(pa.array([text or "" for _, text in items], pa.large_string()))
    coded = words.dictionary_encode()
    numbers = coded.indices.to_numpy() if len(words) else np.zeros(0, np.int64)
    queries = [np.unique(numbers[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    kind = rows.schema["id"].dataType.simpleString()
    found = materialise(rows.mapInArrow(
        _postings(coded.dictionary), f"id {kind}, n_terms long, terms array<int>, counts array<int>"), "postings")

    documents, terms = found.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # At most one row per term of the queries.
    holding = found.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(coded.dictionary), np.int64)
    for term, count in holding:
        weights[term] = term_weight(documents, count)
    best = found.where("size(terms) > 0").mapInArrow(
        _search(queries, weights, documents, terms, k), f"query int, id {kind}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """For each row of ``queries`` its ``k`` documents with the highest scores
    above 0: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Terms are runs of letters, digits and all characters beyond ASCII, with A-Z
    in lower case.  A query counts each of its terms once.  Equal scores go by
    ascending id, a null id last.  Null texts have no terms, and a query without
    terms has no rows.  Repeated rows are documents of their own.  The queries
    are collected; documents never are.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text"))
    items = [tuple(row) for row in asked.collect()]
    kind = asked.schema["query_id"].dataType.simpleString()
    answers = []
    for first in range(0, max(1, len(items)), QUERIES_AT_ONCE):
        some = items[first:first + QUERIES_AT_ONCE]
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(some)], f"query int, query_id {kind}")
        answers.append(_answer(rows, some, k).join(F.broadcast(names), "query")
                       .select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id), "score"))
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found
