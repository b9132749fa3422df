"""Quality scores by the votes of labelled neighbours in a latent space.

Texts are described by hashed byte trigrams and by how often a word repeats
the one before it, weighted by how rare each feature is among all documents.
The leading singular vectors of labelled documents span the latent space.
Every document is compared with all labelled ones by cosine, in blocks, and
the nearest vote with their similarity as weight.
"""

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIGRAMS = 4096
FEATURES = TRIGRAMS + 1
DIMENSIONS = 64
NEIGHBOURS = 15
SHARPNESS = 8
"""Power of the similarity that weights a vote."""

MOST_LABELLED = 4000
"""Labelled documents that the model keeps, chosen by a hash of their id.
Bounds the model that every executor holds; all documents are scored."""

BLOCK = 256


def features(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams, then of words equal to the one before."""
    found = np.zeros(FEATURES, np.float32)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.int64)
    for start in range(0, max(len(data) - 2, 0), 1 << 20):
        part = data[start:start + (1 << 20) + 2]
        mixed = part[:-2] + (part[1:-1] << 8) + (part[2:] << 16)
        found[:TRIGRAMS] += np.bincount((mixed * 2654435761 >> 20) % TRIGRAMS, minlength=TRIGRAMS)
    words = text.split()
    found[TRIGRAMS] = sum(map(eq, words, words[1:]))
    return found


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    rarity: np.ndarray
    basis: np.ndarray
    labelled: np.ndarray
    labels: np.ndarray

    def score(self, counts: np.ndarray) -> np.ndarray:
        """From 0 to 1; a document like no labelled one gets their mean label."""
        mean = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), mean)
        cosine = unit(unit(counts * self.rarity) @ self.basis) @ self.labelled.T
        most = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
        weight = np.clip(np.take_along_axis(cosine, nearest, axis=1), 0, 1).astype(float) ** SHARPNESS
        total = weight.sum(axis=1)
        votes = (weight * self.labels[nearest]).sum(axis=1)
        return np.where(total > 1e-12, np.clip(votes / np.maximum(total, 1e-12), 0, 1), mean)


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many documents each feature occurs, and how many there are."""
    def run(batches):
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for value in batch[0]:
                seen[:FEATURES] += features(value.as_py() or "") > 0
            seen[FEATURES] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(seen)], ["feature", "count"])

    counts = np.zeros(FEATURES + 1, np.int64)
    found = docs.select(text).mapInArrow(run, "feature long, count long")
    for row in found.groupBy("feature").agg(F.sum("count").alias("count")).collect():
        counts[row["feature"]] = row["count"]
    return counts[:FEATURES], int(counts[FEATURES])


def fit_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                label: str = "quality", most: int = MOST_LABELLED) -> QualityModel:
    """Learns from at most ``most`` rows of ``labels`` (``id`` and a ``label``
    of 0 or 1; null labels are left out).  Feature weights come from all of
    ``docs``."""
    counts, documents = document_frequencies(docs, text)
    rarity = (np.log((1 + documents) / (1 + counts)) + 1).astype(np.float32)
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id).isNotNull())
              .select(F.col(id).alias("id"), F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))

    def run(batches):
        for batch in batches:
            found = [features(value.as_py() or "").tobytes() for value in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, pa.binary())], ["label", "counts"])

    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = (texts.join(F.broadcast(chosen), "id").select("label", "text")
            .mapInArrow(run, "label double, counts binary").toArrow())
    votes = rows["label"].to_numpy()
    found = np.frombuffer(b"".join(c.as_py() for c in rows["counts"]), np.float32).reshape(-1, FEATURES)
    weighted = unit(found * rarity)
    basis = leading_directions(weighted)
    return QualityModel(rarity, basis, unit(weighted @ basis), votes)


def leading_directions(rows: np.ndarray, count: int = DIMENSIONS) -> np.ndarray:
    """About the first ``count`` right singular vectors of ``rows``, found by
    subspace iteration from a fixed start."""
    start = np.random.default_rng(0).normal(size=(rows.shape[1], count + 16)).astype(np.float32)
    for _ in range(3):
        start = np.linalg.qr(rows.T @ (rows @ start))[0]
    _, _, turned = np.linalg.svd(rows @ start, full_matrices=False)
    return np.ascontiguousarray((start @ turned.T)[:, :count])


def score_quality(docs: DataFrame, model: QualityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``score`` (0 to 1, higher is better) and
    ``predicted`` (1 from 0.5 on).  A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(_scored(shared, "text"), f"id {rows.schema['id'].dataType.simpleString()}, "
                           "score double, predicted int").withColumnRenamed("id", id)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is predicted to be good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch[text]) >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def _scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    scores = np.zeros(len(texts))
    for start in range(0, len(texts), BLOCK):
        counts = np.stack([features(t.as_py() or "") for t in texts[start:start + BLOCK]])
        scores[start:start + BLOCK] = model.score(counts)
    return scores


def _scored(shared, text: str):
    def run(batches):
        for batch in batches:
            scores = _scores(shared.value, batch[text])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["id", "score", "predicted"])
    return run
