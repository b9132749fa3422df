import random

import pytest

from tests.llm.texts import no_documents, odd_documents, words
from trafficlake.llm.quality import fit_quality, keep_good, score_quality


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up prose and junk of three kinds."""
    rng = random.Random(0)
    rows = []
    for i in range(400):
        text = words(rng.randint(20, 200), i)
        good = i % 4 != 0
        if not good:
            text = {0: text.upper().replace(" ", "!! "), 1: " ".join(w for w in text.split() for _ in range(8)),
                    2: text.replace(" ", " | ")}[i // 12 % 3]
        rows.append((i, text, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)


def test_held_out_accuracy(spark, docs):
    model = fit_quality(docs, docs.where("doc_id % 3 != 1").drop("text"))
    found = score_quality(docs, model).join(docs, "doc_id").where("doc_id % 3 = 1").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.97 * len(found)
    kept = keep_good(docs, model)
    assert kept.schema == docs.schema
    assert kept.where("quality = 0").count() <= 5 and kept.where("quality = 1").count() >= 295


def test_odd_rows_get_scores(spark, docs):
    labels = docs.drop("text").unionByName(spark.createDataFrame([(1, None), (None, 1), (9999, 0)], "doc_id long, quality int"))
    model = fit_quality(docs, labels, most=50)
    assert len(model.labels) <= 50
    odd = odd_documents(spark)
    rows = score_quality(odd, model).collect()
    assert len(rows) == odd.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert score_quality(no_documents(spark), model).count() == 0


def test_without_labels(spark, docs):
    model = fit_quality(no_documents(spark), docs.drop("text"))
    assert {r.score for r in score_quality(docs, model).collect()} == {0.5}
