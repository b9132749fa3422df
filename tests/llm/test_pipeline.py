import random

from corpus_pipeline import STAGES, run
from tests.llm.texts import words
from trafficlake.llm import jobs
from trafficlake.llm.storage import materialise


def tables(spark, folder):
    """Made-up documents: prose, shouted junk, copies, near copies, a passage
    in several documents, empty and null texts."""
    rng = random.Random(4)
    prose = [words(rng.randint(150, 400), i) for i in range(120)]
    junk = [words(100, 500 + i).upper().replace(" ", "!! ") for i in range(60)]
    passage = words(120, 999)
    shared = [f"{words(150, 700 + i)} {passage} {words(150, 800 + i)}" for i in range(6)]
    near = [words(2000, 900), words(2000, 900) + " end"]
    texts = prose + junk + prose[:5] + [prose[6].lower()] + shared + near + [None, ""]
    labels = [(i, int(i < 120), 0) for i in range(180)]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    (spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{folder}/documents.parquet"))
    (spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet"))
    return passage


def test_each_stage_takes_effect(spark, scratch):
    passage = tables(spark, scratch)
    docs = jobs.table(spark, scratch, "documents")
    columns, kept = docs.columns, []
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, scratch), "stage")
        assert docs.columns == columns, name
        kept.append({r.doc_id: r for r in docs.collect()})
    good, distinct, apart, cleaned = kept
    assert not any(120 <= i < 180 for i in good) and len(good) >= 130
    assert not {0, 1, 2, 3, 4} & set(distinct) and 180 in distinct
    assert (192 in apart) and (193 not in apart)
    assert set(cleaned) == set(apart)
    for i in range(186, 192):
        assert passage[100:-100] in apart[i].text and passage[100:-100] not in cleaned[i].text
        assert cleaned[i].n_chars == len(cleaned[i].text)


def test_the_whole_run_packs_what_is_left(spark, scratch):
    tables(spark, scratch)
    pieces = run(spark, scratch).collect()
    assert 100 < len({p.doc_id for p in pieces}) < 150
    assert all(p.offset + p.length <= 4096 for p in pieces)
