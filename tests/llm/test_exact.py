from collections import defaultdict

from tests.llm.texts import no_documents, odd_documents, odd_texts
from trafficlake.llm.exact import LOWER, UPPER, drop_exact_copies, exact_groups

FOLD = str.maketrans(UPPER, LOWER)


def groups_of(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(FOLD)].append(doc_id)
    return groups


def test_groups_equal_brute_force(spark):
    docs = odd_documents(spark)
    groups = groups_of((r.doc_id, r.text) for r in docs.collect())
    texts = dict(enumerate(odd_texts())) | {None: "one two"}
    for bits in (1 << 27, 1 << 16, 64):  # the smallest filter is full: all rows are shuffled
        rows = exact_groups(docs, bits=bits).collect()
        assert len(rows) == docs.count()
        for row in rows:
            group = groups[(texts[row.doc_id] or "").translate(FOLD)]
            assert row.keep_id == max((i for i in group if i is not None), default=None)
            assert row.group_size == len(group)
        assert sum(r.kept for r in rows) == len(groups)
        assert all(r.doc_id == r.keep_id for r in rows if r.kept)
    assert exact_groups(no_documents(spark)).count() == 0


def test_dropping_keeps_one_whole_row_of_each_group(spark):
    docs = odd_documents(spark)
    kept = drop_exact_copies(docs)
    assert kept.schema == docs.schema
    rows = kept.collect()
    groups = groups_of((r.doc_id, r.text) for r in docs.collect())
    assert sorted(r.doc_id for r in rows) == sorted(max(i for i in g if i is not None) for g in groups.values())
    assert {tuple(r) for r in rows} <= {tuple(r) for r in docs.collect()}
    assert drop_exact_copies(no_documents(spark)).count() == 0
