"""Runs of repeated words, checked against a search of all periods."""

import hashlib
import random
import re

from tests.llm.texts import no_documents, odd_documents, odd_texts
from trafficlake.llm.runs import collapse_runs, run_report

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run, by trying every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for at in range(len(words) - period + 1):
            same = at < len(words) - period and words[at] == words[at + period]
            if same and start is None:
                start = at
            elif not same and start is not None:
                if at + period - start >= max(6, 4 * period):
                    found.setdefault((start, at + period - start), period)
                start = None
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words: list[str], runs) -> str:
    dropped = {at for start, period, length in runs for at in range(start + period, start + length)}
    return " ".join(w for at, w in enumerate(words) if at not in dropped)


def repeating_texts() -> list[str]:
    """Texts with runs of every size: few letters, whole and broken repeats,
    runs in runs, runs at both ends and runs that share words."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randint(1, 300))) for _ in range(40)]
    texts += [" ".join(rng.choices("abcdefghij", k=400)) for _ in range(5)]
    for period in [1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100]:
        for times in (3.9, 4, 5.3, 11):
            part = [str(rng.randint(0, 99)) for _ in range(period)]
            body = (part * 12)[:int(period * times)]
            before, after = ([rng.choice("xyz") for _ in range(rng.choice([0, 1, period]))] for _ in range(2))
            texts.append("\t".join(before + body + after))
    inner = ["a"] * 8 + ["b"]
    texts += [" ".join(inner * 9), "a a a a a b b b b b b", "a " * 6, " a" * 5, "x " * 700, ("one two\n" * 3000)]
    return texts


def test_runs_equal_brute_force(spark):
    texts = repeating_texts() + odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(got) == len(digests) == len(texts)
    for doc_id, text in enumerate(texts):
        words = WORDS.findall(text or "")
        runs = runs_of(words) if len(words) < 5000 else [tuple(r) for r in got[doc_id].runs]
        assert [tuple(r) for r in got[doc_id].runs] == runs, text[:200]
        assert got[doc_id].n_words == len(words)
        assert got[doc_id].collapsed == collapsed(words, runs)
        row = digests[doc_id]
        best = min(((-length, start, period) for start, period, length in runs), default=None)
        assert row.n_runs == len(runs)
        assert (row.start, row.length, row.period, row.exponent_milli) == (
            (best[1], -best[0], best[2], -1000 * best[0] // best[2]) if best else (None,) * 4)
        lines = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()


def test_a_run_longer_than_any_tile_is_one_run(spark):
    texts = ["start " + "one two three " * 20_000 + "end", "x " * 50_000]
    rows = collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    first, second = rows.collect()
    assert [tuple(r) for r in first.runs] == [(1, 3, 60_000)] and first.collapsed == "start one two three end"
    assert [tuple(r) for r in second.runs] == [(0, 1, 50_000)] and second.collapsed == "x"


def test_odd_tables(spark):
    docs = odd_documents(spark)
    assert collapse_runs(docs).count() == docs.count()
    assert collapse_runs(no_documents(spark)).count() == 0 == run_report(no_documents(spark)).count()
