"""Packing by configurations: every token in one place, few sequences."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.llm.texts import no_documents, odd_documents, odd_texts
from trafficlake.llm.best_fit import best_configuration, configure, fullest, pack_best
from trafficlake.llm.byte_words import ByteEncoder
from trafficlake.llm.words import default_tokenizer

PATH = default_tokenizer("byte_bpe_50k.json") if "TOKENIZER_DIR" in os.environ else ""


def library_ids(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_the_library():
    """Made-up texts of blanks, marks and special tokens in every order."""
    rng = random.Random(1)
    parts = [" ", " ", "  ", "\n", "\t", "\x85", "\x1c", "a", "B", "é", "12", ".", ",", "'s", "'", "本", "　", "|"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    texts += ["".join(rng.choices([*parts, "<|endoftext|>"], k=rng.randint(0, 8))) for _ in range(2000)]
    texts += [text or "" for text in odd_texts()]
    for most in (1_000_000, 100):
        encoder = ByteEncoder(PATH, most)
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == library_ids(texts)


def best_worth(prices):
    worth = [0.0]
    for used in range(1, len(prices)):
        worth.append(max([-math.inf, *(worth[used - n] + prices[n] for n in range(1, used + 1))]))
    return max(worth)


def test_configurations_are_worth_most():
    rng = np.random.default_rng(2)
    for _ in range(50):
        prices = np.where(rng.random(31) < 0.4, rng.random(31), -np.inf)
        prices[0], prices[rng.integers(1, 31)] = -np.inf, 1
        chosen = best_configuration(prices)
        assert sum(chosen) <= 30 and math.isclose(sum(prices[n] for n in chosen), best_worth(prices))


def test_fullest_fills_best():
    rng = random.Random(4)
    for _ in range(200):
        histogram = Counter(rng.choices(range(1, 40), k=rng.randint(1, 9)))
        chosen, longest = fullest(histogram, 40), max(histogram)
        sums = {longest}
        for n in (histogram - Counter([longest])).elements():
            sums |= {s + n for s in sums if s + n <= 40}
        assert not Counter(chosen) - histogram and longest in chosen and sum(chosen) == max(sums)


def best_fit_decreasing(lengths, size):
    rooms = []
    for length in sorted(lengths, reverse=True):
        best = min((room for room in rooms if room >= length), default=None)
        if best is not None:
            rooms.remove(best)
        rooms.append((size if best is None else best) - length)
    return len(rooms)


def test_few_sequences_hold_all_pieces():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 256, 9000), rng.integers(100, 256, 500), rng.integers(1, 30, 7), np.array([], int),
                    rng.choice([85, 86, 128, 129, 20], 4000), np.full(1000, 127)):
        histogram = Counter(lengths.tolist())
        packs, held = configure(histogram, 256), Counter()
        for number, kind in packs:
            assert sum(kind) <= 256
            for n in kind:
                held[n] += number
        assert held == histogram
        count = sum(number for number, _ in packs)
        assert math.ceil(lengths.sum() / 256) <= count <= best_fit_decreasing(lengths, 256) * 1.002 + 1


def test_every_token_has_one_place(spark):
    docs = odd_documents(spark)
    rows = pack_best(docs, PATH, size=256).collect()
    sequences, found = defaultdict(list), Counter()
    texts = dict(enumerate(odd_texts())) | {None: "one two"}
    ids = {doc: np.array(i + [2], "<u4") for doc, i in zip(texts, library_ids([t or "" for t in texts.values()]))}
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        part = ids[row.doc_id][row.start:row.start + row.length]
        assert len(part) == row.length and zlib.crc32(part) == row.ids_crc32
        assert row.length == 256 or row.piece == 0
        found[row.doc_id, row.piece, row.start] += 1
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        assert sum(n for _, n in parts) <= 256
    copies = Counter(r.doc_id for r in docs.collect())
    want = {(doc, piece, max(0, len(i) - 256 * (-(-len(i) // 256) - piece))): copies[doc]
            for doc, i in ids.items() for piece in range(-(-len(i) // 256))}
    assert found == want
    assert pack_best(no_documents(spark), PATH).count() == 0
