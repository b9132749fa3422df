"""Encoding operators against the tokenizer libraries on whole texts."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import no_documents, odd_documents, odd_texts, words
from trafficlake.llm import byte_bpe, packing, token_counts, token_files
from trafficlake.llm.words import WordEncoder, default_tokenizer, load_tokenizer

WORD = default_tokenizer("word_bpe_49k.json")
RANKS = default_tokenizer("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    tokenizer = load_tokenizer(WORD)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_encoder_equals_library(library):
    texts = odd_texts() + [words(500, seed) for seed in range(20)]
    encoder = WordEncoder(WORD, max_words=400)  # so small that words are forgotten
    assert encoder.by_word
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [library(t) for t in texts]


def test_other_tokenizers_are_not_cut_at_words():
    path = default_tokenizer("byte_bpe_50k.json")
    encoder, tokenizer = WordEncoder(path), load_tokenizer(path)
    assert not encoder.by_word
    texts = odd_texts()
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == want


@pytest.mark.parametrize("leaf", [7, 50, 1000])
def test_tree_encoding_equals_whole_encoding(leaf):
    bpe = byte_bpe.ByteBpe(RANKS, leaf)
    for text in odd_texts() + [words(300, seed) for seed in range(5)]:
        text = (text or "")[:6000]
        ids = bpe.encode(text)
        assert ids == bpe.plain(text)
        assert bpe.decode(ids) == text.encode()


def test_round_trip_digests(spark):
    rows = byte_bpe.round_trip_digests(odd_documents(spark), RANKS).collect()
    texts = dict(enumerate(odd_texts())) | {None: "one two"}
    assert Counter(r.doc_id for r in rows) == Counter([*texts, 8])
    plain = byte_bpe.ByteBpe(RANKS).plain
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = plain(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_bpe.round_trip_digests(no_documents(spark), RANKS).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_chunked_counts_equal_whole_counts(name):
    counter = token_counts.open_counter(default_tokenizer(name))
    texts = [t or "" for t in odd_texts()] + [words(2000, 5).replace(" ", "   "), "ab" * 300 + " " + words(300, 6)]
    for text in texts:
        text = text[:20000]
        want = counter.count(pa.array([text]))[0]
        for chunk, overlap in ((60, 4), (500, 30), (5000, 256)):
            assert token_counts.count_chunked(counter, text, chunk, overlap) == want


def test_counts_of_a_table(spark, library):
    rows = token_counts.count_tokens(odd_documents(spark), WORD, limit=100, chunk=2000).collect()
    texts = dict(enumerate(odd_texts())) | {None: "one two"}
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        count = len(library(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 100)
    assert token_counts.count_tokens(no_documents(spark), WORD).count() == 0


def test_numbers_round_trip():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32)
    for count in range(len(numbers) + 1):
        control, data = token_files.encode_numbers(numbers[:count])
        assert len(control) == -(-count // 4)
        assert token_files.decode_numbers(control, data, count).tolist() == numbers[:count].tolist()


def test_token_files_hold_every_text_in_order(spark, library):
    rows = token_files.token_file_digest(odd_documents(spark), WORD).orderBy("start").collect()
    texts = dict(enumerate(odd_texts())) | {None: "one two"}
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(texts) - 1), 8])]
    start = 0
    for row in rows:
        ids = np.array(library(texts[row.doc_id]) + [1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_files.token_file_digest(no_documents(spark), WORD).count() == 0


def test_packs_hold_each_length_once():
    histogram = {10: 3, 7: 5, 3: 11, 1: 40, 4: 1}
    packs = packing.pack_lengths(histogram, 10)
    held = Counter()
    for number, lengths in packs:
        assert sum(lengths) <= 10
        for length in lengths:
            held[length] += number
    assert held == histogram
    tokens = sum(length * number for length, number in histogram.items())
    assert sum(number for number, _ in packs) == -(-tokens // 10)


def test_pieces_cover_documents_and_fill_sequences(spark, library):
    size = 64
    rows = packing.pack_documents(odd_documents(spark), WORD, end_id=2, size=size).collect()
    texts = dict(enumerate(odd_texts())) | {None: "one two"}
    found, sequences = {}, {}
    for row in rows:
        found.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for key, text in texts.items():
        ids = np.array(library(text) + [2], "<u4")
        pieces = sorted(found[key], key=lambda r: r.start)
        copies = 2 if key == 8 else 1
        assert sum(r.length for r in pieces) == copies * len(ids)
        for row in pieces:
            assert row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length])
    for pieces in sequences.values():
        end = 0
        for row in sorted(pieces, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= size
    assert sorted(sequences) == list(range(len(sequences)))
    assert packing.pack_documents(no_documents(spark), WORD).count() == 0


def test_tokenizer_folder_comes_from_the_environment():
    assert os.path.dirname(WORD) == os.environ["TOKENIZER_DIR"].rstrip("/")
