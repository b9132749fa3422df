"""Fast exact encoding with tokenizers that drop white space.

Such a tokenizer never lets a token span white space, so the ids of a text
are the ids of its blank-separated words, one after the other.  Most words
recur, so each is encoded by the tokenizers library once and then looked up.
"""

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

MARKS = ".,!?;:*$%&#|"
"""Punctuation that such tokenizers cut off the end of a word."""

PLAIN = re.compile("[a-zß-öø-ÿ]+")
"""Lower-case words that need no Unicode normalisation."""

MARKED = rf"^(?P<core>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[{MARKS}]*)$"
"""The same words in any case, with marks behind them."""

LONGEST_KEPT = 48
"""Words beyond this length (encoded data, text without blanks) seldom recur."""


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that encodes whole texts, on the calling thread only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer cuts texts at blanks, lower-cases them, leaves
    the blanks out, cuts ``MARKS`` off the ends of words and has tokens of their
    own for the ends of words."""
    if tokenizer.pre_tokenizer is None or tokenizer.normalizer is None:
        return False
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return False
    text = tokenizer.normalizer.normalize_str(f"One two  .. 3 \n four{MARKS}")
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(text)
    return [p for p, _ in pieces] == ["one", "two", "..", "3", "four", MARKS]


def slices(texts: pa.Array, most_bytes: int = 2 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``texts`` with their first row, each of at most
    ``most_bytes`` or of a single text; nulls become empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


class WordEncoder:
    """Ids of whole texts as the tokenizers library gives them, without added
    special tokens, truncation or padding.

    ``max_words`` bounds the words held in memory: at half of it, words not
    met since the last such moment are forgotten.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        self.tokenizer = load_tokenizer(path)
        self.by_word = drops_white_space(self.tokenizer)
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        if self.by_word:
            # Plain words pass normalisation unchanged, so the merges alone
            # encode them once their letters are written as the model has them.
            self.merges = Tokenizer(self.tokenizer.model)
            self.merges.pre_tokenizer = WhitespaceSplit()
            vocabulary = self.merges.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            suffix = self.merges.model.end_of_word_suffix
            self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
            letters = [chr(c) for c in range(0x61, 0x100) if PLAIN.fullmatch(chr(c))]
            pieces = ((c, self.tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in letters)
            self.letters = str.maketrans({c: p[0][0] for c, p in pieces})

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text its ids as unsigned 32-bit integers."""
        for _, some in slices(texts):
            if self.by_word:
                ids, ends = self._by_word(some)
            else:
                found = token_ids(self.tokenizer, some.to_pylist())
                ids = np.frombuffer(b"".join(found), "<u4")
                ends = np.cumsum([0] + [len(x) // 4 for x in found])
            for start, end in zip(ends[:-1], ends[1:]):
                yield ids[start:end]

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        ids, ends = joined(*self._words(coded.dictionary), coded.indices.to_numpy())
        bounds = split.offsets.to_numpy()
        return ids, ends[bounds - bounds[0]]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each has."""
        parts = pc.extract_regex(words, MARKED)
        cores = pc.coalesce(pc.utf8_lower(pc.struct_field(parts, "core")), words).dictionary_encode()
        marks = pc.fill_null(pc.struct_field(parts, "marks"), "").dictionary_encode()
        found = self._cores(strings(cores.dictionary))
        pairs = np.empty(2 * len(words), np.int64)
        pairs[::2] = cores.indices.to_numpy()
        pairs[1::2] = marks.indices.to_numpy()
        pairs[1::2] += len(found)
        found += token_ids(self.tokenizer, strings(marks.dictionary))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, ends = joined(np.frombuffer(b"".join(found), "<u4"), sizes, pairs)
        return ids, np.diff(ends[::2])

    def _cores(self, cores: list[str]) -> list[bytes]:
        """The ids of plain words in lower case and of all other words."""
        known, older = self.known, self.older
        found = list(map(known.get, cores))
        new = [core for core, ids in zip(cores, found) if ids is None]
        if new:
            fresh = {core: older[core] for core in new if core in older}
            new = [core for core in new if core not in fresh]
            plain = list(filter(PLAIN.fullmatch, new))
            fresh.update(zip(plain, self._merged(plain)))
            others = [core for core in new if core not in fresh]
            fresh.update(zip(others, token_ids(self.tokenizer, others)))
            known.update((core, ids) for core, ids in fresh.items() if len(core) <= LONGEST_KEPT)
            found = [fresh[core] if ids is None else ids for core, ids in zip(cores, found)]
        if len(known) > self.max_words // 2:
            self.older, self.known = known, {}
        return found

    def _merged(self, words: list[str]) -> list[bytes]:
        """The ids of plain words, many encoded as one text."""
        found = []
        for start in range(0, len(words), 4096):
            some = words[start:start + 4096]
            encoding, = self.merges.encode_batch_fast([" ".join(some).translate(self.letters)], add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            ids = ids.tobytes()
            found += [ids[a:b] for a, b in zip([0, *ends], ends)]
        return found


def strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def joined(ids: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` (of these ``sizes``) in the given order, and where
    each begins, the end included."""
    starts, counts = np.cumsum(sizes) - sizes, sizes[order]
    ends = np.concatenate([[0], np.cumsum(counts)])
    return ids[np.repeat(starts[order] - ends[:-1], counts) + np.arange(ends[-1])], ends


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so each learns once."""
    return WordEncoder(path)


def token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
    ends = np.cumsum([0] + [4 * len(x) for x in ids]).tolist()
    return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]
