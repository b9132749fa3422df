"""Fast exact encoding with byte-level tokenizers.

Such a tokenizer keeps white space: a blank belongs to the word behind it.  A
text may be cut before any blank that follows a character other than white
space, and no token then crosses the cut.  Most of these parts recur, so each is
encoded by the tokenizers library once and then looked up.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trafficlake.llm.words import LONGEST_KEPT, load_tokenizer, slices, token_ids

CUTS = re.compile(r"(?<=\S)(?= )")
MARKED = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:]+)")
"""A word and marks, which are never in one token."""


class ByteEncoder:
    """Ids of whole texts as the tokenizers library gives them, without added
    special tokens, truncation or padding.

    ``max_parts`` bounds the parts held in memory: at half of it, parts not met
    since the last such moment are forgotten.
    """

    def __init__(self, path: str, max_parts: int = 1_500_000):
        self.tokenizer = load_tokenizer(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_parts = max_parts
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text its ids as unsigned 32-bit integers."""
        for _, some in slices(texts):
            yield from self._encode(some)

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        pieces, numbers = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        # The first piece of a text has no blank before it.
        firsts = coded.dictionary.take(pa.array(numbers[bounds[:-1]])).to_pylist()
        found = self._parts([" " + piece for piece in pieces] + firsts)
        numbers = numbers.copy()
        # Where white space may stand on both sides of a blank, it is no cut.
        loose = np.fromiter((not piece or piece.strip() != piece for piece in pieces), bool, len(pieces))[numbers]
        unclear = np.zeros(len(numbers), bool)
        unclear[1:] = loose[:-1] & loose[1:]
        unclear[bounds[:-1]] = False
        numbers[bounds[:-1]] = len(pieces) + np.arange(len(texts))

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        counts = sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(counts)])
        table = np.frombuffer(b"".join(found), "<u4")
        ids = table[np.repeat(starts[numbers] - ends[:-1], counts) + np.arange(ends[-1])]
        alone = np.add.reduceat(unclear, bounds[:-1]) > 0
        for token in self.special:
            alone |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        for text, (begin, end) in enumerate(zip(ends[bounds[:-1]], ends[bounds[1:]])):
            yield self._alone(texts[text].as_py()) if alone[text] else ids[begin:end]

    def _alone(self, text: str) -> np.ndarray:
        """A text with white space in a row or with special tokens."""
        special = any(token in text for token in self.special)
        found = token_ids(self.tokenizer, [text]) if special else self._parts(CUTS.split(text))
        return np.frombuffer(b"".join(found), "<u4")

    def _parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each part."""
        known = self.known
        new = {part for part in parts if part not in known}
        rare = {part for part in new if len(part) > LONGEST_KEPT}
        encoded = dict(zip(rare, token_ids(self.tokenizer, list(rare))))
        self._learn(new - rare)
        found = [known[part] if part in known else encoded[part] for part in parts]
        if len(known) > self.max_parts // 2:
            self.older, self.known = known, {}
        return found

    def _learn(self, parts: set[str]) -> None:
        known, older = self.known, self.older
        known.update((part, older[part]) for part in parts if part in older)
        marked = {part: match.groups() for part in parts if part not in known and (match := MARKED.fullmatch(part))}
        fresh = {part for part in parts if part not in known and part not in marked}
        fresh |= {piece for pair in marked.values() for piece in pair if piece not in known}
        fresh = list(fresh)
        known.update(zip(fresh, token_ids(self.tokenizer, fresh)))
        known.update((part, known[word] + known[marks]) for part, (word, marks) in marked.items())


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder for all tasks of a worker process, so each learns once."""
    return ByteEncoder(path)
