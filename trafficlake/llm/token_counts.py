"""Token counts of whole texts, huge ones chunk by chunk.

A huge text is encoded in overlapping chunks with character offsets.  Two
neighbouring chunks are spliced where both have a token boundary at the same
stable cut, a place where a character that is not white space meets a blank:
tokens before it do not depend on what follows, nor those after it on what
precedes.  If the overlap holds no such place it is widened.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.words import word_encoder

CHUNK_CHARS = 32768
OVERLAP_CHARS = 256
CUT = re.compile(r"(?<=\S)[ \n]")


class JsonCounter:
    """Counts with a ``.json`` file of the tokenizers library."""

    def __init__(self, path: str):
        self.words = word_encoder(path)

    def count(self, texts: pa.Array) -> list[int]:
        return [len(ids) for ids in self.words.encode(texts)]

    def spans(self, text: str) -> np.ndarray:
        found = self.words.tokenizer.encode(text, add_special_tokens=False).offsets
        return np.array(found, np.int64).reshape(-1, 2)


class PieceCounter:
    """Counts with a ``.model`` file of the sentencepiece library."""

    def __init__(self, path: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def count(self, texts: pa.Array) -> list[int]:
        return [len(self.model.encode(t or "")) for t in texts.to_pylist()]

    def spans(self, text: str) -> np.ndarray:
        found = self.model.encode(text, return_type="proto").pieces
        begins = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        characters = np.concatenate([[0], np.cumsum(begins)])  # before each byte
        return characters[np.array([(p.begin, p.end) for p in found], np.int64).reshape(-1, 2)]


def open_counter(path: str):
    return PieceCounter(path) if path.endswith(".model") else JsonCounter(path)


def count_chunked(counter, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The tokens of ``text``, never encoding much more than ``chunk``
    characters at once unless the text has no stable cut."""
    total, begin, size, cut = 0, 0, chunk, 0
    spans = counter.spans(text[:size])
    while begin + size < len(text):
        end, wide = begin + size, overlap
        while True:
            start = max(cut, end - wide)
            following = min(len(text), start + max(chunk, 2 * wide)) - start
            more = counter.spans(text[start:start + following]) + start
            splice = _common_cut(text, start, end, spans, more)
            if splice is not None or start == cut:
                break
            wide *= 4
        if splice is None:  # no cut up to here: encode a longer chunk from the last one
            begin, size = cut, 2 * (end - cut)
            spans = counter.spans(text[begin:begin + size]) + begin
            continue
        total += int(((spans[:, 0] >= cut) & (spans[:, 0] < splice)).sum())
        begin, size, cut, spans = start, following, splice, more
    return total + int((spans[:, 0] >= cut).sum())


def _common_cut(text: str, start: int, end: int, left: np.ndarray, right: np.ndarray) -> int | None:
    """A stable cut inside both chunks that no token of either crosses."""
    for match in CUT.finditer(text, start + 1, end):
        at = match.start()
        if not any(((s[:, 0] < at) & (s[:, 1] > at)).any() for s in (left, right)):
            return at
    return None


def count_tokens(docs: DataFrame, path: str, limit: int = 2048, id: str = "doc_id",
                 text: str = "text", chunk: int = CHUNK_CHARS) -> DataFrame:
    """One row per input row: ``id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    Tokens are those of the library that ``path`` belongs to, without added
    special tokens, truncation or padding; a null text has none.
    """
    def run(batches):
        counter = open_counter(path)
        for batch in batches:
            texts = pc.fill_null(batch[1], "")
            huge = pc.greater(pc.utf8_length(texts), chunk).to_numpy(zero_copy_only=False)
            counts = np.zeros(len(texts), np.int64)
            counts[~huge] = counter.count(texts.filter(pa.array(~huge)))
            for at in np.flatnonzero(huge):
                counts[at] = count_chunked(counter, texts[int(at)].as_py(), chunk)
            yield pa.RecordBatch.from_arrays([
                batch[0], pc.cast(pc.binary_length(texts), pa.int64()), pa.array(counts),
                pa.array(counts > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id)
