"""Byte-level BPE encoding and decoding as a tree reduction.

A long text is halved until its parts are short.  Encoded neighbours are
joined by encoding a window around their seam anew.  The window grows until
both its ends are stable cuts: places where a character that is not white
space meets a blank.  No match of the split pattern crosses such a place, and
none looks back, so the tokens outside the window are those of the whole text.
"""

import base64
import hashlib
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How texts are split before merging; each match is encoded separately."""

LEAF_CHARS = 16384
WINDOW_CHARS = 64
CUT = re.compile(r"(?<=\S)[ \n]")


class ByteBpe:
    """Encoder and decoder over a file of ranked byte strings."""

    def __init__(self, path: str, leaf: int = LEAF_CHARS):
        with open(path, "rb") as file:
            pairs = [line.split() for line in file if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.plain = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.plain(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The ids of ``left + right`` from those of both parts."""
        start, end = _last_cut(left), _first_cut(right)
        tail, head = left[start:], right[:end]
        keep = len(left_ids) - len(self.plain(tail))
        return left_ids[:keep] + self.plain(tail + head) + right_ids[len(self.plain(head)):]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join([self.bytes_of[i] for i in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _last_cut(text: str) -> int:
    """The last stable cut, or the start if there is none."""
    size = WINDOW_CHARS
    while size < len(text):
        cuts = [m.start() for m in CUT.finditer(text, len(text) - size)]
        if cuts:
            return cuts[-1]
        size *= 2
    return 0


def _first_cut(text: str) -> int:
    """The first stable cut, or the end if there is none."""
    found = CUT.search(text)
    return found.start() if found else len(text)


def encode_texts(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id`` and ``ids``, the tokens of the whole text
    (none for a null or empty text)."""
    def run(batches):
        bpe = ByteBpe(path)
        for batch in batches:
            ids = pa.array([bpe.encode(t.as_py() or "") for t in batch[1]], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch[0], ids], ["id", "ids"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id)


def round_trip_digests(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every text, decodes the ids, and returns per row ``id``,
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes)."""
    def run(batches):
        bpe = ByteBpe(path)
        for batch in batches:
            ids = [row.as_py() for row in batch[1]]
            yield pa.RecordBatch.from_arrays([
                batch[0], pa.array(map(len, ids), pa.int64()),
                pa.array(hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in ids),
                pa.array(hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids),
            ], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = encode_texts(docs, path, id, text).withColumnRenamed(id, "id")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id)
