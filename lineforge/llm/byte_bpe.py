"""Encoding and decoding text with byte-level BPE vocabularies given as rank files."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lineforge.llm.batches import portions_of_size

# Cuts a text into words, each of which is encoded on its own.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Words whose ids a task remembers at most, and the longest word that it remembers.
REMEMBERED_WORDS = 800_000
REMEMBERED_LENGTH = 100
# Bytes of text encoded at a time; their words are held in memory together.
SIZE = 1 << 19
_NONE = 1 << 62


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of the tokens of a word: adjacent tokens are joined, lowest rank first.

    The leaves of a segment tree are the bytes of the word. The leaf where a token starts holds
    ``rank << 32 | position`` of the token joined to the next one, or nothing if that is no token;
    each node holds the least value below it, so the root is the leftmost pair of the lowest
    rank. A merge changes three leaves and the nodes above them.
    """
    last = len(word)
    rank_of = ranks.get
    size = 1 << (last - 1).bit_length()
    tree = [_NONE] * (2 * size)
    for i in range(last - 1):
        if (rank := rank_of(word[i : i + 2])) is not None:
            tree[size + i] = rank << 32 | i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(position: int, value: int) -> None:
        node = size + position
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                break
            tree[node] = value

    after = list(range(1, last + 2))  # where the token that starts here ends
    before = list(range(-1, last))  # where the token in front of this one starts
    while tree[1] < _NONE:
        start = tree[1] & 0xFFFFFFFF
        joined = after[start]
        after[start] = end = after[joined]
        before[end] = start
        put(joined, _NONE)
        rank = rank_of(word[start : after[end]]) if end < last else None
        put(start, _NONE if rank is None else rank << 32 | start)
        if (left := before[start]) >= 0:
            rank = rank_of(word[left:end])
            put(left, _NONE if rank is None else rank << 32 | left)
    ids, start = [], 0
    while start < last:
        ids.append(ranks[word[start : after[start]]])
        start = after[start]
    return ids


class ByteCodec:
    """Token ids of a text, and the bytes of token ids, for one rank file."""

    def __init__(self, path: str, pattern: str = WORD_PATTERN) -> None:
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.words = regex.compile(pattern).findall
        # Ids of words met lately, and of those met before; the older half is forgotten first.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode_word(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            plain = word.encode()
            whole = self.ranks.get(plain)
            ids = array("i", merge(plain, self.ranks) if whole is None else [whole]).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers in the machine's byte order."""
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.known, self.older = {}, self.known
        known, encode = self.known.get, self._encode_word
        return b"".join([known(w) or encode(w) for w in self.words(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for; they need not be whole characters."""
        return b"".join(map(self.tokens.__getitem__, array("i", ids)))


@lru_cache(maxsize=1)
def _codec(path: str, pattern: str) -> ByteCodec:
    return ByteCodec(path, pattern)


def _round_trip(path: str, pattern: str):
    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path, pattern)
        for batch in portions_of_size(batches, SIZE):
            ids = [codec.encode(t or "") for t in batch["text"].to_pylist()]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes),
                    pa.ListArray.from_arrays(offsets, flat),
                    pa.array(map(codec.decode, ids), pa.binary()),
                ],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    return round_trip


def encode_bytes(docs: DataFrame, ranks_path: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """Token ids of every document and the bytes they decode to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. The rank file (a token in
    base64 and its rank on each line) must lie at ``ranks_path`` on every machine. ``pattern``
    must match every character. Special tokens are not recognised; their names are plain text.

    Returns one row per row: ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` (binary). Null and
    empty texts have no ids.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _round_trip(ranks_path, pattern),
        f"doc_id {kind}, n_tokens bigint, ids array<int>, decoded binary",
    )
