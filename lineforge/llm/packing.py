"""Packing tokenized documents into training sequences of one length."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lineforge.llm.batches import ROWS, portions

# Ends of documents that a task places at a time; bounds its memory.
PLACED_TOGETHER = 16_384
# Words, and parts of words, whose ids a task remembers at most.
REMEMBERED_WORDS = 1_000_000

_WORDS = re.compile(r" (?=\S)")
# How byte-level vocabularies of this family part a text before they merge bytes.
_PARTS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class OpenWindows:
    """Windows with room left: a segment tree over the remaining capacities.

    Leaf ``c`` holds the windows with room for exactly ``c`` more tokens; an inner node tells
    whether any leaf below it holds one.
    """

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.windows: list[list] = [[] for _ in range(length + 1)]

    def add(self, room: int, window: object) -> None:
        self.windows[room].append(window)
        node = self.leaves + room
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take_tightest(self, needed: int) -> tuple[int, object] | None:
        """Remove and return the window with the least room for ``needed`` tokens."""
        node = self.leaves + needed
        if not self.filled[node]:
            while node > 1 and (node % 2 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node //= 2
                self.filled[node] = 0
        return room, window


def place(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """Best-fit decreasing: ``(window number, offset)`` for pieces of at most ``window`` tokens."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    opened, count = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = opened.take_tightest(lengths[i])
        room, number = found or (window, count)
        count += found is None
        places[i] = (number, window - room)
        if room > lengths[i]:
            opened.add(room - lengths[i], number)
    return places


@lru_cache(maxsize=1)
def _token_ids(path: str, remembered: int):
    """A function from a text to its token ids, as little-endian unsigned 32-bit integers.

    The tokenizer never merges across the start of a word, so texts are cut in front of
    spaces that precede other characters, and the ids of each distinct word are found once.
    """
    tokenizer = Tokenizer.from_file(path)
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    tokenize = tokenizer.model.tokenize
    # Byte-level vocabularies write bytes as characters: visible Latin-1 ones as themselves,
    # the others from U+0100 on.
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}
    space = chr(letters[ord(" ")])

    class Parts(dict):
        def __missing__(self, part: str) -> bytes:
            if part[:1] == " " and part.isascii() and part[1:].isalpha():
                written = space + part[1:]
            else:
                written = part.encode().decode("latin-1").translate(letters)
            tokens = tokenize(written)
            ids = self[part] = array("I", [t.id for t in tokens]).tobytes()
            return ids

    parts = Parts()

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            ids = self[word] = b"".join(map(parts.__getitem__, _PARTS.findall(" " + word)))
            return ids

    words = Words()

    def ids(text: str) -> bytes:
        if any(s in text for s in specials):
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = _WORDS.split(text)
        for known in (words, parts):
            if len(known) > remembered:
                known.clear()
        return b"".join([*map(parts.__getitem__, _PARTS.findall(first)), *map(words.__getitem__, rest)])

    return ids


def _pack(path: str, window: int, end_id: int, remembered: int):
    size = 4 * window

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _token_ids(path, remembered)
        end = end_id.to_bytes(4, "little")
        # Every task numbers its own sequences.
        sequence = TaskContext.get().partitionId() << 40
        ends: list[tuple] = []

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            columns = zip(*pieces, strict=True) if pieces else [[]] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names
            )

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            places = place([piece[2] for piece in ends], window)
            done = [(*e, sequence + n, offset) for e, (n, offset) in zip(ends, places, strict=True)]
            sequence += max((n for n, _ in places), default=-1) + 1
            ends.clear()
            # Small batches, as their memory is taken again on the way to the executor.
            for start in range(0, len(done), ROWS):
                yield rows(done[start : start + ROWS])

        for batch in portions(batches):
            full = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = ids_of(text or "") + end
                total = len(ids) // 4
                whole = total // window
                for i in range(whole):
                    part = ids[i * size : (i + 1) * size]
                    full.append((doc, i * window, window, part, total, sequence, 0))
                    sequence += 1
                if total % window:
                    start = whole * window
                    ends.append((doc, start, total - start, ids[whole * size :], total))
                    if len(ends) == PLACED_TOGETHER:
                        yield from placed()
            yield rows(full)
        yield from placed()

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    remembered_words: int = REMEMBERED_WORDS,
) -> DataFrame:
    """Documents cut into pieces that fill sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are not read. The tokenizer
    file must lie at ``tokenizer_path`` on every machine. A document is its token ids and
    ``end_id``; null and empty texts are ``end_id`` alone, and every row is a document of its
    own, repeated or without an id.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place there). Documents longer than a sequence are cut
    into full ones first; the ends, longest first, each go into the open sequence with the
    least room that is enough. ``remembered_words`` trades memory of the Python workers (some
    400 bytes a word, kept between tasks) for speed.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _pack(tokenizer_path, window, end_id, remembered_words),
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint",
    )
