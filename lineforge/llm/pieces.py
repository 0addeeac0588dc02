"""Encoding and decoding text with SentencePiece vocabularies of the merge (BPE) type."""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.llm.batches import portions

# Words whose ids a task remembers at most.
REMEMBERED_WORDS = 600_000
# Texts encoded at a time; their words are held in memory together.
TEXTS = 100
SPACE = "▁"


def merge(symbols: list[str], ranks: dict[str, int]) -> list[str]:
    """Join adjacent symbols into pieces, best rank first and leftmost among equals.

    The agenda holds ``rank << 32 | position`` for every adjacent pair that forms a piece. An
    entry whose pair an earlier merge has changed no longer has its rank and is passed over.
    """
    rank_of, last = ranks.get, len(symbols)
    pairs = enumerate(zip(symbols, symbols[1:], strict=False))
    agenda = [r << 32 | i for i, (a, b) in pairs if (r := rank_of(a + b)) is not None]
    if not agenda:
        return symbols
    heapq.heapify(agenda)
    before, after = list(range(-1, last - 1)), list(range(1, last + 1))
    while agenda:
        entry = heapq.heappop(agenda)
        left = entry & 0xFFFFFFFF
        right, start = after[left], symbols[left]
        if not start or right == last:
            continue
        piece = start + symbols[right]
        if rank_of(piece) != entry >> 32:
            continue
        symbols[left], symbols[right] = piece, ""
        after[left] = right = after[right]
        if right < last:
            before[right] = left
            if (rank := rank_of(piece + symbols[right])) is not None:
                heapq.heappush(agenda, rank << 32 | left)
        if (left := before[left]) >= 0 and (rank := rank_of(symbols[left] + piece)) is not None:
            heapq.heappush(agenda, rank << 32 | left)
    return [s for s in symbols if s]


class PieceCodec:
    """Token ids of a text, and the text of token ids, for one vocabulary file."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        plain = [
            i
            for i in range(size)
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))
        ]
        order = {s: r for r, s in enumerate(sorted({-library.get_score(i) for i in plain}))}
        self.ranks = {names[i]: order[-library.get_score(i)] for i in plain}
        self.ids = {names[i]: i for i in plain}
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        self.texts = [n.replace(SPACE, " ").encode() for n in names]
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        for i in range(size):
            if library.is_control(i):
                self.texts[i] = b""
        self.begin, self.end = (
            array("I", [i]).tobytes() for i in (library.bos_id(), library.eos_id())
        )
        # Two characters that follow each other in no piece are never merged, nor is anything
        # across them, so a text can be cut there. In most vocabularies words start so.
        self.joined = {n[i : i + 2] for n in self.ids for i in range(len(n) - 1)}
        inside = any(pair[1] == SPACE != pair[0] for pair in self.joined)
        self.words = re.compile(".+" if inside else f"{SPACE}+[^{SPACE}]*", re.DOTALL).findall
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, list[int]] = {}

    def _encode_part(self, part: str) -> list[int]:
        ids = []
        for piece in merge(list(part), self.ranks):
            found = self.ids.get(piece)
            if found is not None:
                ids.append(found)
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            else:
                ids.append(self.library.unk_id())
        self.parts[part] = ids
        return ids

    def _encode_word(self, word: str) -> list[int]:
        joined, parts, start, ids = self.joined, self.parts, 0, []
        cuts = [i for i, pair in enumerate(map(add, word, word[1:]), 1) if pair not in joined]
        for end in [*cuts, len(word)]:
            part = word[start:end]
            ids += parts.get(part) or self._encode_part(part)
            start = end
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end, as little-endian unsigned 32-bit integers.

        The words that are new in this batch are checked against the library in one call; a
        difference is an error.
        """
        split = [self.words(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        for known in (self.known, self.parts):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
        new = [w for w in set().union(*split) if w not in self.known]
        own = map(self._encode_word, new)
        checks = self.library.encode([w[1:].replace(SPACE, " ") for w in new], num_threads=1)
        for word, ids, check in zip(new, own, checks, strict=True):
            # The library gives an empty text no ids, though a lone space has one.
            if check and check != ids:
                raise ValueError(f"{word!r} is encoded as {ids}, by the library as {check}")
            self.known[word] = array("I", ids).tobytes()
        get = self.known.__getitem__
        return [b"".join([self.begin, *map(get, words), self.end]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids: pieces joined, without the space that encoding puts first."""
        joined = b"".join(map(self.texts.__getitem__, array("I", ids)))
        return joined.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _round_trip(path: str):
    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in portions(batches, TEXTS):
            ids = codec.encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(map(codec.decode, ids), pa.string()),
                ],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    return round_trip


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Token ids of every document and the text they decode to.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are not read. The vocabulary
    file must lie at ``model_path`` on every machine. Returns one row per row: ``doc_id``,
    ``n_tokens``, ``ids`` (with begin and end, as little-endian unsigned 32-bit integers) and
    ``decoded``. Null and empty texts give the begin and end ids alone.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _round_trip(model_path), "doc_id bigint, n_tokens bigint, ids binary, decoded string"
    )
