"""Stretches of a text that repeat the same words over and over, and the text without repeats.

Generated and scraped texts get stuck in loops: a phrase, a menu or a table row again and again.
A loop of period q is found through string synchronising sets. At every power of two t a hash
selects few word positions, such that equal surroundings of 2 t words are selected alike. Within
a loop the selected positions therefore repeat with its period, and the next position with equal
surroundings tells the period, for all periods from t to 2 t. Where the words already repeat with
a much smaller period, nothing is selected; such stretches are detected before, at smaller t.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lineforge.llm.batches import portions_of_size

# A loop holds its period at least so many times, and has at least so many words.
REPEATS = 4
WORDS = 6
# Bytes of text worked on at a time.
SIZE = 1 << 19
# Periods below this are detected by comparing the words with those a period before.
_DIRECT = 4
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of twice ``width`` words from those of ``width`` words."""
    return _mixed(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value among every ``width`` successive ones."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, _NONE)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _short_periods(words: np.ndarray) -> list[np.ndarray]:
    """Loops of a period below ``_DIRECT`` as rows ``start, length, period``."""
    found = []
    for period in range(1, min(_DIRECT, len(words))):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, length = edges[::2], edges[1::2] - edges[::2] + period
        new = length >= REPEATS * period
        if period > 1:  # both other periods here are primes, so only 1 can be smaller
            new &= ~np.all([words[start] == words[start + i] for i in range(1, period)], axis=0)
        found.append(np.column_stack([start, length, np.full(len(start), period)])[new])
    return found


def _selected(hashes: np.ndarray, width: int, loops: np.ndarray) -> np.ndarray:
    """The synchronising set for ``width``, from the hashes of that many words.

    A position is selected if the least hash within ``width`` positions stands at either end.
    Hashes of words that lie in a loop of a much smaller period don't count.
    """
    inner = loops[(loops[:, 2] * REPEATS <= width) & (loops[:, 1] >= width)]
    ids = hashes.copy()
    change = np.zeros(len(hashes) + 1, np.int32)
    np.add.at(change, inner[:, 0], 1)
    np.add.at(change, inner[:, 0] + inner[:, 1] - width + 1, -1)
    ids[np.cumsum(change[:-1]) > 0] = _NONE
    if len(ids) <= width:
        return np.empty(0, np.int64)
    least = _least(ids, width + 1)
    ends = (least == ids[:-width]) | (least == ids[width:])
    return np.flatnonzero(ends & (least != _NONE))


def _extended(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int] | None:
    """The longest stretch around the given one that keeps the period; None if that has not."""
    if not np.array_equal(words[start : end - period], words[start + period : end]):
        return None
    while start > 0:
        step = min(start, period)
        differ = np.flatnonzero(words[start - step : start] != words[start - step + period : start + period])
        if len(differ):
            start += int(differ[-1]) + 1 - step
            break
        start -= step
    while end < len(words):
        step = min(len(words) - end, period)
        differ = np.flatnonzero(words[end : end + step] != words[end - period : end - period + step])
        if len(differ):
            end += int(differ[0])
            break
        end += step
    return start, end


def find_loops(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All loops in a sequence of word numbers, as rows ``start, length, period``.

    A loop is a stretch whose smallest period fits into it ``REPEATS`` times, that has ``WORDS``
    words or more and that no neighbouring word continues. ``longest`` is the length of the
    longest part in which a loop can lie, where that is known.
    """
    parts = _short_periods(words)
    loops = np.concatenate([np.empty((0, 3), np.int64), *parts])
    longest = len(words) if longest is None else longest
    width, hashes = 1, _mixed(words.astype(np.uint64) + np.uint64(1))
    while REPEATS * width <= longest:
        around = _joined(hashes, width)
        if width >= _DIRECT and len(around):
            at = _selected(hashes, width, loops)
            at = at[at < len(around)]
            order = np.argsort(around[at], kind="stable")
            at, context = at[order], around[at[order]]
            period = at[1:] - at[:-1]
            near = (context[1:] == context[:-1]) & (period >= width) & (period < 2 * width)
            at, period = at[:-1][near], period[near]
            order = np.lexsort((at, period))
            at, period = at[order], period[order]
            # Pairs of one period that overlap by a period lie in the same loop.
            apart = np.flatnonzero((period[1:] != period[:-1]) | (at[1:] - at[:-1] > 2 * width)) + 1
            new = []
            for group in np.split(np.arange(len(at)), apart) if len(at) else ():
                first, last, q = int(at[group[0]]), int(at[group[-1]]), int(period[group[0]])
                found = _extended(words, first, last + q + 2 * width, q)
                if found and found[1] - found[0] >= REPEATS * q:
                    new.append((found[0], found[1] - found[0], q))
            if new:
                loops = np.concatenate([loops, np.array(new)])
        width, hashes = 2 * width, around
    loops = loops[loops[:, 1] >= WORDS]
    return loops[np.lexsort((loops[:, 2], loops[:, 0]))]


def _loops_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions_of_size(batches, SIZE):
        texts = [(t or "").encode("utf-8", "surrogatepass").split() for t in batch["text"].to_pylist()]
        numbers: dict[bytes, int] = {}
        # After every text stands a number that occurs nowhere else, so no loop crosses it.
        total = sum(map(len, texts)) + len(texts)
        words = np.fromiter(
            chain.from_iterable(
                chain((numbers.setdefault(w, len(numbers)) for w in text), (total + i,))
                for i, text in enumerate(texts)
            ),
            np.int64,
            total,
        )
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        loops = find_loops(words, int(sizes.max(initial=0)))
        repeated = np.zeros(total + 1, np.int32)
        np.add.at(repeated, loops[:, 0] + loops[:, 2], 1)
        np.add.at(repeated, loops[:, 0] + loops[:, 1], -1)
        kept = np.cumsum(repeated) == 0
        of = np.searchsorted(starts, loops[:, 0], side="right") - 1
        left = []
        for i, text in enumerate(texts):
            mask = kept[starts[i] : starts[i + 1] - 1]
            left.append(b" ".join(text if mask.all() else [text[j] for j in np.flatnonzero(mask)]))
        fields = (loops[:, 0] - starts[of], loops[:, 1], loops[:, 2])
        rows = pa.StructArray.from_arrays(map(pa.array, fields), ["start", "length", "period"])
        offsets = np.searchsorted(of, np.arange(len(texts) + 1))
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(sizes),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows),
                pa.array(left, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "loops", "collapsed"],
        )


def collapse_loops(docs: DataFrame) -> DataFrame:
    """Loops of words in every text, and the text with each loop's period left once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Words are what ASCII white
    space separates. A loop repeats its period at least four times over six words or more; the
    last repetition may be cut short.

    Returns one row per row: ``doc_id``, ``n_words``, ``loops`` (structs of first word counted
    from 0, length and period in words, in this order) and ``collapsed`` (the words left, joined
    by single spaces). Null, empty and blank texts have no words and no loops; repeated rows are
    treated alike.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _loops_of,
        f"doc_id {kind}, n_words bigint, "
        "loops array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    )
