"""Removing repeated and nearly repeated lines across documents.

Each line is cut into parts that do not depend on where they stand: its first and last words, and
what lies between words whose hash is the least among their neighbours. Every part is signed with
a SimHash of its words. Edits are few for the length of a line, so similar lines share at least
one part; lines that share a signature are compared word by word.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.llm.batches import portions_of_size
from lineforge.llm.bucket_links import blocks, open_buckets
from lineforge.llm.components import connected_components
from lineforge.operators.joins import join_measured, materialize, materialize_measured

# Bytes of text worked on at a time.
SIZE = 1 << 19
# Lines on either side of a block that one task compares.
BLOCK = 4096
# Members of small buckets that are compared at a time.
ENTRIES = 4096
# Lines that a task remembers, so that it signs repeated ones once.
REMEMBERED = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
# The bits of each byte value as eight bytes.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()
_SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
# Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana, Chinese.
_UNSPACED = re.compile(
    "([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
    "\U00020000-\U0003ffff])"
)


def line_words(text: str | None) -> list[list[bytes]]:
    """The words of every line, in lower case and without ASCII punctuation.

    In scripts without spaces between words every letter counts as a word.
    """
    plain = (text or "").lower()
    if not plain.isascii():
        plain = _UNSPACED.sub(r" \1 ", plain)
    plain = plain.encode("utf-8", "surrogatepass").translate(_SPACED)
    return [line.split() for line in plain.split(b"\n")]


def _compared_lines(text: str | None, min_words: int) -> Iterator[tuple[int, list[bytes], bytes]]:
    """Number, words and compared form of every line that is not blank.

    Lines of fewer than ``min_words`` words are compared as they are written, without the
    space around them, and given without words: in ``a += b`` and ``a -= b`` the rest counts.
    """
    lines = (text or "").split("\n")
    for number, (line, words) in enumerate(zip(lines, line_words(text), strict=True)):
        if len(words) >= min_words:
            yield number, words, b" ".join(words)
        elif line := line.strip():
            yield number, [], line.encode("utf-8", "surrogatepass")


def _word_hashes(lines: list[list[bytes]], total: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(lines)), np.uint64, total)


def _sums(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes before each position have each of the 64 bits set.

    Counts take a byte each, eight to a number; the difference of two rows is right for parts of
    up to 255 words, and the same for equal parts of any length.
    """
    sums = np.zeros((len(hashes) + 1, 8), np.uint64)
    np.cumsum(_SPREAD[hashes.view(np.uint8)].reshape(-1, 8), axis=0, out=sums[1:])
    return sums


def part_signatures(lines: list[list[bytes]], similarity: float) -> list[np.ndarray]:
    """Signatures of the parts of every line; none for lines to which only equal ones are similar."""
    signed, counts, _ = _signatures(lines, similarity)
    return np.split(signed, np.cumsum(counts)[:-1])


def _signatures(lines: list[list[bytes]], similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The signatures of all lines in a row, how many each line has, and the marks of each line.

    On average ``reach`` words lie between
    two edits. The parts at the ends take half as many words, and a word ends a part and begins
    the next if its hash is the least, and the first of equal ones, within 0.3 times as many on
    either side. A signature has those bits set that most words of the part have set.
    """
    reach = 1 / max(1 - similarity, 1e-9)
    end, near = max(1, int(reach / 2 + 1e-9)), max(1, int(0.3 * reach + 1e-9))
    found, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    marks = [np.empty((0, 5), np.uint64)]
    for some in _runs(lines):
        sizes = np.fromiter(map(len, some), np.int64, len(some))
        last = np.cumsum(sizes)
        first = last - sizes
        total = int(last[-1])
        hashes = _word_hashes(some, total)
        # The partner of a line may be longer by the edits that it allows.
        edited = np.flatnonzero((sizes + 1) * (1 - similarity) + 1e-9 >= 1)
        of = np.repeat(np.arange(len(some)), sizes)
        cuts = np.empty(0, np.int64)
        if total > 2 * near:
            around = [hashes[i : total - 2 * near + i] for i in range(2 * near + 1)]
            own = around[near]
            least = (own < np.minimum.reduce(around[:near])) & (own <= np.minimum.reduce(around[near + 1 :]))
            cuts = np.flatnonzero(least) + near
            cuts = cuts[(cuts - near >= first[of[cuts]]) & (cuts + near < last[of[cuts]])]
        inner = of[cuts[1:]] == of[cuts[:-1]]
        starts = np.concatenate([first[edited], np.maximum(first, last - end)[edited], cuts[:-1][inner]])
        ends = np.concatenate([np.minimum(last, first + end)[edited], last[edited], cuts[1:][inner] + 1])
        sums, length = _sums(hashes), ends - starts
        most = 2 * (sums[ends] - sums[starts]).view(np.uint8).astype(np.int64) > length[:, None]
        signed = np.packbits(most, axis=1).view(np.uint64).ravel() ^ (length.astype(np.uint64) * _MIX)
        owner = of[starts]
        order = np.lexsort((signed, owner))
        signed, owner = signed[order], owner[order]
        new = np.ones(len(signed), bool)
        new[1:] = (signed[1:] != signed[:-1]) | (owner[1:] != owner[:-1])
        found.append(signed[new].view(np.int64))
        counts.append(np.bincount(owner[new], minlength=len(some)))
        marks.append(_marks(hashes, sizes, of))
    return np.concatenate(found), np.concatenate(counts), np.concatenate(marks)


def _marks(hashes: np.ndarray, sizes: np.ndarray, of: np.ndarray) -> np.ndarray:
    """For each line which of 256 classes of words it holds an odd number of, and its length."""
    numbers = np.bincount(of * 256 + (hashes & np.uint64(255)).astype(np.int64), minlength=256 * len(sizes))
    odd = np.packbits((numbers & 1).astype(bool).reshape(-1, 256), axis=1).view(np.uint64)
    return np.column_stack([odd, sizes.astype(np.uint64)])


def _runs(lines: list[list[bytes]], words: int = 50_000) -> Iterator[list[list[bytes]]]:
    """Runs of lines that hold some ``words`` words together."""
    start = held = 0
    for end, line in enumerate(lines, 1):
        held += len(line)
        if held >= words or (end == len(lines) and held):
            yield lines[start:end]
            start, held = end, 0


def _hash(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(line) - (1 << 63)


def _signed_lines(min_words: int, similarity: float):
    """Every line that is not blank; parts and words only where a line is new to the task."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in portions_of_size(batches, SIZE):
            if len(seen) > REMEMBERED:
                seen.clear()
            docs, numbers, hashes, texts, compared, places = [], [], [], [], [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for number, words, line in _compared_lines(text, min_words):
                    key = _hash(line)
                    if words and key not in seen:
                        seen.add(key)
                        places.append(len(docs))
                        compared.append(words)
                        texts.append(line)
                    docs.append(doc)
                    numbers.append(number)
                    hashes.append(key)
            parts, counts, marks = _signatures(compared, similarity)
            ends = np.zeros(len(docs) + 1, np.int32)
            ends[np.array(places, np.int64) + 1] = counts
            # Only lines with signatures are ever compared by their words.
            signed = {p: i for i, (p, n) in enumerate(zip(places, counts.tolist(), strict=True)) if n}
            signed = [signed.get(p) for p in range(len(docs))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs, pa.int64()),
                    pa.array(numbers, pa.int32()),
                    pa.array(hashes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(parts)),
                    pa.array([None if i is None else texts[i] for i in signed], pa.binary()),
                    pa.array([None if i is None else marks[i].tobytes() for i in signed], pa.binary()),
                ],
                ["doc_id", "line_no", "line", "parts", "words", "marks"],
            )

    return lines


def edit_distance_within(a: list, b: list, limit: int) -> bool:
    """Whether at most ``limit`` insertions, removals and replacements turn ``a`` into ``b``.

    Follows, for each number of edits, how far every diagonal gets; the cost grows with the
    edits, not with the product of the lengths.
    """
    goal = len(b) - len(a)
    reach = {0: -1}
    for edits in range(limit + 1):
        further = {}
        for d in range(-edits, edits + 1):
            i = max(reach.get(d, -2) + 1, reach.get(d + 1, -2) + 1, reach.get(d - 1, -2))
            i = min(i, len(a), len(b) - d)
            if i < 0 or i + d < 0:
                continue
            while i < len(a) and i + d < len(b) and a[i] == b[i + d]:
                i += 1
            further[d] = i
        if further.get(goal, -1) >= len(a):
            return True
        reach = further
    return False


class _Lines:
    """Lines that are compared with each other, and the groups they form so far.

    Without ``words`` lines count as similar if their marks do not tell them apart.
    """

    def __init__(self, marks: pa.ChunkedArray, words: pa.ChunkedArray | None, groups: np.ndarray, similarity: float):
        marks = np.frombuffer(b"".join(marks.to_pylist()), np.uint64).reshape(-1, 5)
        self.odd, self.sizes = marks[:, :4], marks[:, 4].astype(np.int64)
        self.words = words and words.to_pylist()
        self.groups, self.similarity = groups, similarity

    def link(self, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
        """Join the groups of similar lines among the pairs, and give the pairs that did so.

        An edit changes the number of words in two classes at most, so lines that differ in more
        odd numbers than the edits allow are passed over without comparing their words.
        """
        apart = self.groups[a] != self.groups[b]
        a, b = a[apart], b[apart]
        limits = ((1 - self.similarity) * np.maximum(self.sizes[a], self.sizes[b]) + 1e-9).astype(np.int64)
        near = np.abs(self.sizes[a] - self.sizes[b]) <= limits
        a, b, limits = a[near], b[near], limits[near]
        near = np.bitwise_count(self.odd[a] ^ self.odd[b]).sum(axis=1, dtype=np.int64) <= 2 * limits
        for i, j, limit in zip(a[near].tolist(), b[near].tolist(), limits[near].tolist(), strict=True):
            one, other = self.groups[i], self.groups[j]
            if one != other and (self.words is None or _similar(self.words[i], self.words[j], limit)):
                self.groups[self.groups == other] = one
                yield i, j


def _similar(a: bytes, b: bytes, limit: int) -> bool:
    long, short = sorted((a.split(), b.split()), key=len, reverse=True)
    # An edit takes away one word at most, so most pairs need no closer look.
    if len(set(long).difference(short)) > limit:
        return False
    # Counting costs more than following a few edits.
    if limit > 16 and (Counter(long) - Counter(short)).total() > limit:
        return False
    return edit_distance_within(long, short, limit)


def _compare_buckets(similarity: float):
    """Links that join the similar lines of each bucket; a line may stand in several of them."""

    def compare(table: pa.Table) -> pa.Table:
        order = np.lexsort([table["chunk"].to_numpy(), table["bucket"].to_numpy()])
        buckets, chunks = table["bucket"].to_numpy()[order], table["chunk"].to_numpy()[order]
        items, first, places = np.unique(table["item"].to_numpy(), return_index=True, return_inverse=True)
        places, table = places[order], table.take(first)
        words = table["words"] if "words" in table.column_names else None
        lines = _Lines(table["marks"], words, np.arange(len(items)), similarity)
        pairs = []
        # Members of a bucket stand side by side: first neighbours meet, then those two apart, ...
        at = np.arange(len(order))
        for apart in range(1, len(order)):
            at = at[at < len(order) - apart]
            at = at[(buckets[at] == buckets[at + apart]) & (chunks[at] == chunks[at + apart])]
            if not len(at):
                break
            pairs += lines.link(places[at], places[at + apart])
        if words is not None:
            return _links(items, pairs)
        lowest = np.full(len(items), len(items))
        np.minimum.at(lowest, lines.groups, np.arange(len(items)))
        shared = np.bincount(lines.groups, minlength=len(items))[lines.groups] > 1
        return pa.table({"a": items[lowest[lines.groups]][shared], "b": items[shared]})

    return compare


def _compare_block(similarity: float):
    """Links between the challengers of a block and its other lines."""

    def compare(block: pa.Table) -> pa.Table:
        groups = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
        lines = _Lines(block["marks"], block["words"], groups, similarity)
        challenger = block["challenger"].to_numpy()
        faced = np.flatnonzero(~challenger)
        pairs = []
        for i in np.flatnonzero(challenger):
            pairs += lines.link(np.full(len(faced), i), faced)
        return _links(block["item"].to_numpy(), pairs)

    return compare


def _links(items: np.ndarray, pairs: list[tuple[int, int]]) -> pa.Table:
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"a": items[a], "b": items[b]})


def _line_groups(entries: DataFrame, rows: int, texts: DataFrame, similarity: float) -> DataFrame:
    """``(node, component)`` of the lines that similar lines of common buckets join into groups.

    ``entries`` holds ``rows`` distinct pairs ``(bucket, item)``, ``texts`` the words and marks
    of each line. Large buckets are compared in chunks that have two members in common, which joins
    most of what belongs together; lines of different chunks that are still in different groups
    are compared afterwards.
    """
    sizes = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK).alias("chunks"), F.min("item").alias("low"), F.max("item").alias("high")
    )
    large, crowded, size = materialize_measured(sizes.where("chunks > 1"))
    placed = entries.withColumn("chunk", F.lit(0).cast("bigint"))
    if crowded:
        first = F.lit(0).cast("bigint")
        chunks = (
            F.when(F.col("chunks").isNull(), F.array(first))
            .when(F.col("item").isin(F.col("low"), F.col("high")), F.sequence(first, F.col("chunks") - 1))
            .otherwise(F.array(F.pmod(F.xxhash64("item"), "chunks")))
        )
        placed = join_measured(entries, large, size, "bucket", "left").select(
            "bucket", "item", F.explode(chunks).alias("chunk")
        )

    def compared(members: DataFrame, rows: int, *columns: str) -> DataFrame:
        task = F.pmod(F.xxhash64("bucket", "chunk"), F.lit(rows // ENTRIES + 1))
        return (
            members.join(texts.select("line", *columns), F.col("item") == F.col("line"))
            .select(task.alias("task"), "bucket", "chunk", "item", *columns)
            .groupBy("task")
            .applyInArrow(_compare_buckets(similarity), "a bigint, b bigint")
        )

    # The marks alone tell most lines apart; similar lines mostly meet in several buckets.
    families, rows, _ = materialize_measured(compared(placed, rows, "marks").distinct())
    families = families.select(F.col("a").alias("bucket"), F.lit(0).cast("bigint").alias("chunk"), F.col("b").alias("item"))
    links = materialize(compared(families, rows, "marks", "words"))
    groups = materialize(connected_components(links))
    if not crowded:
        return groups
    opened = open_buckets(join_measured(entries, large.select("bucket"), size, "bucket", "left_semi"), groups)
    if opened.isEmpty():
        return groups
    more, new, _ = materialize_measured(
        blocks(opened, BLOCK)
        .join(texts, F.col("item") == F.col("line"))
        .groupBy("main", "i", "j")
        .applyInArrow(_compare_block(similarity), "a bigint, b bigint")
    )
    return connected_components(links.union(more)) if new else groups


def repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.9) -> DataFrame:
    """``(doc_id, line_no)`` of every line that repeats an earlier one, lines counted from 0.

    Lines are compared by their words (see ``line_words``), those of fewer than ``min_words``
    words as they are written; blank lines are left alone. Lines belong together if they are
    equal, or, from ``min_words`` words on, if they share a part (see ``part_signatures``) and
    at least ``similarity`` (0.5 or more) of their words stay when one is edited into
    the other, also by way of further lines. At the default all similar lines of up to 19 words
    share a part, and some 98 of 100 longer ones. The occurrence with the smallest
    ``doc_id`` and line number is the one that is not returned. Rows without ``doc_id`` are
    ignored, repeated rows of a document are treated alike.
    """
    if similarity < 0.5:
        raise ValueError(f"similarity must be 0.5 or more, not {similarity}")
    source = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    lines = materialize(
        source.mapInArrow(
            _signed_lines(min_words, similarity),
            "doc_id bigint, line_no int, line bigint, parts array<bigint>, words binary, marks binary",
        )
    )
    entries = lines.select(F.explode("parts").alias("bucket"), F.col("line").alias("item"))
    # Most parts occur in one line only. The others are few, and so are the lines that hold them.
    shared, _, size = materialize_measured(
        entries.groupBy("bucket")
        .agg(F.min("item").alias("low"), F.max("item").alias("high"))
        .where("low <> high")
        .select("bucket")
    )
    entries, rows, _ = materialize_measured(
        join_measured(entries, shared, size, "bucket", "left_semi").distinct()
    )
    wanted, _, size = materialize_measured(entries.select(F.col("item").alias("line")).distinct())
    texts = lines.select("line", "words", "marks").where("words is not null")
    texts = materialize(join_measured(texts, wanted, size, "line", "left_semi").dropDuplicates(["line"]))
    groups, _, size = materialize_measured(_line_groups(entries, rows, texts, similarity))
    place = F.struct("doc_id", "line_no")
    counted = materialize(lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")))
    groups = groups.withColumnRenamed("node", "line")
    grouped = join_measured(counted, groups, size, "line")
    kept = grouped.groupBy(F.col("component").alias("of")).agg(F.min("first").alias("kept"))
    grouped = grouped.join(kept, F.col("component") == F.col("of")).select("line", "kept")
    alone = join_measured(counted.where("n > 1"), groups, size, "line", "left_anti")
    repeated, _, size = materialize_measured(
        grouped.union(alone.select("line", "first")).select(
            "line", F.col("kept.doc_id").alias("kept_doc"), F.col("kept.line_no").alias("kept_line")
        )
    )
    return (
        join_measured(lines.select("doc_id", "line_no", "line"), repeated, size, "line")
        .where("doc_id <> kept_doc or line_no <> kept_line")
        .select("doc_id", "line_no")
        .distinct()
    )


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.9) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; every row and column stays.

    The text of a document that only repeats others becomes empty; null texts stay null.
    """
    of, gone, split = (free_name(docs, n) for n in ("line_of", "lines_gone", "lines_of_text"))
    dropped, _, size = materialize_measured(
        repeated_lines(docs, min_words, similarity)
        .groupBy(F.col("doc_id").alias(of))
        .agg(F.collect_list("line_no").alias(gone))
    )
    # The lists count as one value each in the measured size, so small tables alone qualify.
    joined = join_measured(docs, dropped, 8 * size, docs["doc_id"].cast("bigint") == dropped[of], "left")
    joined = joined.withColumn(split, F.when(F.col(gone).isNotNull(), F.split("text", "\n", -1)))
    numbers = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col(gone))
    left = F.array_join(F.transform(numbers, lambda i: F.get(F.col(split), i)), "\n")
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(left)
    return joined.withColumn("text", text).select(*(f"`{c}`" for c in docs.columns))
