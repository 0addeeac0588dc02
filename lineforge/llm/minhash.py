"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.llm.batches import portions
from lineforge.llm.bucket_links import linked_groups
from lineforge.operators.joins import join_measured, materialize, materialize_measured

# Shingles are mapped to this many places before the second permutation is applied.
PLACES = 1 << 20
BANDS = 32
ROWS = 7
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``words``-word shingles of a text.

    Words are what white space (space, and U+0009 to U+000D) separates, with A-Z in lower
    case. A text of fewer words gives one shingle of all of them, one without words none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    mixed = hashes[: len(found) - width + 1].copy()
    for i in range(1, width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _GOLDEN + hashes[i : len(found) - width + 1 + i]
    if width < words:  # never equal to a shingle of full width
        mixed ^= np.uint64(width)
    return np.unique(mixed)


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and every circular shift of the second one as a window."""
    random = np.random.default_rng(20_011)
    first = random.permutation(PLACES).astype(np.int32)
    second = random.permutation(PLACES).astype(np.int32)
    ring = np.concatenate([second, second[: BANDS * ROWS]])
    return first, np.lib.stride_tricks.sliding_window_view(ring, BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash coordinates: the k-th is the least place under the second permutation shifted by k."""
    first, shifted = _permutations()
    places = first[(shingles % np.uint64(PLACES)).astype(np.int64)]
    least = np.full(BANDS * ROWS, PLACES, np.int32)
    for i in range(0, len(places), 4096):
        np.minimum(least, shifted[places[i : i + 4096]].min(axis=0), out=least)
    return least


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mix = np.random.default_rng(7).integers(1, 1 << 63, (BANDS, ROWS + 1), np.int64)
        mix = mix.astype(np.uint64) | np.uint64(1)
        for batch in portions(batches):
            size, high, low, bands = [], [], [], []
            for text in batch["text"].to_pylist():
                shingles = shingle_hashes(text, words)
                size.append(len(shingles))
                digest = xxhash.xxh3_128_intdigest(shingles.tobytes())
                high.append((digest >> 64) - (1 << 63))
                low.append((digest & ((1 << 64) - 1)) - (1 << 63))
                if len(shingles):
                    rows = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64)
                    keys = mix[:, ROWS] * (rows * mix[:, :ROWS]).sum(axis=1)
                    bands.append((keys ^ (keys >> np.uint64(31))).view(np.int64))
                else:
                    bands.append(np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(size, pa.int64()),
                    pa.array(high, pa.int64()),
                    pa.array(low, pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "high", "low", "bands"],
            )

    return sign


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [shingle_hashes(t, words).view(np.int64) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )

    return sets


def _compare_block(similarity_percent: int):
    """Links between the challengers of a block and its other items, by exact set overlap."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        faced = block[~block["challenger"]]
        if not len(faced):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sizes = faced["shingles"].map(len).to_numpy()
        values, codes = np.unique(np.concatenate(faced["shingles"].to_list()), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        items, groups = faced["item"].to_numpy(), faced["component"].to_numpy()
        a, b = [], []
        challengers = block[block["challenger"]]
        for item, group, own in zip(
            challengers["item"], challengers["component"], challengers["shingles"], strict=True
        ):
            member = np.isin(values, own)
            both = np.add.reduceat(member[codes].astype(np.int64), starts)
            linked = (100 * both >= similarity_percent * (len(own) + sizes - both)) & (groups != group)
            a += [item] * int(linked.sum())
            b += items[linked].tolist()
        return pd.DataFrame({"a": a, "b": b}, dtype="int64")

    return compare


def near_duplicates(
    docs: DataFrame, words: int = 5, similarity_percent: int = 80
) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of the given percentage.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are not read. Returns one
    row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    that links reach, itself included) and ``kept`` (``doc_id = component_id``).

    Null and blank texts have no shingles and are linked with nothing. Rows without a
    ``doc_id`` are left out; repeated rows of one ``doc_id`` give as many equal rows.
    Documents with the same set are one item, so that copies are never paired. Items that
    agree in a band are compared on their full sets; a pair at the threshold agrees in one of
    32 bands of 7 coordinates with a probability above 0.999.
    """
    source = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    signed = materialize(
        source.mapInArrow(
            _sign(words),
            "doc_id bigint, n_shingles bigint, high bigint, low bigint, bands array<bigint>",
        )
    )
    same = materialize(
        signed.where("n_shingles > 0")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("size"))
    )
    firsts = signed.join(same.select("first"), F.col("doc_id") == F.col("first"), "left_semi")
    entries = firsts.select(
        F.explode("bands").alias("bucket"), F.col("doc_id").alias("item")
    ).distinct()

    def verify(pairs: DataFrame) -> DataFrame:
        """Pairs whose full sets overlap enough; sets are built for their documents alone."""
        sizes = same.select("first", "size")
        pairs = (
            pairs.join(sizes.toDF("a", "size_a"), "a")
            .join(sizes.toDF("b", "size_b"), "b")
            .where(100 * F.least("size_a", "size_b") >= similarity_percent * F.greatest("size_a", "size_b"))
        )
        pairs = materialize(pairs)
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        wanted, _, size = materialize_measured(wanted)
        texts = join_measured(source, wanted, size, "doc_id", "left_semi")
        sets = materialize(
            texts.mapInArrow(_sets(words), "doc_id bigint, shingles array<bigint>")
            .dropDuplicates(["doc_id"])
        )
        both = F.size(F.array_intersect("set_a", "set_b"))
        return (
            pairs.join(sets.toDF("a", "set_a"), "a")
            .join(sets.toDF("b", "set_b"), "b")
            .where(100 * both >= similarity_percent * (F.col("size_a") + F.col("size_b") - both))
            .select("a", "b")
        )

    def verify_blocks(blocks: DataFrame) -> DataFrame:
        wanted, _, size = materialize_measured(blocks.select(F.col("item").alias("doc_id")).distinct())
        texts = join_measured(source, wanted, size, "doc_id", "left_semi")
        sets = texts.mapInArrow(_sets(words), "doc_id bigint, shingles array<bigint>")
        sets = materialize(sets.dropDuplicates(["doc_id"]))
        return (
            blocks.join(sets, F.col("item") == F.col("doc_id"))
            .groupBy("main", "i", "j")
            .applyInPandas(_compare_block(similarity_percent), "a bigint, b bigint")
        )

    groups = linked_groups(entries, verify, verify_blocks)
    member = same.join(groups, F.col("first") == F.col("node"), "left").select(
        "high", "low", F.coalesce("component", "first").alias("component_id")
    )
    member = materialize(member)
    return signed.join(member, ["high", "low"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, all its columns kept.

    The document with the smallest ``doc_id`` stays. Rows without a ``doc_id`` and documents
    without words stay too.
    """
    groups = near_duplicates(docs, words, similarity_percent)
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    dropped, _, size = materialize_measured(dropped)
    return join_measured(docs, dropped, size, "doc_id", "left_anti")
