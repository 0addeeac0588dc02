"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A model trained on them learns to write what stands between a given beginning and end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.llm.batches import portions_of_size

# Stand before the beginning, the end and the middle of a text.
MARKS = ("<P>", "<S>", "<M>")
# Bytes of text cut at a time; every character takes some fifty bytes while it is sorted.
SIZE = 1 << 20


def characters(texts: pa.Array) -> pa.ListArray:
    """The code points of every text as a list of strings that share the texts' bytes."""
    texts = texts.cast(pa.string())
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    starts = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)  # no continuation bytes
    cuts = pa.py_buffer(np.append(starts, np.int32(len(data))))
    units = pa.StringArray.from_buffers(len(starts), cuts, pa.py_buffer(data))
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, ends - ends[0]), pa.int32()), units
    )


def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Beginning, middle and end of every text, cut after ``first`` and ``second`` characters."""
    units = characters(texts)
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    ordinal = pc.subtract(
        pa.array(np.arange(len(flat), dtype=np.int32)), pc.take(units.offsets.slice(0, len(units)), parent)
    )
    before = pc.less(ordinal, pc.take(first, parent))
    after = pc.greater_equal(ordinal, pc.take(second, parent))
    roles = (before, pc.invert(pc.or_(before, after)), after)
    sizes = (first, pc.subtract(second, first), pc.subtract(pc.list_value_length(units), second))
    pieces = []
    for role, size in zip(roles, sizes, strict=True):
        offsets = np.concatenate([[0], np.cumsum(size.to_numpy(zero_copy_only=False))])
        kept = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pc.filter(flat, role))
        pieces.append(pc.binary_join(kept, ""))
    return pieces


def _rearrange(marks: tuple[str, str, str]):
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = marks
        for batch in portions_of_size(batches, SIZE):
            start, middle, end = cut(*(batch[c] for c in ("text", "first", "second")))
            output = pc.case_when(
                pc.make_struct(pc.equal(batch["form"], "psm"), pc.equal(batch["form"], "spm")),
                pc.binary_join_element_wise(p, start, s, end, m, middle, ""),
                pc.binary_join_element_wise(s, end, p, start, m, middle, ""),
                batch["text"].cast(pa.string()),
            )
            kept = [c for c in batch.schema.names if c not in ("text", "second")]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), output], [*kept, "output"])

    return rearrange


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Rearrange every text as beginning, end, middle (``psm``) or end, beginning, middle (``spm``).

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Where a text is cut and
    which form it takes follows from the sha256 of ``seed`` and ``doc_id``, so a rerun gives the
    same examples. ``plain_percent`` of the texts stay as they are (``plain``), as do empty texts
    and those that hold one of the ``marks``; of the rest, ``suffix_first_percent`` become ``spm``.

    Returns one row per row: ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. Null texts count as empty, a null ``doc_id``
    as an empty one; repeated rows give equal examples.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    one, two, three, four = (
        F.conv(F.substring("drawn", i, 8), 16, 10).cast("bigint") for i in (1, 9, 17, 25)
    )
    text = F.coalesce("text", F.lit(""))
    places = docs.select("doc_id", text.alias("text"), F.length(text).cast("bigint").alias("n"), drawn.alias("drawn"))
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains("text", F.lit(mark))
    a, b = one % (F.col("n") + 1), two % (F.col("n") + 1)
    examples = places.select(
        "doc_id",
        "text",
        "n",
        F.when((F.col("n") == 0) | marked | (three % 100 >= 100 - plain_percent), "plain")
        .when(four % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
        .alias("form"),
        F.least(a, b).alias("first"),
        F.greatest(a, b).alias("second"),
    )
    kind = dict(docs.dtypes)["doc_id"]
    cut_at = examples.withColumn("middle", F.col("second") - F.col("first"))
    found = cut_at.mapInArrow(
        _rearrange(marks),
        f"doc_id {kind}, n bigint, form string, first bigint, middle bigint, output string",
    )
    moved = F.col("form") != "plain"
    return found.select(
        "doc_id",
        "n",
        "form",
        F.when(moved, F.col("first")).alias("prefix_chars"),
        F.when(moved, F.col("middle")).alias("middle_chars"),
        "output",
    )


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    p, s, m = map(re.escape, marks)
    return (
        F.when(form == "psm", F.regexp_replace(output, f"(?s)^{p}(.*?){s}(.*?){m}(.*)$", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, f"(?s)^{s}(.*?){p}(.*?){m}(.*)$", "$2$3$1"))
        .otherwise(output)
    )
