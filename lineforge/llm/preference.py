"""Training examples from pairs of a preferred and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(side: str) -> Column:
    """The turns of one side in order, repeated rows once."""
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return F.array_sort(F.collect_set(F.when(F.col("side") == side, turn)))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"))


def _completion(turns: Column, common: Column) -> Column:
    """Segments after the common turns; only what the assistant writes is trained on."""
    own = F.slice(turns, common + 1, F.greatest(F.size(turns) - common, F.lit(0)))
    return F.flatten(
        F.transform(
            own,
            lambda t: F.array(
                F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
                F.struct(
                    F.concat(t["text"], F.lit("<|im_end|>")).alias("text"),
                    (t["role"] == "assistant").alias("trained"),
                ),
                F.struct(F.lit("\n").alias("text"), F.lit(False).alias("trained")),
            ),
        )
    )


def preference_examples(turns: DataFrame) -> DataFrame:
    """One example per pair: the prompt both conversations share, and how each goes on.

    ``turns`` needs ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and
    ``text``; other columns are not read. The prompt is the longest run of first turns with
    equal role and text, rendered once. ``chosen`` and ``rejected`` are arrays of ``(text,
    trained)`` segments that follow it; role headers and turns that the assistant did not
    write are not trained on.

    A null text is empty, a null role reads ``unknown``, a repeated row counts once, and turns
    with the same number are ordered by role and text. A pair without difference, or with one
    side only, keeps its row with empty completions where there is nothing to show. Rows
    without ``pair_id`` or with another ``side`` are ignored.
    """
    sides = turns.where("pair_id is not null and side in ('chosen', 'rejected')")
    pairs = sides.groupBy("pair_id").agg(_turns("chosen").alias("c"), _turns("rejected").alias("r"))
    equal = F.zip_with(
        "c", "r", lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"])
    )
    differs = F.array_position(equal, F.lit(False))
    pairs = pairs.withColumn(
        "common", F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int")
    )
    common = F.col("common")
    shared = F.transform(
        F.slice("c", F.lit(1), common),
        lambda t: F.concat(_header(t), t["text"], F.lit("<|im_end|>\n")),
    )
    return pairs.select(
        "pair_id",
        common.alias("prompt_turns"),
        F.array_join(shared, "").alias("prompt"),
        _completion(F.col("c"), common).alias("chosen"),
        _completion(F.col("r"), common).alias("rejected"),
    )
