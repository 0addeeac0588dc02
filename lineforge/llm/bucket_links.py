"""Linking the items of shared buckets into groups without comparing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.llm.components import connected_components
from lineforge.operators.joins import join_measured, materialize, materialize_measured

# Buckets with at most so many open pairs for each of their items are compared pair by pair.
PAIRS_PER_ITEM = 4
# Members of its bucket that each item is held against in the first round, twice as many next.
PIVOTS = 1
# Rounds of comparing with a few members before all open pairs are compared.
PIVOT_ROUNDS = 2
# Items on either side of a block that one task compares.
BLOCK = 512
_MASK = 0x9E3779B97F4A7C15


def open_buckets(entries: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Entries of buckets that hold items of different groups.

    ``main`` is the group with the most items in the bucket, ``crowded`` tells whether the
    pairs of different groups are many for the number of items.
    """
    if groups is None:
        labelled = entries.withColumn("component", F.col("item"))
    else:
        labelled = materialize(
            entries.join(groups, entries["item"] == groups["node"], "left").select(
                "bucket", "item", F.coalesce("component", "item").alias("component")
            )
        )
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").cast("double").alias("n"))
    pairs = (F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2
    mixed = (
        sizes.groupBy("bucket", F.xxhash64("bucket").alias("spread"))
        .agg(
            pairs.alias("pairs"),
            F.sum("n").alias("items"),
            F.max_by("component", F.struct("n", "component")).alias("main"),
        )
        .where("pairs > 0")
        .select(
            F.col("bucket").alias("mixed"),
            "main",
            (F.col("pairs") > PAIRS_PER_ITEM * F.col("items")).alias("crowded"),
        )
    )
    return materialize(
        labelled.join(mixed, F.col("bucket") == F.col("mixed")).select(
            "bucket", "item", "component", "main", "crowded"
        )
    )


def _pivot_pairs(entries: DataFrame, groups: DataFrame | None, turn: int) -> DataFrame:
    """Pairs of each item with a few members of its bucket that are not in its group yet.

    The least of ``item XOR mask`` is a member that the mask picks; buckets with the same
    members pick the same one, so that most pairs found in several buckets are the same pair.
    Every turn picks other members, and twice as many as the turn before.
    """
    first, last = PIVOTS * (2**turn - 1), PIVOTS * (2 ** (turn + 1) - 1)
    masks = [(_MASK * (i + 1)) % (1 << 62) for i in range(first, last)]
    picked = entries.groupBy("bucket", F.xxhash64("bucket").alias("spread")).agg(
        *(F.min(F.col("item").bitwiseXOR(F.lit(m))).alias(f"p{i}") for i, m in enumerate(masks))
    )
    picked = picked.select(
        F.col("bucket").alias("of"),
        F.array_distinct(
            F.array(*(F.col(f"p{i}").bitwiseXOR(F.lit(m)) for i, m in enumerate(masks)))
        ).alias("pivots"),
    )
    met = entries.join(picked, F.col("bucket") == F.col("of")).select(
        "item", "component", F.explode("pivots").alias("pivot")
    )
    met = met.where("item <> pivot").distinct()
    if groups is not None:
        apart = groups.select(F.col("node").alias("pivot"), F.col("component").alias("apart"))
        met = met.join(apart, "pivot", "left").where(
            F.col("component") != F.coalesce("apart", "pivot")
        )
    return met.select("item", "pivot")


def _all_pairs(opened: DataFrame) -> DataFrame:
    """Every pair of a bucket whose items are in different groups."""
    other = opened.select(
        F.col("bucket").alias("with"),
        F.col("item").alias("pivot"),
        F.col("component").alias("apart"),
    )
    return opened.join(
        other, (F.col("bucket") == F.col("with")) & (F.col("component") < F.col("apart"))
    ).select("item", "pivot")


def blocks(opened: DataFrame, size: int) -> DataFrame:
    """Crowded buckets as blocks ``(main, i, j, item, component, challenger)``.

    The items outside a bucket's main group challenge that group and each other. They meet
    once for each main group instead of once for each bucket, in blocks of bounded size: the
    challengers of block i are compared with all items of block j.
    """
    faced = materialize(
        opened.groupBy("main", "item", "component")
        .agg(F.lit(1).alias("seen"))
        .withColumn("challenger", F.col("component") != F.col("main"))
    )
    count = faced.groupBy(F.col("main").alias("of"), F.xxhash64("main").alias("spread")).agg(
        F.ceil(F.count_if("challenger") / size).alias("rows"),
        F.ceil(F.count("*") / size).alias("columns"),
    )
    sized = faced.join(count, F.col("main") == F.col("of"))
    place = F.xxhash64("item")
    challengers = sized.where("challenger").select(
        "main",
        F.pmod(place, "rows").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"),
        "item",
        "component",
        F.lit(True).alias("challenger"),
    )
    faced = sized.select(
        "main",
        F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"),
        F.pmod(place, "columns").alias("j"),
        "item",
        "component",
        F.lit(False).alias("challenger"),
    )
    return challengers.union(faced)


def linked_groups(
    entries: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    verify_blocks: Callable[[DataFrame], DataFrame] | None = None,
    block: int = BLOCK,
) -> DataFrame:
    """``(node, component)`` of the items that verified links join into groups.

    ``entries`` holds ``(bucket bigint, item bigint)``, distinct. ``verify`` takes distinct
    pairs ``(a, b)`` with ``a < b`` and returns those that are links; ``verify_blocks`` does
    the same for the items of blocks (see ``blocks``) of ``block`` items on either side. Two items of a common bucket are
    compared unless links found before already connect them, so the groups are those that
    comparing all pairs would give.

    In crowded buckets (large groups of copies) items are first compared with a few members
    of their bucket only, which joins such groups in few rounds. What is open afterwards is
    compared in blocks, or pair by pair where the caller has no way to compare blocks.
    """
    sizes = entries.groupBy(F.col("bucket").alias("shared")).agg(F.count("*").alias("n"))
    shared, _, size = materialize_measured(sizes.where("n > 1").select("shared"))
    shared = shared.withColumnRenamed("shared", "bucket")
    entries = materialize(join_measured(entries, shared, size, "bucket", "left_semi"))
    links = groups = None
    for turn in range(PIVOT_ROUNDS + 1):
        opened = open_buckets(entries, groups)
        crowded, met = opened.where("crowded"), _all_pairs(opened.where("not crowded"))
        last = crowded.isEmpty()
        if not last and turn < PIVOT_ROUNDS:
            met = met.union(_pivot_pairs(crowded, groups, turn))
        elif not last and not verify_blocks:
            met = met.union(_all_pairs(crowded))
        pairs = met.where("item <> pivot").select(
            F.least("item", "pivot").alias("a"), F.greatest("item", "pivot").alias("b")
        )
        found = verify(pairs.distinct())
        if not last and turn == PIVOT_ROUNDS and verify_blocks:
            found = found.union(verify_blocks(blocks(crowded, block)))
        found, new, _ = materialize_measured(found)
        if new or links is None:
            links = found if links is None else links.union(found)
            groups = materialize(connected_components(links))
        if last:
            break
        entries = crowded.select("bucket", "item")
    return groups
