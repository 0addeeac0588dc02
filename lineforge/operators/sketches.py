"""Frequent items in bounded memory (Misra-Gries summaries, merged across partitions).

Each partition keeps at most ``capacity`` counters. When a new batch of counts pushes the
summary past that size, the (capacity+1)-th largest count is subtracted from every counter
and counters at or below zero are dropped. A summary over ``n`` items undercounts any item
by at most ``n / (capacity + 1)``. Summing the per-partition summaries per item (one small
shuffle of at most ``capacity`` rows per partition) keeps that bound for the whole input:
``c(t) - N/(capacity+1) <= estimate <= c(t)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, count long"


def _summaries(capacity: int, column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts(dropna=False)
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame(
            {"item": summary.index.astype(object), "count": summary.values.astype("int64")}
        )

    return run


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items making up at least ``support`` of all rows, with estimated counts.

    Every item with count >= ``support * N`` is reported and none with count below
    ``(support - error) * N``; each estimate is within ``error * N / 2`` of the truth.
    Returns ``item, approx_count``. Memory per task is bounded by the summary capacity and
    the Arrow batch size, whatever the number of distinct items.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    # Undercount bound N/(capacity+1) <= error*N/2.
    capacity = int(2.0 / error) + 1
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summaries(capacity, column), SUMMARY_SCHEMA
    )
    merged = summaries.groupBy("item").agg(F.sum("count").alias("estimate"))
    total = df.select(F.count(F.lit(1))).scalar()
    # An item with true count c has an estimate in [c - slack, c]: keep every estimate that
    # may belong to an item at the threshold and report the middle of its range.
    slack = total / F.lit(capacity + 1)
    return merged.where(F.col("estimate") >= F.lit(support) * total - slack).select(
        F.col("item"), (F.col("estimate") + F.floor(slack / 2)).cast("bigint").alias("approx_count")
    )
