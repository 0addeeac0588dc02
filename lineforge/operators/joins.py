"""Materialized side tables and joins against a side whose size is measured first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lineforge.session import work_dir

# Largest side (estimated bytes) that is shipped to every executor.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Estimated in-memory bytes of one row: strings by length, other columns 8 bytes."""
    size = F.lit(16)
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            size = size + F.coalesce(F.length(F.col(f"`{f.name}`")), F.lit(0)) + F.lit(8)
        else:
            size = size + F.lit(8)
    return size.cast("bigint")


def materialize_measured(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Returns the re-read table with its row count and estimated size, both observed while
    the table is written (no extra pass). The written table cuts the lineage: it survives
    the loss of executors, and later actions read it instead of recomputing its plan.
    """
    spark = df.sparkSession
    path = work_dir(spark, "tmp/table")
    stats = Observation("materialized")
    observed = df.observe(
        stats, F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")
    )
    observed.write.mode("errorifexists").parquet(path)
    metrics = stats.get
    table = spark.read.schema(df.schema).parquet(path)
    return table, int(metrics.get("rows") or 0), int(metrics.get("bytes") or 0)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and return the re-read table."""
    return materialize_measured(df)[0]


def join_measured(
    big: DataFrame,
    side: DataFrame,
    side_bytes: int,
    on: str | Sequence[str],
    how: str = "inner",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Join ``big`` to an already materialized side table of measured size."""
    if side_bytes <= broadcast_limit:
        side = F.broadcast(side)
    return big.join(side, on=on, how=how)


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Join ``big`` to a per-key side table, broadcasting the side only when it is small.

    The side table is materialized and measured in one pass. Under the limit it is
    broadcast, so ``big`` is joined where it lies with no shuffle and no skew. Over the limit
    the join is left to a shuffle join, where adaptive execution splits skewed keys.
    """
    side, _, size = materialize_measured(small)
    return join_measured(big, side, size, on, how, broadcast_limit)
