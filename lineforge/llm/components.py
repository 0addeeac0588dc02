"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lineforge.session import work_dir


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each Arrow batch by one edge from every node to its least node."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while (up := parent.get(top, top)) != top:
                top = up
            while (up := parent.get(x, x)) != top:
                parent[x] = top
                x = up
            return top

        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        nodes = list(parent)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array(map(root, nodes), pa.int64())], ["a", "b"]
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``, bigint).

    ``component`` is the smallest node reachable. Edges with a null end and loops are ignored;
    nodes without another edge are then absent. In every round each node hands its least
    neighbour to all its neighbours, which halves the length of paths; the edges never
    outnumber twice those of the round before, and each round is stored, so that lost
    executors cost no more than one round. The least neighbours are grouped by an extra key:
    they then get an exchange of their own, and adaptive execution can split the edges of a
    node with very many neighbours.
    """
    spark = edges.sparkSession

    def stored(table: DataFrame) -> DataFrame:
        path = work_dir(spark, "tmp/components")
        table.where("a <> b").distinct().write.parquet(path)
        return spark.read.schema("a bigint, b bigint").parquet(path)

    ends = edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a <> b")
    current = stored(ends.mapInArrow(_local_stars, "a bigint, b bigint"))
    while not current.isEmpty():
        both = current.union(current.select("b", "a"))
        least = (
            both.groupBy("a", F.xxhash64("a").alias("spread"))
            .agg(F.least("a", F.min("b")).alias("low"))
            .select(F.col("a").alias("node"), "low")
        )
        handed = both.join(least, both.a == least.node).select("a", "b", "low")
        # An edge is new if it leads past a node that was not yet the least of its neighbours.
        new = F.sum(((F.col("low") != F.col("a")) & (F.col("low") != F.col("b"))).cast("bigint"))
        seen = Observation("components")
        handed = handed.observe(seen, new.alias("new"))
        ends = F.array(*(F.struct(F.col(x).alias("a"), F.col("low").alias("b")) for x in "ab"))
        current = stored(handed.select(F.inline(ends)))
        if not seen.get["new"]:
            break
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.union(roots)
