"""Exact top-k search by inner product, accumulated term at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineforge.llm.vectors import blocks, unpack
from lineforge.operators.joins import materialize, materialize_measured

QUERIES_PER_BLOCK = 256
CANDIDATES_PER_BLOCK = 4096


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all candidates for all queries, one term (component) after the other.

    A term's posting list holds the candidates with a weight for it; each query that has the
    term scatters its own weight times theirs into its dense row of scores.
    """
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        asking = np.flatnonzero(queries[:, term])
        posting = np.flatnonzero(candidates[:, term])
        weights = candidates[posting, term]
        for query in asking:
            if len(posting) == len(candidates):
                scores[query] += queries[query, term] * weights
            else:
                scores[query, posting] += queries[query, term] * weights
    return scores


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (asked, q), (ids, c) = (
                    unpack(*(row[f"{f}{side}"] for f in ("n", "width", "ids", "data")))
                    for side in ("_q", "")
                )
                scores = accumulate(q, c)
                query, vec, score = [], [], []
                for own, line in zip(asked, scores, strict=True):
                    valid = np.flatnonzero(ids != own)
                    line, others = line[valid], ids[valid]
                    if len(line) > k:  # all that reach the k-th score, then ties by id
                        least = np.partition(line, len(line) - k)[len(line) - k]
                        best = np.flatnonzero(line >= least)
                        line, others = line[best], others[best]
                    order = np.lexsort((others, -line))[:k]
                    query += [int(own)] * len(order)
                    vec += others[order].tolist()
                    score += line[order].tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (query, vec, score)],
                    ["query_id", "vec_id", "score"],
                )

    return search


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for every query.

    Both tables need ``vec_id`` (bigint, unique) and ``weights`` (array<bigint>). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank by smaller
    ``vec_id``, and a query never finds its own id. A component that one vector lacks counts
    as 0. Rows with a null id or with null weights take no part, repeated rows count once. Scores
    must fit 64 bits.

    Queries and candidates meet in blocks. The blocks of queries, which are small, travel to those
    of the candidates, so the tasks grow with the candidates and no side is sent whole to a
    task. Each block keeps its ``k`` best, which are then merged.
    """

    def packed(table: DataFrame, per_block: int) -> tuple[DataFrame, int]:
        rows = table.where("vec_id is not null and not exists(weights, w -> w is null)").select(
            F.col("vec_id").cast("bigint"), F.col("weights").cast("array<bigint>")
        )
        rows, count, _ = materialize_measured(rows.dropDuplicates(["vec_id"]))
        return materialize(blocks(rows, count, per_block)), max(1, -(-count // per_block))

    asked, _ = packed(queries, QUERIES_PER_BLOCK)
    held, places = packed(candidates, CANDIDATES_PER_BLOCK)
    asked = asked.select(
        *(F.col(c).alias(f"{c}_q") for c in asked.columns),
        F.explode(F.sequence(*(F.lit(n).cast("bigint") for n in (0, places - 1)))).alias("block"),
    )
    # The blocks are few bytes but much work, so their number sets that of the tasks.
    met = held.repartition(places, "block").join(asked.repartition(places, "block"), "block")
    best = met.mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
