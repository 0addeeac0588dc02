"""Blocks of integer vectors for operators that compare many vectors at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: str = "embedding") -> Column:
    """True for vectors without null, infinite or NaN components; false for null vectors."""
    bad = F.exists(
        embedding,
        lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == F.lit(float("inf"))),
    )
    return F.coalesce(~bad, F.lit(False))


def _shortest(data: np.ndarray) -> np.dtype:
    """The shortest integer type that holds all values."""
    low, high = data.min(initial=0), data.max(initial=0)
    kinds = (np.int8, np.int16, np.int32, np.int64)
    return next(np.dtype(k) for k in kinds if np.iinfo(k).min <= low and high <= np.iinfo(k).max)


def blocks(vectors: DataFrame, rows: int, per_block: int) -> DataFrame:
    """One row ``(block, n, width, ids, data)`` for about ``per_block`` vectors each.

    ``vectors`` holds ``(vec_id bigint, weights array<bigint>)`` and about ``rows`` rows. The
    vectors of a block become a matrix of the shortest integers that hold it; shorter vectors end
    in zeros. Blocks are numbered from 0 without gaps, but some may be missing.
    """
    count = max(1, -(-rows // per_block))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        width = int(group["weights"].map(len).max())
        data = np.zeros((len(group), width), np.int64)
        for row, values in zip(data, group["weights"], strict=True):
            row[: len(values)] = values
        return pd.DataFrame(
            {
                "block": group["block"].iloc[:1].to_numpy(),
                "n": [len(group)],
                "width": [width],
                "ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                "data": [data.astype(_shortest(data)).tobytes()],
            }
        )

    block = F.pmod(F.xxhash64("vec_id"), F.lit(count))
    return (
        vectors.select("vec_id", "weights", block.alias("block"))
        .groupBy("block")
        .applyInPandas(pack, "block bigint, n bigint, width bigint, ids binary, data binary")
    )


def unpack(n: int, width: int, ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix, as 64-bit integers, of one row of ``blocks``."""
    kind = np.dtype(f"i{len(data) // (n * width) if width else 8}")
    return np.frombuffer(ids, np.int64), np.frombuffer(data, kind).reshape(n, width).astype(np.int64)
