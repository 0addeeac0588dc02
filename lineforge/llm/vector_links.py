"""Near-duplicate embeddings: int8 tile products with error bounds, exact where it matters."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.llm.components import connected_components
from lineforge.operators.joins import materialize, materialize_measured

# Vectors in a tile; a task holds the products of two tiles.
TILE = 2048
# Room for the rounding of double arithmetic in the error bounds.
_SLACK = 1e-9
# Pairs computed in full precision at a time.
_EXACT_PAIRS = 1 << 16


class Quantised(NamedTuple):
    """Unit vectors as int8 levels, the step of each vector and the length of what is lost."""

    levels: np.ndarray
    step: np.ndarray
    lost: np.ndarray


def quantise(unit: np.ndarray) -> Quantised:
    step = np.abs(unit).max(axis=1) / 127
    step[step == 0] = 1
    levels = np.rint(unit / step[:, None])
    lost = np.linalg.norm(unit - levels * step[:, None], axis=1)
    return Quantised(levels.astype(np.int8), step, lost)


def bounded_links(left: Quantised, right: Quantised, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Boolean matrices of the pairs whose cosine is surely at least ``threshold``, and of those
    for which the levels leave it open.

    With ``x = s q + e`` the cosine differs from ``s s' (q . q')`` by at most
    ``|e| (|x'| + |e'|) + |e'| (|x| + |e|)``. Products of int8 levels are sums of whole numbers
    below 2**24, so single precision holds them exactly for up to 1,000 components; wider
    vectors use double precision. The same two vectors therefore always give the same answer.
    """
    (p, step_p, lost_p), (q, step_q, lost_q) = left, right
    kind = np.float32 if p.shape[1] <= 1000 else np.float64
    near = (p.astype(kind) @ q.astype(kind).T) * step_p[:, None] * step_q
    bound = lost_p[:, None] * (1 + lost_q) + lost_q * (1 + lost_p[:, None]) + _SLACK
    sure = near - bound >= threshold
    return sure, ~sure & (near + bound >= threshold)


def exact_links(left: np.ndarray, right: np.ndarray, pairs: np.ndarray, threshold: float) -> np.ndarray:
    """Those of the ``pairs`` (a boolean matrix) whose cosine in double precision reaches
    ``threshold``; ``left`` and ``right`` hold unit vectors."""
    links = np.zeros_like(pairs)
    rows, columns = np.nonzero(pairs)
    for i in range(0, len(rows), _EXACT_PAIRS):
        r, c = rows[i : i + _EXACT_PAIRS], columns[i : i + _EXACT_PAIRS]
        links[r, c] = np.einsum("ij,ij->i", left[r], right[c]) >= threshold
    return links


def _roots(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> Iterator[tuple]:
    """``(id, root id)`` for all linked vectors, the root being one vector of their group."""
    open_rows = links.any(axis=1)
    while open_rows.any():
        first = int(open_rows.argmax())
        front = np.array([first])
        seen_columns = np.zeros(len(columns), bool)
        while len(front):
            open_rows[front] = False
            for r in front:
                yield rows[r], rows[first]
            reached = links[front].any(axis=0) & ~seen_columns
            seen_columns |= reached
            front = np.flatnonzero(links[:, reached].any(axis=1) & open_rows)
        for c in np.flatnonzero(seen_columns):
            yield columns[c], rows[first]


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector with a 128-bit key that equal ones share, its unit vector and its levels.

    Vectors that can't link with any have a null key.
    """
    for batch in batches:
        vectors = batch["embedding"]
        sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
        values = vectors.flatten().to_numpy(zero_copy_only=False)  # null components become NaN
        starts = np.cumsum(sizes) - sizes
        found: dict[str, list] = {c: [None] * len(sizes) for c in ("key", "step", "lost", "levels", "unit")}
        for width in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == width)
            data = values[starts[rows][:, None] + np.arange(width)].astype(np.float64)
            top = np.abs(data).max(axis=1)  # NaN if any component is
            usable = np.isfinite(top) & (top > 0)
            # Scaling by the largest component keeps squares of very large and small ones finite.
            rows, data = rows[usable], data[usable] / top[usable, None] + 0.0
            unit = data / np.linalg.norm(data, axis=1, keepdims=True)
            levels, step, lost = quantise(unit)
            for i, row in enumerate(rows):
                found["key"][row] = xxhash.xxh3_128_digest(data[i].tobytes())
                found["step"][row], found["lost"][row] = step[i], lost[i]
                found["levels"][row], found["unit"][row] = levels[i].tobytes(), unit[i].tobytes()
        kinds = {"step": pa.float64(), "lost": pa.float64()}
        columns = [pa.array(found[c], kinds.get(c, pa.binary())) for c in found]
        yield pa.RecordBatch.from_arrays([batch["vec_id"], *columns], ["vec_id", *found])


_PREPARED = "vec_id bigint, key binary, step double, lost double, levels binary, unit binary"


def _matrix(rows: pd.Series, kind: type) -> np.ndarray:
    """Packed vectors as the rows of a matrix; shorter ones end in zeros."""
    rows = [np.frombuffer(row, kind) for row in rows]
    data = np.zeros((len(rows), max(map(len, rows), default=0)), kind)
    for target, row in zip(data, rows, strict=True):
        target[: len(row)] = row
    return data


def _tile(group: pd.DataFrame) -> pd.DataFrame:
    """The vectors of a block as one row."""
    packed = {c: [group[c].to_numpy().tobytes()] for c in ("item", "weight", "step", "lost")}
    levels = _matrix(group["levels"], np.int8).tobytes()
    return pd.DataFrame({"block": group["block"].iloc[:1].to_numpy(), **packed, "levels": [levels]})


_TILE = "block bigint, item binary, weight binary, step binary, lost binary, levels binary"


def _same_width(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    return left, right


class _Side(NamedTuple):
    item: np.ndarray
    weight: np.ndarray


def _summed(links: np.ndarray, left: _Side, right: _Side, same: bool) -> dict[str, list]:
    """A count of links and one edge for every linked vector; ``same`` if both sides are one tile."""
    counts = dict(zip(left.item.tolist(), (links @ right.weight).tolist(), strict=True))
    if not same:
        counts |= dict(zip(right.item.tolist(), (left.weight @ links).tolist(), strict=True))
    pairs = dict(_roots(links, left.item, right.item))
    return {"item": list(pairs), "n": [counts[k] for k in pairs], "root": list(pairs.values())}


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides, levels = [], []
                for end in ("", "_b"):
                    items, weights = (np.frombuffer(row[c + end], np.int64) for c in ("item", "weight"))
                    sides.append(_Side(items, weights))
                    levels.append(np.frombuffer(row[f"levels{end}"], np.int8).reshape(len(items), -1))
                quantised = [
                    Quantised(m, *(np.frombuffer(row[c + end], np.float64) for c in ("step", "lost")))
                    for m, end in zip(_same_width(*levels), ("", "_b"), strict=True)
                ]
                sure, unsure = bounded_links(*quantised, threshold)
                same = row["block"] == row["block_b"]
                if same:
                    np.fill_diagonal(sure, False)
                    np.fill_diagonal(unsure, False)
                found = _summed(sure, *sides, same)
                unsure_items = [
                    side.item[unsure.any(axis=axis)].tolist() for side, axis in zip(sides, (1, 0), strict=True)
                ]
                linked, left, right = len(found["item"]), *map(len, unsure_items)
                more = left + right
                columns = {
                    "item": found["item"] + unsure_items[0] + unsure_items[1],
                    "n": found["n"] + [None] * more,
                    "root": found["root"] + [None] * more,
                    "i": [row["block"]] * (linked + more),
                    "j": [row["block_b"]] * (linked + more),
                }
                on_left = [None] * linked + [True] * left + [False] * right
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns.values()), pa.array(on_left, pa.bool_())],
                    [*columns, "on_left"],
                )

    return compare


def _settle(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Decides the open pairs of two tiles from the full vectors that take part in them."""

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        on_left = group["on_left"].astype(bool)
        ends = [group[on_left], group[~on_left]]
        levels = _same_width(*(_matrix(end["levels"], np.int8) for end in ends))
        units = _same_width(*(_matrix(end["unit"], np.float64) for end in ends))
        quantised = [
            Quantised(m, end["step"].to_numpy(), end["lost"].to_numpy())
            for m, end in zip(levels, ends, strict=True)
        ]
        left, right = (_Side(end["item"].to_numpy(), end["weight"].to_numpy()) for end in ends)
        _, unsure = bounded_links(*quantised, threshold)
        unsure &= left.item[:, None] != right.item
        same = group["i"].iloc[0] == group["j"].iloc[0]
        links = exact_links(*units, unsure, threshold)
        return pd.DataFrame(_summed(links, left, right, same), dtype="int64")

    return settle


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``threshold``.

    ``vectors`` needs ``vec_id`` (bigint) and ``embedding`` (array of numbers); other columns
    are not read. Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` that links reach, itself included)
    and ``kept`` (``vec_id = component_id``).

    Null, empty and zero vectors and those with null or non-finite components link with
    nothing. A shorter vector counts as ending in zeros. Rows without ``vec_id`` are left out;
    repeated rows count as further copies of their vector.

    Equal vectors are one item with a weight. Every pair of tiles meets once as int8 levels, and
    a task sends on a count and one edge for each linked vector, however many pairs are linked.
    Full vectors are fetched only for those that are in a pair too close to the threshold to tell,
    once for each pair of tiles, never for each pair of vectors.
    """
    prepared = materialize(
        vectors.where("vec_id is not null")
        .select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
        .mapInArrow(_prepare, _PREPARED)
    )
    distinct, count, _ = materialize_measured(
        prepared.where("key is not null")
        .groupBy("key")
        .agg(
            F.min_by(F.struct("vec_id", "step", "lost", "levels", "unit"), "vec_id").alias("first"),
            F.count("*").alias("weight"),
        )
        .select("key", "weight", "first.*")
        .withColumnRenamed("vec_id", "item")
    )
    total = max(1, -(-count // TILE))
    tiles = materialize(
        distinct.select(
            "item", "weight", "step", "lost", "levels", F.pmod(F.xxhash64("item"), F.lit(total)).alias("block")
        )
        .groupBy("block")
        .applyInPandas(_tile, _TILE)
    )
    # Round the circle, every tile meets the half of the tiles that follow it.
    ahead = F.sequence(F.lit(0), F.lit(total // 2))
    meets = tiles.withColumn("ahead", F.explode(ahead)).where(
        (F.col("ahead") * 2 != total) | (F.col("block") * 2 < total)
    )
    meets = meets.withColumn("with", F.pmod(F.col("block") + F.col("ahead"), F.lit(total)))
    other = tiles.select(*(F.col(c).alias(f"{c}_b") for c in tiles.columns))
    found = materialize(
        meets.join(other, F.col("with") == F.col("block_b"))
        .drop("ahead", "with")
        .mapInArrow(_compare(threshold), "item bigint, n bigint, root bigint, i bigint, j bigint, on_left boolean")
    )
    settled = (
        found.where("root is null")
        .select("item", "i", "j", "on_left")
        .join(distinct.select("item", "weight", "step", "lost", "levels", "unit"), "item")
        .groupBy("i", "j")
        .applyInPandas(_settle(threshold), "item bigint, n bigint, root bigint")
    )
    links = materialize(found.where("root is not null").select("item", "n", "root").union(settled))
    groups = connected_components(links.select(F.col("item").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("item").agg(F.sum("n").alias("n"))
    items = distinct.select("key", "item", "weight").join(counts, "item", "left").join(
        groups, F.col("item") == F.col("node"), "left"
    )
    items = materialize(
        items.select(
            "key",
            (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "item").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return prepared.select("vec_id", "key").join(items, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
