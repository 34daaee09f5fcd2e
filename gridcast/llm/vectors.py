"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are sorted by their grid cells on the leading principal axes and the sequence
is cut into blocks. Block pairs whose bounding boxes lie further apart than the radius
cannot hold a pair and are skipped; the others are joined by halving both sequences again
and again, with the same test, down to small matrices of cosines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.tables import materialise

#: Vectors that the principal axes are fitted on; the axes only decide what can be skipped.
AXES_SAMPLE = 10_000
AXES = 8
BLOCK_ROWS, LEAF_ROWS = 2048, 256


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal leading axes (columns) of unit vectors."""
    centred = vectors - vectors.mean(axis=0)
    _, axes = np.linalg.eigh(centred.T @ centred)
    return np.ascontiguousarray(axes[:, ::-1][:, :AXES])


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    rows = vectors.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _boxes_apart(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> float:
    gap = np.maximum(0, np.maximum(low - other_high, other_low - high))
    return float(np.sqrt((gap**2).sum()))


class _Forest:
    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)


class BlockJoin:
    """Joins two blocks of unit vectors in grid order (or one block with itself)."""

    def __init__(self, sides: list[np.ndarray], copies: list[np.ndarray], axes: np.ndarray, cosine: float):
        self.same = len(sides) == 1
        self.links = [np.zeros(len(side), dtype=np.int64) for side in sides]
        self.offset = 0 if self.same else len(sides[0])
        self.forest = _Forest(sum(map(len, sides)))
        self.sides, self.copies = (sides[0], sides[-1]), (copies[0], copies[-1])
        self.places = tuple(side @ axes for side in self.sides)
        self.cosine, self.radius = cosine, math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9

    def run(self) -> None:
        self._join(0, len(self.sides[0]), 0, len(self.sides[1]))

    def _join(self, a: int, b: int, c: int, d: int) -> None:
        if a >= b or c >= d or self.same and c < a:
            return
        p, q = self.places[0][a:b], self.places[1][c:d]
        if _boxes_apart(p.min(axis=0), p.max(axis=0), q.min(axis=0), q.max(axis=0)) > self.radius:
            return
        if max(b - a, d - c) <= LEAF_ROWS:
            self._leaf(a, b, c, d)
            return
        m, n = (a + b + 1) // 2, (c + d + 1) // 2
        for first in ((a, m), (m, b)):
            for second in ((c, n), (n, d)):
                self._join(*first, *second)

    def _leaf(self, a: int, b: int, c: int, d: int) -> None:
        linked = self.sides[0][a:b] @ self.sides[1][c:d].T >= self.cosine
        mirrored = self.same and a == c
        if mirrored:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        self.links[0][a:b] += linked @ self.copies[1][c:d]
        if not mirrored:
            self.links[-1][c:d] += self.copies[0][a:b] @ linked
        # Spread the smallest row number over the linked rows and columns until nothing changes.
        rows, columns = np.arange(a, b), np.full(d - c, b)
        while True:
            new_columns = np.minimum(columns, np.where(linked, rows[:, None], b).min(axis=0))
            new_rows = np.minimum(rows, np.where(linked, new_columns, b).min(axis=1))
            if (new_rows == rows).all() and (new_columns == columns).all():
                break
            rows, columns = new_rows, new_columns
        for i in np.flatnonzero(rows != np.arange(a, b)).tolist():
            self.forest.join(int(rows[i]), a + i)
        for j in np.flatnonzero(columns < b).tolist():
            self.forest.join(int(columns[j]), self.offset + c + j)


def _grid_cells(axes: dict[int, np.ndarray], radius: float, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the grid cell of each vector on the leading axes, cells as wide as the radius."""
    for frame in frames:
        cells = [np.floor(v / np.linalg.norm(v) @ axes[len(v)] / radius).astype(int).tolist() for v in (x.astype(float) for x in frame["vector"])]
        yield frame.assign(cell=cells)[["grp", "node", "copies", "vector", "cell"]]


BLOCK_COLUMNS = "block long, grp string, low array<double>, high array<double>, nodes binary, copies binary, vectors binary"


def _cut_blocks(axes: dict[int, np.ndarray], frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of one partition's sorted rows, each of one group and with its bounding box."""
    number = 0
    for frame in frames:
        for _, rows in frame.groupby("grp", sort=False):
            for start in range(0, len(rows), BLOCK_ROWS):
                part = rows.iloc[start : start + BLOCK_ROWS]
                vectors = np.stack(part["vector"].to_numpy()).astype("<f4")
                places = unit_rows(vectors) @ axes[vectors.shape[1]]
                first = part.iloc[0]
                number += 1
                block = {
                    "block": (int(first["part"]) << 32) + number,
                    "grp": first["grp"],
                    "low": places.min(axis=0).tolist(),
                    "high": places.max(axis=0).tolist(),
                    "nodes": part["node"].to_numpy("<i8").tobytes(),
                    "copies": part["copies"].to_numpy("<i8").tobytes(),
                    "vectors": vectors.tobytes(),
                }
                yield pd.DataFrame([block])


def _join_blocks(axes: dict[int, np.ndarray], cosine: float, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per vector its number of links found in a block pair, and the vector it hangs on there."""
    for frame in frames:
        for pair in frame.itertuples():
            sides = ["l"] if pair.l_block == pair.r_block else ["l", "r"]
            nodes = [np.frombuffer(getattr(pair, f"{s}_nodes"), dtype="<i8") for s in sides]
            copies = [np.frombuffer(getattr(pair, f"{s}_copies"), dtype="<i8") for s in sides]
            vectors = [unit_rows(np.frombuffer(getattr(pair, f"{s}_vectors"), dtype="<f4").reshape(len(n), -1)) for s, n in zip(sides, nodes)]
            join = BlockJoin(vectors, copies, axes[vectors[0].shape[1]], cosine)
            join.run()
            links, all_nodes = np.concatenate(join.links), np.concatenate(nodes)
            roots = np.array([join.forest.root(i) for i in range(len(all_nodes))])
            found = links > 0
            yield pd.DataFrame({"node": all_nodes[found], "links": links[found], "root": all_nodes[roots[found]]})


def near_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links between vectors of equal label whose cosine is ``cosine`` or more.

    One row per input row: ``id_col`` (long), ``n_links`` (other rows linked directly) and
    ``component_id`` (smallest id reachable through links, its own included). Vectors that are
    null, empty or zero, hold a null or non-finite component, or have no label link with
    nothing; neither do vectors of different length. Equal vectors are compared once, however
    often they occur. Ids are unique and not null; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector"), F.col(label_col).cast("string").alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("grp", F.when(usable, F.concat_ws("/", F.size("vector").cast("string"), "label")))
    distinct = materialise(
        rows.where("grp IS NOT NULL").groupBy("grp", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors"
    )

    axes: dict[int, np.ndarray] = {}
    for (size,) in distinct.select(F.size("vector")).distinct().collect():
        sample = distinct.where(F.size("vector") == size).orderBy(F.xxhash64("node")).limit(AXES_SAMPLE)
        axes[size] = principal_axes(unit_rows(np.array([r["vector"] for r in sample.select("vector").collect()])))

    radius = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    in_order = materialise(distinct.mapInPandas(partial(_grid_cells, axes, radius), "grp string, node long, copies long, vector array<float>, cell array<int>"), "cells")
    n_parts = max(1, in_order.count() // (4 * BLOCK_ROWS))
    # Equal cells are told apart by a hash, so that one crowded cell can span many tasks.
    order = ["grp", "cell", F.xxhash64("node")]
    sorted_rows = in_order.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    blocks = materialise(sorted_rows.drop("cell").mapInPandas(partial(_cut_blocks, axes), BLOCK_COLUMNS), "blocks")

    boxes = blocks.select("block", "grp", "low", "high")
    l, r = (boxes.select("grp", *[F.col(c).alias(f"{side}_{c}") for c in ("block", "low", "high")]) for side in "lr")
    gap = "aggregate(zip_with(zip_with(l_low, r_high, (x, y) -> x - y), zip_with(r_low, l_high, (x, y) -> x - y), (x, y) -> pow(greatest(x, y, 0D), 2)), 0D, (s, x) -> s + x)"
    pairs = materialise(l.join(r, "grp").where("l_block <= r_block").where(F.expr(gap) <= radius**2).select("l_block", "r_block"), "block_pairs")
    for side in "lr":
        pairs = pairs.join(blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in ("block", "nodes", "copies", "vectors")]), f"{side}_block")
    n_pairs = pairs.count()
    found = materialise(
        pairs.repartition(max(1, n_pairs // 4), "l_block", "r_block").mapInPandas(partial(_join_blocks, axes, cosine), "node long, links long, root long"), "vector_links"
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
    per_vector = counted.select(
        "grp", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")
    )
    return rows.join(per_vector, ["grp", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
