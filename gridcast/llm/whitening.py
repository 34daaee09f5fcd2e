"""Whitens embeddings: projects them on their leading principal components at unit variance.

The covariance is summed up in the tasks, already centred. Its leading eigenpairs come from
three steps that only touch a matrix as wide as the vectors: Householder reflections make it
tridiagonal, bisection on Sturm counts finds the largest eigenvalues, and inverse iteration
their vectors, kept orthogonal within clusters of close eigenvalues.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import materialise

#: Components with a smaller share of the variance than this are rounding noise.
LEAST_SHARE = 1e-12
#: Eigenvalues closer than this share of the matrix norm have their vectors orthogonalised together.
CLUSTER_GAP = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and unit reflectors of a symmetric matrix's tridiagonal form."""
    a = matrix.astype(np.float64).copy()
    n, reflectors = len(a), []
    for k in range(n - 2):
        v = np.zeros(n)
        v[k + 1 :] = a[k + 1 :, k]
        v[k + 1] += np.copysign(np.linalg.norm(v), v[k + 1])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            p = a @ v
            q = p - (v @ p) * v
            a -= 2 * (np.outer(v, q) + np.outer(q, v))
        reflectors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def count_below(diagonal: np.ndarray, side: np.ndarray, x: float) -> int:
    """Sturm count: eigenvalues of the tridiagonal matrix smaller than ``x``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    count, q = 0, 1.0
    for d, e2 in zip(diagonal.tolist(), [0.0, *(side**2).tolist()]):
        q = d - x - e2 / q
        if abs(q) < tiny:
            q = -tiny
        count += q < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> list[float]:
    """The ``k`` largest eigenvalues, falling, each bisected until no double lies between its bounds."""
    reach = np.zeros(len(diagonal))
    reach[:-1] += np.abs(side)
    reach[1:] += np.abs(side)
    bottom, top = float((diagonal - reach).min()), float((diagonal + reach).max())
    margin = np.finfo(float).eps * len(diagonal) * max(abs(bottom), abs(top)) + np.finfo(float).tiny
    values = []
    for rank in range(k):
        low, high = bottom - margin, top + margin
        while low < (middle := (low + high) / 2) < high:
            if count_below(diagonal, side, middle) <= len(diagonal) - 1 - rank:
                low = middle
            else:
                high = middle
        values.append(low)
    return values


def _eigenvector(diagonal: np.ndarray, side: np.ndarray, value: float, close: list[np.ndarray], seed: int) -> np.ndarray:
    """Unit vector of ``value`` by inverse iteration, orthogonal to the ``close`` ones."""
    n = len(diagonal)
    scale = max(np.abs(diagonal).max(), np.abs(side).max(initial=0.0))
    # Solving with the eigenvalue itself would divide by zero; a shift by a few roundings does not turn the vector.
    shifted = np.diag(diagonal - value) + np.diag(side, 1) + np.diag(side, -1)
    shifted[np.diag_indices(n)] += 4 * np.finfo(float).eps * scale * (1 + len(close))
    vector = np.random.default_rng(seed).normal(size=n)
    for _ in range(5):
        for _ in range(2):
            for other in close:
                vector = vector - (other @ vector) * other
        try:
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
        except np.linalg.LinAlgError:  # the shift met the eigenvalue itself
            shifted[np.diag_indices(n)] += 4 * np.finfo(float).eps * scale
        vector /= np.linalg.norm(vector)
    for other in close:
        vector = vector - (other @ vector) * other
    return vector / np.linalg.norm(vector)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, side, reflectors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, side, k)
    norm = max(np.abs(diagonal).max(), np.abs(side).max(initial=0.0))
    vectors: list[np.ndarray] = []
    first = 0  # of the current cluster
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER_GAP * norm:
            first = i
        vectors.append(_eigenvector(diagonal, side, value, vectors[first:], i))
    columns = np.stack(vectors, axis=1)
    for v in reversed(reflectors):
        columns -= 2 * np.outer(v, v @ columns)
    return np.array(values), columns


def _scatter_rows(centre: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Upper triangle of the summed outer products of one task's centred rows."""
    width = len(centre)
    total = np.zeros((width, width))
    for batch in batches:
        rows = _matrix(batch.column(0), width) - centre
        total += rows.T @ rows
    i, j = np.triu_indices(width)
    yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], names=["i", "j", "s"])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def centred_covariance(rows: DataFrame, centre: np.ndarray, n: int) -> np.ndarray:
    """Covariance (divisor ``n``) of the vectors in the only column of ``rows`` around ``centre``."""
    cells = rows.mapInArrow(partial(_scatter_rows, centre), "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s"))
    matrix = np.zeros((len(centre), len(centre)))
    for i, j, s in cells.collect():
        matrix[i, j] = matrix[j, i] = s / n
    return matrix


class Whitening:
    """Projection of integer vectors with sums ``sums`` over ``n`` rows on unit-variance components."""

    def __init__(self, n: int, sums: list[int], values: np.ndarray, components: np.ndarray, trace: float):
        self.n, self.sums = n, np.array(sums, dtype=object)
        self.mean = np.array([float(s) / n for s in sums])
        self.projection = components / np.sqrt(values)
        self.explained = values / trace
        self.identity_error = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.projection

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Exact squared distance of each ``n`` times vector from the sums."""
        gaps = self.n * vectors.astype(object) - self.sums
        return (gaps * gaps).sum(axis=1).tolist()


def _projected(model: Whitening, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = model.project(_matrix(batch.column(0), len(model.mean)))
        yield pa.RecordBatch.from_arrays([pa.array(rows.tolist(), pa.list_(pa.float64()))], names=["w"])


def fit_whitening(distinct: DataFrame, width: int, k: int) -> Whitening | None:
    """Whitening of the vectors (``x``, long arrays of length ``width``) of a stored table; None without variance."""
    rows = distinct.where(F.size("x") == width).select("x")
    exact = F.sum(F.col("value").cast("decimal(20,0)"))
    sums = rows.select(F.posexplode("x").alias("pos", "value")).groupBy("pos").agg(exact.alias("s"), F.count("*").alias("n")).collect()
    sums.sort(key=lambda r: r["pos"])
    n, totals = sums[0]["n"], [int(r["s"]) for r in sums]
    covariance = centred_covariance(rows, np.array([float(s) / n for s in totals]), n)
    trace = float(np.trace(covariance))
    if trace <= 0:
        return None
    values, components = leading_components(covariance, min(k, width))
    real = values > LEAST_SHARE * trace
    model = Whitening(n, totals, values[real], components[:, real], trace)
    white = rows.mapInArrow(partial(_projected, model), "w array<double>")
    means = white.select(F.posexplode("w").alias("pos", "value")).groupBy("pos").agg(F.avg("value").alias("m")).collect()
    centre = np.array([r["m"] for r in sorted(means, key=lambda r: r["pos"])])
    model.identity_error = float(np.abs(centred_covariance(white, centre, n) - np.eye(len(centre))).max())
    return model


COLUMNS = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _whitened(models: dict[int, Whitening], names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int32(), pa.int64(), pa.decimal128(38, 0), pa.float64(), pa.float64(), pa.float64()]
    for batch in batches:
        sizes = np.array(batch.column(1).value_lengths())
        for width, model in models.items():
            at = np.flatnonzero(sizes == width)
            if not len(at):
                continue
            part = batch.take(pa.array(at))
            vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            white = model.project(vectors.astype(np.float64))
            k = white.shape[1]
            deviations = [Decimal(d) if d < 10**38 else None for d in model.deviations(vectors)]
            columns = [
                np.tile(np.arange(1, k + 1), len(at)),
                np.full(len(at) * k, model.n),
                [d for d in deviations for _ in range(k)],
                white.ravel(),
                np.tile(model.explained, len(at)),
                np.full(len(at) * k, model.identity_error),
            ]
            ids = part.column(0).take(pa.array(np.repeat(np.arange(len(at)), k)))
            yield pa.RecordBatch.from_arrays([ids, *[pa.array(c, kind) for c, kind in zip(columns, kinds)]], names=names)


def whiten(vectors: DataFrame, scale: int = 256, k: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Up to ``k`` rows per usable input row: its coordinate on each leading component, at unit variance.

    Entries are first brought to whole steps of ``1 / scale`` (rounded down; beyond the range of a
    long they stay at its end), and each distinct vector of steps is fitted on once, so copies have
    no weight. Columns: ``id_col``, ``component`` (from 1, by falling variance), ``n`` (vectors fitted
    on), ``deviation`` (exact squared distance of ``n`` times the vector from the vectors' sum, null
    from 39 digits on), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest entry of the whitened covariance minus the identity).

    Rows whose vector is null or empty or holds a null or non-finite entry are left out. Vectors of
    different length are fitted apart. Components without variance do not exist, so equal vectors alone
    give no rows. Null and repeated ids are kept as they are, and other columns are ignored.
    """
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(id_col), F.col(vector_col).cast("array<double>").alias("vector")).where(finite & (F.size("vector") > 0))
    rows = rows.select(id_col, F.transform("vector", lambda c: F.floor(scale * c).cast("long")).alias("x"))
    distinct = materialise(rows.select("x").distinct(), "distinct_vectors")
    widths = [r[0] for r in distinct.select(F.size("x")).distinct().collect()]
    models = {width: model for width in sorted(widths) if (model := fit_whitening(distinct, width, k)) is not None}
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return rows.mapInArrow(partial(_whitened, models, names), f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, {COLUMNS}")
