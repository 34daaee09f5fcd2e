"""Whitened embeddings against a dense eigenvalue decomposition."""

import math

import numpy as np

from gridcast.llm import jobs, whitening


def test_eigenpairs_of_plain_clustered_and_degenerate_matrices():
    rng = np.random.default_rng(1)
    low_rank = rng.normal(size=(40, 3)) @ rng.normal(size=(3, 100))
    close = np.diag([3.0, 3.0 + 1e-12, 3.0, 1.0, 0.0])
    turn = np.linalg.qr(rng.normal(size=(5, 5)))[0]
    for matrix in (np.cov(rng.normal(size=(64, 500))), np.eye(5), close, turn @ close @ turn.T, np.array([[2.0]]), np.array([[2.0, 1], [1, 2]]), np.cov(low_rank)):
        k = min(4, len(matrix))
        values, vectors = whitening.leading_components(matrix, k)
        size = np.abs(matrix).max()
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-12 * size * len(matrix))
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * size * len(matrix)
        assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-12


def test_whitened_rows_equal_a_dense_decomposition(spark, scratch_dir):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(300, 12)) * np.linspace(1, 0.1, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]).astype(np.float32)
    usable = [p.tolist() for p in points] + [points[0].tolist()] * 40
    odd = [None, [], [float("nan")] * 12, [None] * 12, [float("-inf")] + [1.0] * 11]
    rows = list(enumerate([*usable, *odd]))
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, n int, x string")
    df.write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = {}
    for r in jobs.whitened_embeddings(spark, scratch_dir).collect():
        found[r["vec_id"], r["component"]] = r
    assert set(found) == {(i, c) for i in range(len(usable)) for c in range(1, 5)}

    x = [[math.floor(256 * float(np.float32(c))) for c in v] for v in usable]
    fit = np.array(sorted(set(map(tuple, x))), dtype=float)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    white = (np.array(x) - fit.mean(axis=0)) @ vectors / np.sqrt(values)
    share = values / np.trace(np.cov(fit.T, bias=True))
    for c in range(4):
        got = np.array([found[i, c + 1]["whitened"] for i in range(len(usable))])
        assert min(np.abs(got - white[:, c]).max(), np.abs(got + white[:, c]).max()) < 1e-9
        assert abs(found[0, c + 1]["explained"] - share[c]) < 1e-12
    for i, v in enumerate(x):
        assert found[i, 1]["deviation"] == sum((n * a - s) ** 2 for a, s in zip(v, sums)) and found[i, 1]["n"] == n
    assert found[0, 1]["identity_error"] < 1e-9


def test_vectors_without_variance_huge_entries_and_mixed_lengths(spark):
    def run(vectors):
        return whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()

    assert run([]) == [] and run([[1.0, 2.0]] * 5) == [] and run([None, [None]]) == []
    rows = run([[0.0, 1.0], [1.0, 0.0], [3.0, 1.0], [1.0], [2.0], [1e300], [-1e300]])
    assert sorted((r["vec_id"], r["component"], r["n"]) for r in rows) == [*[(i, c, 3) for i in range(3) for c in (1, 2)], *[(i, 1, 4) for i in range(3, 7)]]
    assert all(math.isfinite(r["whitened"]) for r in rows)
