"""Whitened vectors against a dense eigenvalue decomposition."""

import numpy as np
import pytest

from revisit.llm.whitening import embedding_whitening, leading_eigenpairs, whitened


def test_leading_eigenpairs_of_matrices():
    rng = np.random.default_rng(1)
    for size, count in ((3, 3), (40, 5), (300, 16), (120, 1)):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        values = np.sort(rng.gamma(0.5, 10, size))[::-1]
        values[1] = values[0]
        matrix = (turn * values) @ turn.T
        found, vectors = leading_eigenpairs(lambda x: matrix @ x, size, count)
        assert np.allclose(found, values[:count], rtol=0, atol=1e-12 * values[0])
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values[0]
        assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.allclose(leading_eigenpairs(np.zeros_like, 4, 2)[0], 0)


def test_whitening_matches_a_dense_decomposition(spark, workdir):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(700, 24)) * np.linspace(3, 0.2, 24) @ rng.normal(size=(24, 24))).astype(np.float32)
    x[50:80] = x[50]
    odd = [(1000, None), (1001, [None] * 24), (1002, [float("nan")] * 24), (1003, [float("inf")] * 24), (1004, []), (1005, [1.0, 2.0]), (3, x[3].tolist()), (None, x[4].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, n int").write.parquet(f"{workdir}/embeddings.parquet")
    got = embedding_whitening(spark, workdir).collect()
    whole = np.floor(64 * x.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(whole, axis=0)
    sums = fit.sum(0)
    centred = (len(fit) * fit - sums) / len(fit)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 16 * 702 and {r.vec_id for r in got} == {*range(700), None}
    for r in got:
        if r.vec_id is not None:
            own = len(fit) * whole[r.vec_id] - sums
            c = r.component - 1
            assert (r.n, r.deviation) == (len(fit), int((own * own).sum()))
            assert abs(r.whitened) == pytest.approx(abs(own / len(fit) @ axes[:, c]) / np.sqrt(values[c]), abs=1e-8)
            assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-10) and r.identity_error < 1e-10


def test_vectors_without_variance(spark):
    docs = spark.createDataFrame([(1, [5, 7]), (2, [5, 7]), (3, [1, 2, 3]), (4, [2, 4, 6]), (5, None)], "vec_id long, x array<long>")
    got = {r.vec_id: (r.n, int(r.deviation), [round(abs(w), 9) for w in r.whitened], r.explained) for r in whitened(docs).collect()}
    assert got == {1: (1, 0, [], []), 2: (1, 0, [], []), 3: (2, 14, [1.0], [pytest.approx(1)]), 4: (2, 14, [1.0], [pytest.approx(1)])}
    assert whitened(docs.where("false")).count() == 0
    far = spark.createDataFrame([(1, [10**9, 0]), (2, [-(10**9), 0])] + [(i, [0, i]) for i in range(3, 9)], "vec_id long, x array<long>")
    assert {int(r.deviation) for r in whitened(far).where("vec_id = 1").collect()} == {(8 * 10**9) ** 2 + 33**2}
