"""Whitening against a full eigendecomposition of small made-up tables."""

import numpy as np
import pytest

from cohortspark.llm.whitening import corrections, largest_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x int"


@pytest.mark.parametrize(("size", "wanted", "fall"), [(64, 32, 0.001), (120, 6, 0.1), (5, 5, 0.1), (1, 1, 0.0)])
def test_eigenpairs_reach_double_precision(size, wanted, fall):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    true = np.exp(-fall * np.arange(size))
    values, axes = largest_eigenpairs(lambda x: turn @ (true[:, None] * (turn.T @ x)), size, wanted)
    assert np.abs(values - true[:wanted]).max() < 1e-13
    assert np.abs(np.abs((axes * turn[:, :wanted]).sum(axis=0)) - 1).max() < 1e-12


def test_repeated_eigenvalues_and_no_variance():
    values, axes = largest_eigenpairs(lambda x: np.diag([3.0, 3, 3, 1, 0, 0]) @ x, 6, 5)
    assert np.allclose(values, [3, 3, 3, 1, 0]) and np.allclose(axes.T @ axes, np.eye(5))
    assert np.allclose(largest_eigenpairs(lambda x: 0 * x, 4, 2)[0], 0)


def test_corrections_solve_their_equation():
    rng = np.random.default_rng(3)
    a = rng.standard_normal((12, 12))
    a, q = a + a.T, np.linalg.qr(rng.standard_normal((12, 3)))[0]
    off = np.eye(12) - q @ q.T
    r, values = off @ rng.standard_normal((12, 2)), np.array([0.3, -0.2])
    t = corrections(lambda x: a @ x, q, values, r, steps=40)
    assert np.allclose(off @ (a @ t - t * values), -r, atol=1e-8)


def test_matches_full_decomposition(spark):
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((200, 12)) * np.linspace(1, 3, 12)).astype(np.float32)
    rows = [(i, v.tolist(), 1, 1) for i, v in enumerate(x)] + [(200, x[0].tolist(), 1, 1)]
    odd = [(900, None, 1, 1), (901, [None] * 12, 1, 1), (902, [float("nan")] * 12, 1, 1), (903, [1.0], 1, 1), (904, [], 1, 1), (905, [float("-inf")] * 12, 1, 1)]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), 4).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(np.vstack([x, x[:1]]).astype(float) * 64).astype(int) + 1_000_000
    n, sums = len(whole), whole.sum(axis=0)
    off = whole - sums / n
    values, axes = np.linalg.eigh(off.T @ off / n)
    values, axes = values[::-1], axes[:, ::-1]
    have = got["whitened"].to_numpy().reshape(n, 4)
    assert np.allclose(np.abs(have), np.abs(off @ axes[:, :4] / np.sqrt(values[:4])), atol=1e-9)
    assert np.allclose(have.T @ have / n, np.eye(4), atol=1e-9) and got["identity_error"].max() < 1e-10
    assert np.allclose(got["explained"][:4], values[:4] / values.sum())
    want = ((n * whole - sums) ** 2).sum(axis=1)
    assert [int(d) for d in got["deviation"][::4]] == want.tolist() and set(got["n"]) == {n}


def test_without_variance_and_empty(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 1, 1)] * 3, SCHEMA)
    rows = whiten(df).collect()
    assert len(rows) == 6 and all(r.whitened is None and r.explained == 0 and r.deviation == 0 for r in rows)
    assert whiten(df.where("false")).count() == 0
