"""Whitening against numpy's own eigenvectors.  All vectors are made up for the tests."""

import numpy as np
import pytest

from adfunnel.llm import whitening as wh


def whitened(spark, vectors, components=16):
    rows = [(i, None if v is None else [None if x is None else int(x) for x in v], 0) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, component long")
    found = wh.whiten(df, wh.fit_whitening(df, components=components)).collect()
    return {(r.vec_id, r.component): r for r in found}


def expected(vectors):
    distinct = np.unique(vectors, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, found = np.linalg.eigh(centred.T @ centred / len(distinct))
    return distinct, values[::-1], found[:, ::-1]


@pytest.mark.parametrize("dimensions, decay", [(24, 0.9), (40, 0.4), (3, 0.5)])
def test_components_equal_eigenvectors(spark, dimensions, decay):
    random = np.random.default_rng(dimensions)
    turn = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
    x = np.floor(random.standard_normal((400, dimensions)) * 5e4 * decay ** np.arange(dimensions) @ turn + 1e6).astype(int)
    x = np.concatenate([x, x[:50], x[:1].repeat(200, axis=0)])
    distinct, values, found = expected(x)
    got = whitened(spark, [*x, None, [None] * dimensions])
    n, count = len(distinct), min(16, dimensions)
    assert {k[0] for k in got} == set(range(len(x))) and {k[1] for k in got} == set(range(1, count + 1))
    for c in range(count):
        if values[c] > 1e-6 * values[0]:
            own = np.array([got[i, c + 1].whitened for i in range(len(x))])
            want = (x - distinct.mean(axis=0)) @ found[:, c] / np.sqrt(values[c])
            assert np.abs(own * np.sign(own @ want) - want).max() < 1e-6
            assert got[0, c + 1].explained == pytest.approx(values[c] / values.sum(), rel=1e-6)
    sums = distinct.sum(axis=0)
    for i in (0, 7, len(x) - 1):
        r = got[i, 1]
        assert r.n == n and r.identity_error < 1e-6
        assert int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))


def test_equal_variances_and_directions_without_any(spark):
    corners = np.concatenate([np.eye(5, dtype=int), -np.eye(5, dtype=int)]) * 10
    got = whitened(spark, np.concatenate([corners, np.full((10, 2), 3)], axis=1))
    assert {c for _, c in got} == {1, 2, 3, 4, 5}
    assert all(r.explained == pytest.approx(0.2) and r.identity_error < 1e-9 for r in got.values())


def test_large_numbers_stay_exact(spark):
    far = 4_000_000_000
    got = whitened(spark, [[0, far], [far, 0], [far, far]])
    assert int(got[0, 1].deviation) == (2 * far) ** 2 + far ** 2


def test_few_vectors(spark):
    assert whitened(spark, []) == {} and whitened(spark, [None]) == {} and whitened(spark, [[1, 2], [1, 2]]) == {}
    with pytest.raises(ValueError, match="dimensions"):
        whitened(spark, [[1, 2], [1, 2, 3]])
