"""Whitening against numpy's own eigenvectors of the covariance."""

import numpy as np
import pytest

from metroflux.llm import whitening


def expected(vectors, scale=64):
    x = np.floor(np.array(vectors, np.float32).astype(float) * scale)
    centred = x - x.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(x))
    return x, centred, values[::-1], turn[:, ::-1]


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "clash") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(3)


@pytest.mark.parametrize("width, most", [(5, 32), (40, 7)])
def test_components_and_deviations(spark, width, most):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((300, width)) * np.geomspace(8, 0.5, width) + 5
    vectors[:, 1] = vectors[:, 2]  # Two equal columns leave one direction without variance.
    vectors[200:] = vectors[0]
    x, centred, values, turn = expected(vectors)
    rows = whitening.whiten(frame(spark, vectors), "vec_id", "embedding", most=most).collect()
    count = min(most, width - 1)
    assert len(rows) == 300 * count and {r["n"] for r in rows} == {300}
    white = np.zeros((300, count))
    for r in rows:
        white[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    wanted = centred @ turn[:, :count] / np.sqrt(values[:count])
    assert np.allclose(np.abs(white), np.abs(wanted), atol=1e-8)
    sums = x.sum(axis=0)
    assert all(int(r["deviation"]) == sum(int(300 * a - s) ** 2 for a, s in zip(x[r["vec_id"]], sums, strict=True)) for r in rows[::37])


def test_equal_variances_are_all_found(spark):
    vectors = [[s * 4.0 * (i == j) for j in range(20)] for i in range(20) for s in (1, -1)]
    rows = whitening.whiten(frame(spark, vectors), "vec_id", "embedding").collect()
    assert len(rows) == 40 * 20 and max(r["identity_error"] for r in rows) < 1e-9


def test_odd_vectors(spark):
    good = [[1.0, 2.0], [2.0, 0.5], [0.0, 1.0], [0.0, 1.0]]
    odd = [None, [None, 1.0], [float("nan"), 1.0], [1.0, float("inf")], [], [1.0, 2.0, 3.0]]
    rows = whitening.whiten(frame(spark, good + odd), "vec_id", "embedding").collect()
    assert {r["vec_id"] for r in rows} == {0, 1, 2, 3} and len(rows) == 8
    for none in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None], [[]]):
        assert whitening.whiten(frame(spark, none), "vec_id", "embedding").collect() == []
