"""Exact spectrum and whitening against numpy's eigenvectors and rational arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from tailrisk.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def _rows(spark, vectors):
    return spark.createDataFrame([(i, v, "old") for i, v in enumerate(vectors)], SCHEMA)


def _determinant(matrix, x):
    a = [[Fraction((x if i == j else 0) - v) for j, v in enumerate(row)] for i, row in enumerate(matrix)]
    value = Fraction(1)
    for k in range(len(a)):
        pivot = next((i for i in range(k, len(a)) if a[i][k]), None)
        if pivot is None:
            return 0
        if pivot != k:
            a[k], a[pivot], value = a[pivot], a[k], -value
        value *= a[k][k]
        for i in range(k + 1, len(a)):
            factor = a[i][k] / a[k][k]
            a[i] = [u - factor * v for u, v in zip(a[i], a[k])]
    return value


@pytest.mark.parametrize("size", [1, 2, 5, 9])
def test_polynomial_equals_the_determinant(spark, size):
    root = np.random.default_rng(size).integers(-10**9, 10**9, (size, size)).astype(object)
    root[:, size // 2] = 0      # one eigenvalue is 0, and elimination meets empty columns
    matrix = (root.T @ root).tolist()
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found[-1] == 1
    for x in range(size + 1):
        assert sum(c * x**k for k, c in enumerate(found)) == _determinant(matrix, x)


def test_roots_are_found_with_repeats_and_close_neighbours():
    roots = [0, 0, 3, 7, 7, 10**12, 10**12 + 1]
    polynomial = [1]
    for root in roots:
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    assert whitening.largest_roots(polynomial, 7) == [r << 64 for r in sorted(roots, reverse=True)]


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(200, 6)) @ np.diag([3, 2, 1, 1, .5, 0])).astype(np.float32)
    odd = [None, [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [1e30] * 6]
    rows = _rows(spark, vectors.tolist() + odd).repartition(5)
    model = whitening.fit(rows)
    out = {r.vec_id: r for r in whitening.whiten(rows, model).collect()}
    x = np.floor(vectors.astype(float) * 64).astype(np.int64)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ directions[:, :0:-1]) / np.sqrt(values[:0:-1])
    found = np.array([out[i].whitened for i in range(200)])
    assert sorted(out) == list(range(200)) and found.shape == (200, 5)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(model.explained, values[:0:-1] / values.sum()) and model.identity_error < 1e-12
    assert [int(out[i].deviation) for i in range(200)] == ((200 * x - x.sum(axis=0))**2).sum(axis=1).tolist()


def test_sums_stay_exact_beyond_64_bits(spark):
    vectors = [[2.0**50, 1.0], [-2.0**50, 3.0], [0.0, 2.0**50]]
    sums = whitening.scatter_sums(_rows(spark, vectors), "embedding", 2)
    assert sums[0][0] == 2 * 2**112 and sums[0][1] == 64**2 * 2**50 * (1 - 3) and sums[2][2] == 3
    out = whitening.whiten(_rows(spark, vectors), whitening.fit(_rows(spark, vectors))).collect()
    assert len(out) == 3 and all(len(r.whitened) == 2 for r in out)


@pytest.mark.parametrize("vectors,usable", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 3), ([[]], 1)])
def test_nothing_to_tell_apart_gives_no_components(spark, vectors, usable):
    rows = _rows(spark, vectors)
    model = whitening.fit(rows)
    assert [r.whitened for r in whitening.whiten(rows, model).collect()] == [[]] * usable


def test_shorter_vectors_end_in_zeros(spark):
    short, full = [[1.0], [0.0, 2.0], [3.0, 1.0]], [[1.0, 0.0], [0.0, 2.0], [3.0, 1.0]]
    assert whitening.fit(_rows(spark, short)).sums == whitening.fit(_rows(spark, full)).sums
