"""Whitening against plain linear algebra, on vectors made up for the tests."""

import math
from fractions import Fraction

import numpy as np
import pytest

from cashflux.llm import whitening

VECTORS = "vec_id long, embedding array<float>, label int, n int"


def plain_polynomial(matrix):
    """Coefficients of det(x I - matrix) by the trace recurrence in exact fractions, constant first."""
    size = len(matrix)
    m, found = np.zeros((size, size), dtype=object), [Fraction(1)]
    for k in range(1, size + 1):
        m = matrix @ m + found[-1] * np.eye(size, dtype=int).astype(object)
        found.append(-Fraction((matrix @ m).trace(), k))
    return [int(c) for c in reversed(found)]


@pytest.mark.parametrize("size,rank", [(1, 1), (2, 2), (7, 7), (9, 4), (6, 0)])
def test_polynomial_is_exact(spark, size, rank):
    half = np.random.default_rng(size).integers(-900, 900, (size, rank)).astype(object)
    matrix = (half @ half.T).reshape(size, size) if rank else np.zeros((size, size), dtype=object) + 0
    assert whitening.characteristic_polynomial(spark, matrix) == plain_polynomial(matrix)


def test_roots_that_repeat_touch_or_vanish():
    coefficients = [1]
    roots = [10**12, 10**12 - 1, 10**12 - 1, 7, 0, 0]
    for r in roots:
        coefficients = [a - r * b for a, b in zip([0, *coefficients], [*coefficients, 0], strict=True)]
    got = whitening.largest_roots(coefficients, 6, sum(roots))
    assert [float(abs(g - r)) < 1e-18 for g, r in zip(got, roots, strict=True)] == [True] * 6


def test_null_vectors_of_repeated_eigenvalues_are_at_right_angles():
    matrix = np.diag([5, 5, 5, 2]).astype(object)
    found = whitening.null_vectors(matrix, [Fraction(5), Fraction(5), Fraction(5), Fraction(2)])
    assert np.allclose(found @ found.T, np.eye(4), atol=1e-15)
    assert np.allclose(found @ matrix.astype(float), found * [[5], [5], [5], [2]], atol=1e-14)


def plain_whitening(rows, components):
    x = np.array([[math.floor(256 * float(np.float32(c))) for c in v] for v in rows])
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    deviations = [sum(int(len(fit) * a - s) ** 2 for a, s in zip(v, fit.sum(axis=0).tolist(), strict=True)) for v in x.tolist()]
    return len(fit), deviations, (x - fit.mean(axis=0)) @ vectors / np.sqrt(values), values / np.trace(centred.T @ centred / len(fit))


def test_whitened_vectors_equal_plain_linear_algebra(spark):
    random = np.random.default_rng(8)
    rows = (random.normal(size=(300, 12)) * np.linspace(1, 0.1, 12)).tolist()
    rows += [rows[0]] * 40
    odd = [None, [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    table = [(i if i != 5 else None, v, 1, 1) for i, v in enumerate([*rows, *odd])]
    got = whitening.whiten(spark.createDataFrame(table, VECTORS)).toPandas()
    n, deviations, whitened, explained = plain_whitening(rows, 4)
    assert len(got) == 4 * len(rows) and set(got.n) == {n} == {300} and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-12
    order = [i for i in range(len(rows)) if i != 5]
    known = got.dropna(subset="vec_id").sort_values(["component", "vec_id"])
    assert known[known.component == 1].deviation.astype(object).tolist() == [deviations[i] for i in order]
    for c in range(4):
        mine = known[known.component == c + 1]
        sign = np.sign(mine.whitened.iloc[0] * whitened[0, c])
        assert np.allclose(mine.whitened * sign, whitened[order, c], atol=1e-9)
        assert np.allclose(mine.explained, explained[c], rtol=1e-12)


def test_flat_short_and_missing_vectors(spark):
    def of(*vectors):
        return whitening.whiten(spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(vectors)], VECTORS)).collect()

    assert of() == [] == of(None, None)
    assert {(r.vec_id, r.whitened, r.identity_error, int(r.deviation)) for r in of([0.5, 1.0], [0.5, 1.0])} == {(0, None, None, 0), (1, None, None, 0)}
    short = of([1.0, 2.0, 0.0], [1.0, 2.0], [], [0.0, 1.0, 0.0])
    assert len(short) == 12 and {r.n for r in short} == {3}
    assert [r.whitened for r in short if r.vec_id == 0] == [r.whitened for r in short if r.vec_id == 1]
    assert {r.whitened for r in short if r.component == 3} == {None}


def test_sums_beyond_64_bits(spark):
    rows = [[float(2**21 * (i % 7)), float(-(2**22) * (i % 5)), 3.0] for i in range(35)]
    got = whitening.whiten(spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(rows)], VECTORS), 2).toPandas()
    n, deviations, _, explained = plain_whitening(rows, 2)
    first = got[got.component == 1].sort_values("vec_id")
    assert [int(d) for d in first.deviation] == deviations and max(deviations) > 1 << 63
    assert np.allclose(first.explained, explained[0])
