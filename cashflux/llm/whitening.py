"""Vectors whitened on their leading principal components, from exact whole-number sums.

Vectors are rounded down to whole numbers, so their scatter matrix is a matrix of whole
numbers and known exactly.  Its characteristic polynomial is found modulo many primes, one
group of primes per task, and put together by the Chinese remainder theorem.  All its roots
are real, so sign changes count those above any point: that isolates each eigenvalue, to as
many digits as wanted.  A component spans the null space of the matrix less its eigenvalue.
"""

from __future__ import annotations

import decimal
import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.session import written

#: Whole steps per unit of a vector's components.
STEPS = 256
#: Matrices that one task reduces at a time, one per prime.
PRIMES_PER_TASK = 16
#: Eigenvalues are isolated to this many bits below the trace.
ROOT_BITS = 110
DIGITS = 50
INT64 = (1 << 63) - 1


def _is_prime(n: int) -> bool:
    """Strong pseudoprime test to the bases that decide it for all numbers below 3,215,031,751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(x in (1, n - 1) or any(pow(x, 1 << i, n) == n - 1 for i in range(twos)) for x in (pow(b, odd, n) for b in (2, 3, 5, 7)))


def primes_beyond(bits: int) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` bits."""
    found, product, n = [], 1, (1 << 31) - 1
    while product.bit_length() <= bits:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def _inverse(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """``a ** (p - 2)`` modulo each prime, which is the inverse, and 0 for 0."""
    power, result, left = a, np.ones_like(a), p - 2
    while left.any():
        result = np.where(left & 1, result * power % p, result)
        power, left = power * power % p, left >> 1
    return result


def _hessenberg(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Matrices similar to ``a[i]`` modulo ``p[i]``, with zeros below the first subdiagonal."""
    each, size, mod = np.arange(len(p)), a.shape[1], p[:, None, None]
    for k in range(1, size - 1):
        pivot = k + (a[:, k:, k - 1] != 0).argmax(axis=1)
        a[each, k], a[each, pivot] = a[each, pivot], a[each, k]
        a[each, :, k], a[each, :, pivot] = a[each, :, pivot], a[each, :, k]
        times = a[:, k + 1 :, k - 1] * _inverse(a[:, k, k - 1], p)[:, None] % p[:, None]
        a[:, k + 1 :] = (a[:, k + 1 :] - times[:, :, None] * a[:, k, None]) % mod
        a[:, :, k] = (a[:, :, k] + (a[:, :, k + 1 :] * times[:, None] % mod).sum(axis=2)) % p[:, None]
    return a


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of ``det(x I - matrix)`` modulo each prime, constant term first."""
    p = np.array(primes, dtype=np.int64)
    size = len(matrix)
    h = _hessenberg(np.stack([(matrix % q).astype(np.int64) for q in primes]), p)
    leading = np.zeros((len(p), size + 1, size + 1), dtype=np.int64)  # polynomial of each leading block
    leading[:, 0, 0] = 1
    below = np.zeros((len(p), 0), dtype=np.int64)  # products of subdiagonal entries from each block on
    for k in range(size):
        if k:
            below = np.column_stack([below, np.ones(len(p), dtype=np.int64)]) * h[:, k, k - 1, None] % p[:, None]
        parts = (below * h[:, :k, k] % p[:, None])[:, :, None] * leading[:, :k] % p[:, None, None]
        own = h[:, k, k, None] * leading[:, k] % p[:, None]
        leading[:, k + 1, 1:] = leading[:, k, :-1]
        leading[:, k + 1] = (leading[:, k + 1] - own - parts.sum(axis=1)) % p[:, None]
    return leading[:, size]


def combined(residues: dict[int, list[int]]) -> list[int]:
    """The numbers of least size that have the given residues modulo all primes."""
    product = math.prod(residues)
    weights = {p: product // p * pow(product // p, -1, p) for p in residues}
    sums = [sum(w * r for w, r in zip(weights.values(), column, strict=True)) % product for column in zip(*residues.values(), strict=True)]
    return [s - product if 2 * s > product else s for s in sums]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x I - matrix)`` for a positive semidefinite matrix of whole numbers, constant first."""
    size, trace = len(matrix), sum(matrix.diagonal().tolist())
    # the polynomial of such a matrix is largest where all eigenvalues are equal
    primes = primes_beyond(size * (2 + trace // size).bit_length() + 2)
    sent = spark.sparkContext.broadcast(matrix)

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in batch["primes"]:
                yield pd.DataFrame({"prime": group, "residues": polynomials_modulo(sent.value, group.tolist()).tolist()})

    groups = [(primes[i : i + PRIMES_PER_TASK],) for i in range(0, len(primes), PRIMES_PER_TASK)]
    rows = spark.createDataFrame(groups, "primes array<long>").repartition(len(groups)).mapInPandas(reduced, "prime long, residues array<long>")
    return combined({r.prime: r.residues for r in rows.collect()})


def _roots_above(coefficients: list[int], point: int) -> int:
    """How many roots, all real, lie above ``point``: the sign changes of the polynomial moved there."""
    moved = coefficients[::-1]
    for stop in range(len(moved) - 1, 0, -1):
        for i in range(1, stop + 1):
            moved[i] += moved[i - 1] * point
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(coefficients: list[int], count: int, top: int) -> list[Fraction]:
    """The ``count`` largest roots, repeated ones too, of a polynomial whose roots lie in ``[0, top]``.

    Each is halved down to ``ROOT_BITS`` bits below ``top``; roots that are exactly 0 come out as 0.
    """
    shift = max(0, ROOT_BITS - top.bit_length())
    degree = len(coefficients) - 1
    scaled = [c << shift * (degree - i) for i, c in enumerate(coefficients)]

    def is_above(point: int, k: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return value != 0 and (value < 0) == bool(k % 2)

    positive = next(degree - i for i, c in enumerate(coefficients) if c)
    found = []
    for k in range(1, min(count, positive) + 1):
        low, high = 0, top << shift
        more, fewer = positive, 0  # roots above each end
        while high - low > 1:
            middle = (low + high) // 2
            if more - fewer == 1:
                low, high = (middle, high) if is_above(middle, k) else (low, middle)
                continue
            above = _roots_above(scaled, middle)
            if above >= k:
                low, more = middle, above
            else:
                high, fewer = middle, above
        found.append(Fraction(high, 1 << shift))
    return found + [Fraction(0)] * (count - len(found))


def _solved(matrix: np.ndarray, right: np.ndarray, tiny: Decimal) -> np.ndarray:
    """``matrix ** -1 @ right`` by elimination; a pivot of 0 counts as ``tiny``."""
    a, size = np.column_stack([matrix, right]), len(matrix)
    for k in range(size):
        best = k + int(abs(a[k:, k]).argmax())
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1 :, k:] -= np.multiply.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    for k in range(size - 1, -1, -1):
        a[k, size] = (a[k, size] - a[k, k + 1 : size] @ a[k + 1 :, size]) / a[k, k] if k < size - 1 else a[k, size] / a[k, k]
    return a[:, size]


def null_vectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """A unit eigenvector per eigenvalue of a symmetric matrix, at right angles to those before it.

    Inverse iteration: solving with the nearly singular ``matrix - root I`` stretches the
    null space beyond all else.  The largest entry of each vector is positive.
    """
    with decimal.localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(v) for v in row] for row in matrix.tolist()], dtype=object)
        tiny = Decimal(max(1, *map(abs, matrix.diagonal().tolist()))).scaleb(-DIGITS)
        found: list[np.ndarray] = []
        for k, root in enumerate(roots):
            start = random.Random(k)
            v = np.array([Decimal(start.random()) for _ in matrix], dtype=object)
            shifted = exact.copy()
            shifted[np.diag_indices(len(matrix))] -= Decimal(root.numerator) / Decimal(root.denominator)
            for _ in range(3):
                for _ in range(2):
                    for other in found:
                        v = v - other * (other @ v)
                    v = v / (v @ v).sqrt()
                v = _solved(shifted, v, tiny)
            for other in found:
                v = v - other * (other @ v)
            v = v / (v @ v).sqrt()
            found.append(v if v[abs(v).argmax()] > 0 else -v)
        return np.array(found, dtype=object).astype(np.float64).reshape(len(roots), len(matrix))


def _exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers, in the quickest type that holds every sum exactly."""
    most = a.shape[-1] * int(max(abs(a).max(initial=0), 1)) * int(max(abs(b).max(initial=0), 1))
    kind = np.float64 if most < 1 << 53 else np.int64 if most <= INT64 else object
    product = a.astype(kind) @ b.astype(kind)
    return product.astype(np.int64) if kind is np.float64 else product


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _added(rows: DataFrame, kind: str) -> dict[tuple[int, int], object]:
    """Sums of ``(i, j, value)`` over all tasks, which is one number per cell of a matrix."""
    return {(r.i, r.j): r.value for r in rows.groupBy("i", "j").agg(F.sum("value").cast(kind).alias("value")).collect()}


def exact_scatter(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number ``n`` of vectors ``x``, their sums ``S``, and ``n * sum(x x') - S S'``, all exact.

    Every task adds up its own vectors.  Sums hold up to 38 digits.
    """
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    cells = [(-1, -1), *((-1, i) for i in range(size)), *pairs]
    rows, columns = np.array(pairs, dtype=np.int64).reshape(-1, 2).T

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(cells), dtype=object)
        for batch in batches:
            x = _matrix(batch["x"])
            ones = np.ones((1, len(x)), dtype=np.int64)
            total += np.concatenate([[len(x)], _exact_product(ones, x)[0], _exact_product(x.T, x)[rows, columns]]).astype(object)
        i, j = zip(*cells, strict=True)
        yield pd.DataFrame({"i": i, "j": j, "value": [Decimal(int(v)) for v in total]})

    sums = _added(vectors.select("x").mapInPandas(add, "i int, j int, value decimal(38,0)"), "decimal(38,0)")
    n = int(sums.get((-1, -1), 0))
    first = np.array([int(sums.get((-1, i), 0)) for i in range(size)], dtype=object)
    second = np.array([[int(sums.get((min(i, j), max(i, j)), 0)) for j in range(size)] for i in range(size)], dtype=object).reshape(size, size)
    return n, first, n * second - np.multiply.outer(first, first)


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into its whitened components."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: list[float]
    explained: list[float | None]

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Centred vectors on each component, over its standard deviation; not a number where nothing varies."""
        centre = np.array([float(Fraction(s, self.n)) for s in self.sums.tolist()])
        scale = np.array([v**-0.5 if v else math.nan for v in self.variances])
        return (x - centre) @ (self.components.T * scale)

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """``sum((n x - S) ** 2)`` of every vector, exact."""
        own, mixed = _exact_squares(x), _exact_product(x, self.sums)
        constant = sum(s * s for s in self.sums.tolist())
        return [Decimal(self.n * (self.n * int(a) - 2 * int(b)) + constant) for a, b in zip(own, mixed, strict=True)]


def _exact_squares(x: np.ndarray) -> np.ndarray:
    small = x.shape[1] * int(max(abs(x).max(initial=0), 1)) ** 2 <= INT64
    return (x**2 if small else x.astype(object) ** 2).sum(axis=1)


def fit(vectors: DataFrame, size: int, components: int) -> Whitening:
    """The leading components of all of ``vectors(x)``, each counted once per row."""
    n, sums, scatter = exact_scatter(vectors, size)
    trace = sum(scatter.diagonal().tolist())
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), min(components, size), trace) if trace else [Fraction(0)] * min(components, size)
    return Whitening(
        n, sums, null_vectors(scatter, roots), [float(r / n**2) for r in roots], [float(r / trace) if trace else None for r in roots]
    )


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened ``vectors(x)`` is from the identity, at its worst entry.

    Components without variance are left out; with none left there is no error.
    """
    used = [i for i, v in enumerate(model.variances) if v]
    sent = vectors.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(used), len(used)))
        for batch in batches:
            w = sent.value.whitened(_matrix(batch["x"]))[:, used]
            total += w.T @ w
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"i": i, "j": j, "value": total.ravel()})

    sums = _added(vectors.select("x").mapInPandas(add, "i int, j int, value double"), "double")
    return max((abs(v / model.n - (i == j)) for (i, j), v in sums.items()), default=None)


def _whole(size: int) -> Column:
    """A vector in whole steps, with zeros where it is shorter than ``size``."""
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    return F.when(F.size(x) == size, x).otherwise(F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(x))))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` per vector and component.

    The components are fitted to each distinct whole-number vector once.  Vectors that are
    null or hold null or non-finite entries are left out; shorter ones count as if they
    ended in zeros.  Repeated rows and missing ids stay.  Where a component has no variance,
    ``whitened`` is null.  ``deviation`` is a decimal, exact up to 38 digits.
    """
    odd = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = vectors.where(F.col("embedding").isNotNull() & ~odd).select("vec_id", "embedding")
    size = whole.agg(F.max(F.size("embedding"))).first()[0] or 0
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if not size:
        types = zip(columns, ("long", "int", "long", "decimal(38,0)", "double", "double", "double"), strict=True)
        return whole.limit(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in types])
    rows = whole.select(F.col("vec_id").cast("long"), _whole(size).alias("x"))
    distinct = written(rows.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, size, components)
    sent = vectors.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def turned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch)
            yield pd.DataFrame({"deviation": sent.value.deviations(x), "whitened": list(sent.value.whitened(x))})

    share = F.element_at(F.array(*[F.lit(e).cast("double") for e in model.explained]), F.col("component"))
    return (
        rows.select("vec_id", turned("x").alias("t"))
        .select("vec_id", "t.deviation", F.posexplode("t.whitened").alias("place", "value"))
        .withColumns({"component": F.col("place") + 1, "n": F.lit(model.n).cast("long"), "whitened": F.when(~F.isnan("value"), F.col("value"))})
        .withColumns({"explained": share, "identity_error": F.lit(identity_error(distinct, model)).cast("double")})
        .select(columns)
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their four leading components, whitened.

    ``deviation`` is null where it does not fit 64 bits.
    """
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
