"""Whitening of embeddings from an exact integer spectrum.

Entries are rounded down to a grid, so the scatter of all vectors is a matrix of
integers, summed without any rounding. Its characteristic polynomial follows
exactly: modulo many primes by reduction to Hessenberg form, one Spark task for
several primes, then by Chinese remaindering. As all its roots are real, a shift of
the polynomial tells by its changes of sign how many lie above a point; halving finds
each root to 64 bits behind the point. Inverse iteration gives the components. The
same rows give the same result on every cluster, whatever order they come in.

The work on the polynomial grows steeply with the length of the vectors: it suits
tens to about 200 dimensions, and any number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log2, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.common import table, with_fields, without

GRID = 64
COMPONENTS = 32
_SPLIT = 1 << 64        # sums travel as two decimals, above and below this
_BITS = 64              # binary places of the roots


def is_usable(vector: Column, grid: int = GRID) -> Column:
    """A vector without null, infinite or undefined entries whose grid values fit
    a long."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x.cast("double")) < 2.0**62 / grid), F.lit(False))


def _on_grid(vectors: pa.Array, dims: int, grid: int) -> np.ndarray:
    """The vectors as integer rows; shorter ones end in zeros."""
    sizes = np.array(vectors.value_lengths(), dtype=np.int64)
    rows = np.zeros((len(vectors), dims), dtype=np.int64)
    rows[np.arange(dims) < sizes[:, None]] = np.floor(np.array(vectors.flatten(), dtype=np.float64) * grid)
    return rows


def _exact(rows: np.ndarray, bound: float) -> np.ndarray:
    """The rows as they are if no result can pass ``bound``, else as Python integers."""
    return rows if bound < 2**62 else rows.astype(object)


def scatter_sums(df: DataFrame, column: str, dims: int, grid: int = GRID) -> list[list[int]]:
    """The exact sums of products of all pairs of entries. A last entry of 1 is added
    to each vector, so the last row holds the plain sums and the number of vectors."""
    upper = np.triu_indices(dims + 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = np.c_[_on_grid(batch.column(0), dims, grid), np.ones(len(batch), dtype=np.int64)]
            largest = float(np.abs(rows).max(initial=0))
            if largest**2 * len(rows) < 2**53:
                products = (rows.T.astype(np.float64) @ rows).astype(np.int64)
            else:
                products = rows.T.astype(object) @ rows.astype(object)
            total = total + products.astype(object)
        if isinstance(total, np.ndarray):
            high, low = zip(*(divmod(int(v), _SPLIT) for v in total[upper]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.astype(np.int32)) for a in upper]
                + [pa.array([str(v) for v in part]) for part in (high, low)], ["i", "j", "high", "low"])

    parts = df.select(column).mapInArrow(partial, "i int, j int, high string, low string")
    sums = parts.groupBy("i", "j").agg(*[F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in ("high", "low")])
    matrix = [[0] * (dims + 1) for _ in range(dims + 1)]
    for row in sums.collect():      # bounded by the square of the dimensions
        matrix[row.i][row.j] = matrix[row.j][row.i] = int(row.high) * _SPLIT + int(row.low)
    return matrix


def _is_prime(n: int) -> bool:
    """Exact for 32-bit numbers (strong tests to the bases 2, 3, 5 and 7)."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(base, odd, n) == 1 or n - 1 in (pow(base, odd << k, n) for k in range(twos))
               for base in (2, 3, 5, 7))


def primes_for(bits: float) -> list[int]:
    """The largest primes below 2**31 whose product has more than so many bits."""
    found, candidate = [], 2**31 - 1
    while sum(map(log2, found)) <= bits:
        if _is_prime(candidate):
            found.append(candidate)
        candidate -= 2
    return found


def characteristic_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """The coefficients of det(xI - matrix) modulo a prime, lowest power first."""
    a = (matrix % p).astype(np.int64)
    d = len(a)
    for k in range(d - 2):
        filled = np.flatnonzero(a[k + 1:, k])
        if not len(filled):
            continue
        pivot, at = k + 1 + filled[0], k + 1
        a[[at, pivot]] = a[[pivot, at]]
        a[:, [at, pivot]] = a[:, [pivot, at]]
        factors = a[at + 1:, k] * pow(int(a[at, k]), -1, p) % p
        a[at + 1:] = (a[at + 1:] - factors[:, None] * a[at]) % p
        a[:, at] = (a[:, at] + (a[:, at + 1:] * factors % p).sum(axis=1)) % p
    # The polynomial of each leading block, from those of the smaller ones.
    polynomials = np.zeros((d + 1, d + 1), dtype=np.int64)
    polynomials[0, 0] = 1
    below = np.ones(d, dtype=np.int64)      # products of the entries under the diagonal
    for k in range(d):
        if k:
            below[:k] = below[:k] * a[k, k - 1] % p
        weights = a[:k + 1, k] * below[:k + 1] % p
        polynomials[k + 1, 1:] = polynomials[k, :-1]
        polynomials[k + 1] -= (weights[:, None] * polynomials[:k + 1] % p).sum(axis=0)
        polynomials[k + 1] %= p
    return polynomials[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The exact coefficients for a symmetric matrix without negative eigenvalues,
    lowest power first."""
    d = len(matrix)
    trace = sum(matrix[i][i] for i in range(d))
    # All coefficients together are at most (1 + trace / d) ** d; one bit for the sign.
    primes = primes_for(d * log2(1 + trace / d) + 2)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array(matrix, dtype=object)
        for batch in batches:
            moduli = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(moduli, pa.int64()), pa.array([characteristic_mod(whole, p).tolist() for p in moduli],
                                                        pa.list_(pa.int64()))], ["p", "c"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
             .mapInArrow(residues, "p long, c array<long>").collect())
    product = prod(primes)
    weights = [product // r.p * pow(product // r.p, -1, r.p) for r in found]
    coefficients = [sum(w * r.c[k] for w, r in zip(weights, found)) % product for k in range(d + 1)]
    return [c - product if c > product // 2 else c for c in coefficients]


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest roots of a polynomial that has only real ones, none negative, in
    units of 2**-64, largest first and repeated as often as they occur."""
    degree = len(polynomial) - 1
    scaled = [c << _BITS * (degree - k) for k, c in enumerate(polynomial)]
    counted: dict[int, int] = {}

    def above(point: int) -> int:
        """How many roots are greater: the changes of sign after moving the point to 0."""
        if point not in counted:
            shifted = scaled[::-1]
            for end in range(degree + 1, 1, -1):
                for k in range(1, end):
                    shifted[k] += shifted[k - 1] * point
            signs = [c > 0 for c in shifted if c]
            counted[point] = sum(a != b for a, b in zip(signs, signs[1:]))
        return counted[point]

    def value_sign(point: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return (value > 0) - (value < 0)

    # The sum of the roots bounds each of them.
    top = -scaled[degree - 1] + 1
    roots = []
    for rank in range(count):
        low, high = -1, top     # above(low) > rank >= above(high)
        for point in sorted(counted):
            low, high = (max(low, point), high) if counted[point] > rank else (low, min(high, point))
        while high - low > 1:
            middle = (low + high) // 2
            if above(low) - above(high) == 1:
                break
            low, high = (middle, high) if above(middle) > rank else (low, middle)
        # A single root is left: the sign of the value at a point tells its side.
        upper_sign = value_sign(high)
        if upper_sign == 0:
            low = high - 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if value_sign(middle) in (0, upper_sign) else (middle, high)
        roots.append(high)
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination in the precision of the arrays. A pivot of 0, which an
    exact eigenvalue leaves, counts as a rounding error."""
    a = np.c_[matrix, right]
    d = len(a)
    tiny = np.abs(matrix).max() * np.finfo(a.dtype).eps
    for k in range(d):
        pivot = k + int(np.abs(a[k:, k]).argmax())
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1:, k:] -= (a[k + 1:, k] / a[k, k])[:, None] * a[k, k:]
    for k in reversed(range(d)):
        a[k, d] = (a[k, d] - a[k, k + 1:d] @ a[k + 1:, d]) / a[k, k]
    return a[:, d]


def null_vectors(matrix: np.ndarray, eigenvalues: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, as rows, by inverse iteration. Each is kept at right angles
    to those before it, which also parts equal eigenvalues."""
    d = len(matrix)
    found = np.zeros((0, d), dtype=matrix.dtype)
    for rank, eigenvalue in enumerate(eigenvalues):
        vector = np.cos(np.arange(1, d + 1, dtype=matrix.dtype) * (rank + 1))
        for _ in range(4):
            vector = _solve(matrix - eigenvalue * np.eye(d, dtype=matrix.dtype), vector)
            for _ in range(2):
                vector = vector / np.sqrt(vector @ vector)
                vector = vector - found.T @ (found @ vector)
            vector = vector / np.sqrt(vector @ vector)
        found = np.r_[found, vector[None]]
    return found


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into uncorrelated entries of variance 1."""

    grid: int
    count: int                  # vectors it was fitted to
    sums: list[int]             # of their grid values, by dimension
    directions: np.ndarray      # one column per component, for count * x - sums
    explained: list[float]      # share of the variance, by component
    identity_error: float       # largest difference of the new covariance from 1 and 0


def fit(df: DataFrame, column: str = "embedding", components: int = COMPONENTS, grid: int = GRID) -> Whitening:
    """Fits the leading components to every usable vector (``is_usable``). There are
    fewer where the vectors vary in fewer directions, and none for equal vectors or
    an empty table. Shorter vectors count as if they ended in zeros."""
    vectors = df.where(is_usable(F.col(column), grid)).select(column)
    dims = vectors.agg(F.max(F.size(column))).first()[0] or 0
    sums = scatter_sums(vectors, column, dims, grid)
    count, totals = sums[dims][dims], sums[dims][:dims]
    # count ** 2 times the covariance
    scatter = [[count * sums[i][j] - totals[i] * totals[j] for j in range(dims)] for i in range(dims)]
    trace = sum(scatter[i][i] for i in range(dims))
    roots = largest_roots(characteristic_polynomial(df.sparkSession, scatter), min(components, dims)) if trace else []
    roots = [root for root in roots if root > 0]
    eigenvalues = np.array([np.longdouble(str(root)) for root in roots], dtype=np.longdouble) / 2.0**_BITS
    matrix = np.array([[np.longdouble(str(v)) for v in row] for row in scatter], dtype=np.longdouble)
    directions = (null_vectors(matrix, eigenvalues) / np.sqrt(eigenvalues)[:, None]).T if roots else np.zeros((dims, 0))
    directions = directions.astype(np.float64)
    error = np.abs(directions.T @ matrix @ directions - np.eye(len(roots))).max() if roots else 0.0
    return Whitening(grid, count, totals, directions,
                     [float(e / np.longdouble(str(trace))) for e in eigenvalues], float(error))


def _whitened(vectors: pa.Array, model: Whitening) -> tuple[list[int], np.ndarray]:
    rows = _on_grid(vectors, len(model.sums), model.grid)
    sums = np.array(model.sums, dtype=object)
    largest = model.count * float(np.abs(rows).max(initial=0)) + float(max(map(abs, model.sums), default=0))
    rows = _exact(rows, largest**2 * max(1, rows.shape[1]))
    centred = model.count * rows - sums.astype(rows.dtype)
    return (centred * centred).sum(axis=1).tolist(), centred.astype(np.float64) @ model.directions


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The rows with a usable vector, with ``whitened``, its value by component, and
    ``deviation``, the exact squared distance from the mean on the grid, times the
    square of the number of fitted vectors (as text: it may pass any number type).
    Vectors longer than the fitted ones are cut to their dimensions."""
    rest = without(df.where(is_usable(F.col(column), model.grid)), "whitened", "deviation")
    place = rest.columns.index(column)
    schema = with_fields(rest, "deviation string, whitened array<double>")
    dims = len(model.sums)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = pc.list_slice(batch.column(place), 0, max(1, dims))
            deviations, values = _whitened(vectors, model)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([str(v) for v in deviations], pa.string()),
                 pa.array(list(values), pa.list_(pa.float64()))], names=schema.names)

    return rest.mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable embedding and component, with the fit's figures."""
    rows = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit(rows)
    shares = F.array(*[F.lit(share) for share in model.explained]).cast("array<double>")
    return whiten(rows, model).select(
        "vec_id", F.col("deviation").cast("long").alias("deviation"),
        F.posexplode("whitened").alias("_place", "whitened")).select(
        "vec_id", (F.col("_place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("_place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))
