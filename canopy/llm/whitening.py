"""Whitening of embeddings: uncorrelated components of unit variance.

Tasks add up sums and then centred products, so the covariance of any number of vectors
takes two passes and reaches the driver as one matrix of the vectors' dimension. There it is
brought to tridiagonal form by Householder reflections; counting the sign changes of Sturm
sequences brackets each leading eigenvalue by bisection; inverse iteration finds its
component, kept orthogonal to those of nearby eigenvalues. The few components are broadcast
and every vector is projected on them.

Entries are taken as whole steps of 1/1024, so sums and distances are exact.

Defined cases: vectors that are NULL, empty, or hold NULL or non-finite entries are left
out, and so are vectors of another dimension than most; repeated rows count each; components
without variance can't be scaled and are left out; a `deviation` beyond 64 bits is NULL; an
empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import checkpoint_root

COMPONENTS = 8
STEPS, OFFSET = 1024, 100_000
#: Entries further out count as this many steps.
FURTHEST = 1 << 40
EPSILON = float(np.finfo(float).eps)
ROWS_AT_ONCE = 4096
SUM_SHARES = 32


def whole_steps(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """(indexes, rows): the usable vectors of a list column, of one dimension, in whole steps."""
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    sizes = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    chosen = np.flatnonzero(sizes == dimension)
    starts = (np.cumsum(sizes) - sizes)[chosen]
    rows = flat[starts[:, None] + np.arange(dimension)]
    usable = np.isfinite(rows).all(axis=1)
    steps = np.clip(np.floor(STEPS * rows[usable]), -FURTHEST, FURTHEST).astype(np.int64)
    return chosen[usable], steps + OFFSET


def usual_dimension(vectors: DataFrame) -> int:
    """The dimension of most usable vectors, the larger of two that are as common; 0 if none."""
    usable = F.size("embedding") > 0
    usable &= ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c)
                        | (F.abs(c) == float("inf")))
    found = vectors.where(usable).groupBy(F.size("embedding").alias("d")).count().orderBy(
        F.desc("count"), F.desc("d")).first()
    return found["d"] if found else 0


def sums(vectors: DataFrame, read: Callable[[pa.Array], np.ndarray], kind: str) -> tuple[int, list]:
    """The number of vectors and the sum of each entry; `kind` is their type, long or double."""

    def add(batches: Iterator[pa.RecordBatch]):
        n, total = 0, None
        for batch in batches:
            rows = read(batch.column(0))
            n, total = n + len(rows), rows.sum(axis=0) + (0 if total is None else total)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "total": [total]})

    found = (vectors.mapInArrow(add, f"n long, total array<{kind}>")
             .select("n", F.posexplode("total").alias("at", "x"))
             .groupBy("at").agg(F.sum("n"), F.sum("x")).orderBy("at").collect())
    return (found[0][1] if found else 0), [r[2] for r in found]


def covariance(vectors: DataFrame, read: Callable[[pa.Array], np.ndarray], n: int,
               mean: np.ndarray) -> np.ndarray:
    """Covariance with divisor `n`; entries are centred before they are multiplied."""

    def multiply(batches: Iterator[pa.RecordBatch]):
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            rows = read(batch.column(0))
            for at in range(0, len(rows), ROWS_AT_ONCE):
                centred = rows[at: at + ROWS_AT_ONCE] - mean
                total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(mean), dtype=np.int32),
                                          "row": list(total)})

    def add(table: pa.Table) -> pa.Table:
        rows = table["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(mean))
        return pa.table({"at": table["at"][:1], "row": [rows.sum(axis=0)]})

    shares = vectors.mapInArrow(multiply, "at int, row array<double>").withColumn(
        "share", F.spark_partition_id() % SUM_SHARES)
    total = shares.groupBy("at", "share").applyInArrow(add, "at int, row array<double>").groupBy(
        "at").applyInArrow(add, "at int, row array<double>").orderBy("at").collect()
    return np.array([r["row"] for r in total]) / n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors that turn a symmetric matrix into them."""
    a, mirrors = matrix.copy(), []
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        length = np.copysign(np.linalg.norm(v), v[0])
        v[0] += length
        if length:
            v /= np.linalg.norm(v)
            rest = a[i + 1:, i + 1:]
            w = rest @ v
            w -= (v @ w) * v
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
            a[i + 1, i] = -length
        mirrors.append(v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each limit: the sign changes of its Sturm sequence."""
    least = max(np.abs(beside).max(initial=0.0), 1e-150) ** 2 * EPSILON ** 2
    ratio, below = np.ones(len(limits)), np.zeros(len(limits), int)
    for d, square in zip(diagonal, np.r_[0.0, beside ** 2]):
        ratio = d - limits - square / ratio
        ratio[np.abs(ratio) < least] = -least
        below += ratio < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The `k` largest eigenvalues of a tridiagonal matrix, falling, each bisected to the last bit."""
    reach = np.r_[0.0, np.abs(beside)] + np.r_[np.abs(beside), 0.0]
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    place = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        above = count_below(diagonal, beside, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` largest eigenvalues of a symmetric matrix and their unit eigenvectors, as rows."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, k)
    narrow = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size = max(np.abs(narrow).sum(axis=1).max(), 1e-300)
    vectors = np.random.default_rng(0).normal(size=(k, len(matrix)))
    for i, value in enumerate(values):
        near = [j for j in range(i) if values[j] - value <= 1e-3 * size]
        # A shift off the eigenvalue keeps the system solvable; each of a cluster has its own.
        shifted = narrow - (value + (i + 2) * EPSILON * size) * np.eye(len(matrix))
        for _ in range(4):
            vectors[i] = np.linalg.solve(shifted, vectors[i])
            vectors[i] /= np.linalg.norm(vectors[i])
            for _ in range(2):
                vectors[i] -= vectors[near].T @ (vectors[near] @ vectors[i])
            vectors[i] /= np.linalg.norm(vectors[i])
    for i in reversed(range(len(mirrors))):
        part = vectors[:, i + 1:]
        part -= 2 * np.outer(part @ mirrors[i], mirrors[i])
    return values, vectors


def exact_deviation(steps: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """Sum over the entries of (n * entry - total)^2; None where it exceeds 64 bits."""
    rough = np.square(n * steps.astype(float) - total).sum(axis=1)
    found = np.full(len(steps), None, object)
    small = rough < 2.0 ** 62
    found[small] = np.square(n * steps[small] - total).sum(axis=1)
    for i in np.flatnonzero(~small & (rough < 2.0 ** 64)):
        exact = sum((n * x - s) ** 2 for x, s in zip(steps[i].tolist(), total.tolist()))
        found[i] = exact if exact < 2 ** 63 else None
    return found.tolist()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, largest variance first.

    Columns: vec_id, component, n, deviation, whitened, explained and identity_error, the largest
    difference between the covariance of the whitened vectors and the identity.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vectors = vectors.select("embedding", "vec_id")
    dimension = usual_dimension(vectors)
    result = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    if not dimension:
        return spark.createDataFrame([], result)

    def read(column: pa.Array) -> np.ndarray:
        return whole_steps(column, dimension)[1]

    n, total = sums(vectors.select("embedding"), read, "long")
    total = np.array(total, np.int64)
    spread = covariance(vectors.select("embedding"), read, n, total / n)
    values, axes = leading_components(spread, min(components, dimension))
    varied = values > dimension * EPSILON * np.trace(spread)
    values, axes = values[varied], axes[varied]
    scaled = spark.sparkContext.broadcast((total, axes / np.sqrt(values)[:, None]))

    def project(batches: Iterator[pa.RecordBatch]):
        total, axes = scaled.value
        for batch in batches:
            kept, steps = whole_steps(batch.column(0), dimension)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list((steps - total / n) @ axes.T), pa.list_(pa.float64())),
                 batch.column(1).take(pa.array(kept)),
                 pa.array(exact_deviation(steps, n, total), pa.int64())],
                ["whitened", "vec_id", "deviation"])

    projected = vectors.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(
        project, "whitened array<double>, vec_id long, deviation long").checkpoint()

    def rows(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().reshape(len(column), -1)

    error = 0.0
    if len(values):
        mean = np.array(sums(projected.select("whitened"), rows, "double")[1]) / n
        found = covariance(projected.select("whitened"), rows, n, mean)
        error = float(np.abs(found - np.eye(len(values))).max())
    shares = (values / np.trace(spread)).tolist() if len(values) else []
    explained = F.array(*[F.lit(s) for s in shares]).cast("array<double>")
    return projected.select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation",
        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
