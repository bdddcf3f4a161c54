"""Whiten vectors along their principal components.

The leading eigenvectors of the covariance come from the Jacobi-Davidson method.
The covariance itself is never built: Spark multiplies it with a few vectors at
a time, centring every row first.  Each round takes the best approximations
within a small subspace (Rayleigh-Ritz), solves a projected correction equation
for those that aren't exact yet with a few MINRES steps, and adds the
corrections to the subspace.  What is exact to double precision is locked.

Rows are packed once into blocks of integers, since every round reads them a
few times.  The driver only holds the subspace, a few dozen vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.frames import stored

Product = Callable[[np.ndarray], np.ndarray]


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _block_sums(blocks: DataFrame, compute: Callable[[np.ndarray], np.ndarray], dims: int) -> np.ndarray:
    """The sum of ``compute`` over all blocks.  It returns an array of one size; tasks add theirs up first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = compute(np.frombuffer(block.as_buffer(), np.int32).reshape(-1, dims))
                total = part if total is None else total + part
        if total is not None:
            flat = total.reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["place", "part"])

    kind = "long" if compute(np.zeros((1, dims), np.int32)).dtype.kind == "i" else "double"
    parts = blocks.select("block").mapInArrow(run, f"place int, part {kind}")
    table = parts.groupBy("place").agg(F.sum("part").alias("part")).toArrow().sort_by("place")
    return table["part"].to_numpy()


def minres(product: Product, shifts: np.ndarray, rhs: np.ndarray, project: Callable[[np.ndarray], np.ndarray], steps: int) -> np.ndarray:
    """Approximate solutions of ``project((A - shift) x) = b`` for each column b of ``rhs`` and its shift.

    All columns take their Lanczos steps together, so a step costs one product.
    """
    x, direction, older = np.zeros_like(rhs), np.zeros_like(rhs), np.zeros_like(rhs)
    before, v = np.zeros_like(rhs), rhs.copy()
    beta = np.linalg.norm(v, axis=0)
    left, cosine, sine = beta.copy(), np.ones((2, rhs.shape[1])), np.zeros((2, rhs.shape[1]))
    first = np.maximum(beta, 1e-300)
    for _ in range(steps):
        live = beta > 1e-14 * first
        v = np.where(live, v / np.where(live, beta, 1), 0)
        w = project(product(v) - shifts * v) - np.where(live, beta, 0) * before
        alpha = (v * w).sum(0)
        w -= alpha * v
        coming = np.linalg.norm(w, axis=0)
        # the two last rotations turn the new column of the tridiagonal matrix, then one more ends it
        over = sine[0] * beta
        middle = sine[1] * alpha + cosine[1] * cosine[0] * beta
        pivot = cosine[1] * alpha - sine[1] * cosine[0] * beta
        length = np.maximum(np.hypot(pivot, coming), 1e-300)
        cosine, sine = np.stack((cosine[1], pivot / length)), np.stack((sine[1], coming / length))
        older, direction = direction, (v - middle * direction - over * older) / length
        x += np.where(live, cosine[1] * left, 0) * direction
        left = -sine[1] * left
        before, v, beta = v, w, coming
    return x


def leading_eigenvectors(product: Product, dims: int, count: int, most: int = 96, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors, as columns.

    ``product`` multiplies the matrix with the columns it is given.  The subspace
    starts anew from the best approximations when it would exceed ``most`` vectors.
    If it can grow to the whole space, corrections may be rough and take one
    MINRES step; else they take four.
    """
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, min(dims, count))))[0]
    images = product(basis)
    best, stalled = np.inf, 0
    for _ in range(rounds):
        small = basis.T @ images
        values, mix = np.linalg.eigh((small + small.T) / 2)
        values, mix = values[::-1][:count], mix[:, ::-1]
        vectors = basis @ mix[:, :count]
        residuals = images @ mix[:, :count] - vectors * values
        sizes = np.linalg.norm(residuals, axis=0)
        exact = sizes <= 4e-16 * np.sqrt(dims) * abs(values[0])
        # rounding in the products sets a floor that no further round gets below
        stalled = stalled + 1 if sizes.max() > best / 2 and sizes.max() <= 1e-12 * abs(values[0]) else 0
        best = min(best, sizes.max())
        if exact.all() or stalled > 1 or basis.shape[1] == dims:
            return values, vectors
        locked = vectors[:, exact]
        open_ = np.flatnonzero(~exact)

        def project(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            own = vectors[:, open_]
            return x - own * (own * x).sum(0)

        new = minres(product, values[open_], -project(residuals[:, open_]), project, steps=1 if dims <= most else 4)
        if basis.shape[1] + len(open_) > max(most, 3 * count):
            keep = mix[:, :2 * count]
            basis, images = basis @ keep, images @ keep
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
        for _ in range(2):
            new -= basis @ (basis.T @ new)
            left, sizes, _ = np.linalg.svd(new, full_matrices=False)
            new = left[:, sizes > 1e-10 * max(sizes[0], 1e-300)]
        new = new[:, :dims - basis.shape[1]]
        basis, images = np.hstack((basis, new)), np.hstack((images, product(new)))
    raise RuntimeError(f"eigenvectors are not exact after {rounds} rounds; residuals {sizes}")


def whiten(vectors: DataFrame, components: int = 8, scale: float = 1024, shift: int = 100_000, id: str = "vec_id",
           vector: str = "embedding", block: int = 4096) -> DataFrame:
    """Each vector's coordinates along the principal components, scaled to unit variance.

    Entries c become integers ``floor(scale * c) + shift``.  Returned for each
    vector and component (from 1, by falling variance): its id, ``component``,
    ``n`` (how many vectors were used), ``deviation`` (the vector's squared
    distance from the mean, times n squared), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the covariance
    of the results is from the identity at most).

    Rows whose vector is null, empty, or holds a null or non-finite entry are
    left out, and so are those shorter than the longest.  Integers beyond two
    billion are cut to that.  Repeated rows count each time.  Components without
    variance are left out, so equal vectors give no rows.  ``deviation`` is null
    where it exceeds a long.
    """
    spark = vectors.sparkSession
    entries = F.col(vector).cast("array<double>")
    sound = (F.size(vector) > 0) & ~F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    far = 2_000_000_000
    whole = F.transform(entries, lambda c: F.greatest(F.lit(-far), F.least(F.lit(far), F.floor(c * float(scale)))).cast("int") + shift)
    rows = vectors.filter(sound).select(F.col(id).alias("id"), whole.alias("x"))
    dims = rows.agg(F.max(F.size("x"))).first()[0]
    empty = T.StructType([
        rows.schema["id"], T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error"))])
    if dims is None:
        return spark.createDataFrame([], empty).withColumnRenamed("id", id)
    rows = rows.filter(F.size("x") == dims)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0))
            parts = [x[k:k + block].tobytes() for k in range(0, len(x), block)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["block"])

    blocks = stored(rows.select("x").mapInArrow(pack, "block binary"), "vectors")
    *sums, n = _block_sums(blocks, lambda x: np.append(x.sum(0, dtype=np.int64), len(x)), dims).tolist()
    sums = np.array(sums, np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x.astype(np.int64) - sums) / n  # exact up to the division

    def product(w: np.ndarray) -> np.ndarray:
        def multiply(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ w)

        return _block_sums(blocks, multiply, dims).reshape(w.shape) / n

    trace = _block_sums(blocks, lambda x: np.array([(centred(x) ** 2).sum()]), dims)[0] / n
    count = min(components, dims)
    values, axes = leading_eigenvectors(product, dims, count) if trace > 0 else (np.zeros(count), np.eye(dims, count))
    real = values > 1e-12 * trace
    values, axes = values[real], axes[:, real]
    count = len(values)
    if not count:
        return spark.createDataFrame([], empty).withColumnRenamed("id", id)
    axes = axes / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        z = centred(x) @ axes
        return np.vstack((z.T @ z, z.sum(0)))

    moments = _block_sums(blocks, spread, dims).reshape(count + 1, count) / n
    error = float(abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            off = n * x.astype(np.int64) - sums
            too_far = (off.astype(np.float64) ** 2).sum(1) >= 2.0**63
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count)))
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(ids), n)),
                pa.array(np.repeat((off * off).sum(1), count), mask=np.repeat(too_far, count)),
                pa.array((centred(x) @ axes).reshape(-1)), pa.array(np.tile(values / trace, len(x))),
                pa.array(np.full(len(ids), error))], empty.names)

    return rows.mapInArrow(project, empty).withColumnRenamed("id", id)
