"""Whitening of embeddings: uncorrelated components of unit variance.

Tasks reduce their centred vectors to triangular factors by QR, and factors to
fewer factors, so no task and no driver ever holds the vectors, and the
covariance is never formed.  The last factor is made bidiagonal by Householder
reflections.  The dqds iteration finds its singular values, each accurate
relative to itself, and a twisted factorisation at each value gives the
direction that belongs to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.arrow import slices
from panelforge.session import reusable
from panelforge.sources.tables import read_table

COMPONENTS = 16
# Entries become whole numbers, floor(SCALE * c) + OFFSET, so that sums over them are exact.
SCALE = 64
OFFSET = 1_000_000
EPS = np.finfo(float).eps
# Components whose variance is below this share of the largest one are rounding errors.
LEAST_VARIANCE = 1e-20
BATCH_ROWS = 4096
# At most this many factors, each a square matrix of the dimensions, reach the driver.
LAST_FACTORS = 32


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) of the upper bidiagonal matrix U' ``r`` V, U and V orthogonal."""
    r, size = np.array(r, float), len(r)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length else u

    for k in range(size):
        u = reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(u, u @ r[k:, k:])
        if k < size - 2:
            u = reflector(r[k, k + 1:])
            r[:, k + 1:] -= 2 * np.outer(r[:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _dqds(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One step of the differential qd algorithm; none if ``shift`` exceeds the least value."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        new_q[k] = d + e[k]
        ratio = q[k + 1] / new_q[k] if new_q[k] else 0.0
        new_e[k] = e[k] * ratio
        d = d * ratio - shift if new_q[k] else q[k + 1] - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    found: list[float] = []
    blocks = [(diagonal ** 2, above ** 2, 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            cut = np.flatnonzero(e <= EPS ** 2 * (moved + np.minimum(q[1:], q[:-1]) + np.finfo(float).tiny))
            if len(cut):
                k = cut[-1] + 1
                blocks.append((q[:k], e[:k - 1], moved))
                q, e = q[k:], e[k:]
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            # The smaller eigenvalue of the last two rows, never much above the least of all.
            a, b = q[-2] + e[-1], q[-1]
            low = b * q[-2] / ((a + b) / 2 + np.sqrt(((a - b) / 2) ** 2 + b * e[-1]))
            for shift in (low * (1 - 1e-8), low / 2, low / 16, 0.0):
                if step := _dqds(q, e, shift):
                    break
            q, e = step
            moved += shift
        found += [x + moved for x in q]
    return np.sort(found)[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors (columns) of a bidiagonal matrix for squared singular ``values``, largest first.

    The two factorisations of B'B - value, from the top and from the bottom,
    meet where the vector is large.  Where values nearly coincide, other
    meeting places are tried until the vector is independent of the others.
    """
    size, tiny = len(diagonal), EPS ** 2 * values[0]
    guard = lambda x: x if abs(x) > tiny else np.copysign(tiny, x)
    d = np.maximum(diagonal ** 2, tiny)
    ell = above / np.copysign(np.sqrt(d[:-1]), diagonal[:-1])
    out = np.zeros((size, len(values)))
    for n, value in enumerate(values):
        s, p = np.empty(size), np.empty(size)
        down, up = np.zeros(size), np.zeros(size)
        s[0], p[-1] = -value, d[-1] - value
        for i in range(size - 1):
            down[i] = d[i] * ell[i] / guard(s[i] + d[i])
            s[i + 1] = down[i] * ell[i] * s[i] - value
        for i in range(size - 2, -1, -1):
            ratio = d[i] / guard(d[i] * ell[i] ** 2 + p[i + 1])
            up[i] = ell[i] * ratio
            p[i] = p[i + 1] * ratio - value
        close = out[:, :n][:, np.abs(values[:n] - value) <= 1e-3 * value]
        best = 0.0
        for k in np.argsort(np.abs(s + p + value), kind="stable"):
            z = np.zeros(size)
            z[k] = 1
            for i in range(k - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(k, size - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z = z - close @ (close.T @ z)
            left = np.linalg.norm(z)
            if left > best:
                best, out[:, n] = left, z / left
            if best > 0.5:
                break
    return out


def singular_directions(diagonal: np.ndarray, above: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``most`` greatest squared singular values, their right vectors, and the sum of all squares.

    Repeated values make the matrix fall apart into blocks, each with distinct
    values of its own.  Values that are rounding errors get no vector.
    """
    size = len(diagonal)
    scale = max(np.abs(diagonal).max(), np.abs(above).max(initial=0))
    cuts = np.flatnonzero(np.abs(above) <= 8 * size * EPS * scale) + 1
    blocks = [slice(lo, hi) for lo, hi in zip([0, *cuts], [*cuts, size])]
    parts = [(diagonal[b], above[b.start:b.stop - 1]) for b in blocks]
    values = [squared_singular_values(*part) for part in parts]
    every = np.sort(np.concatenate(values))[::-1]
    least = max(every[:most].min(), LEAST_VARIANCE * every[0], np.finfo(float).tiny)
    found, vectors = [], []
    for block, part, own in zip(blocks, parts, values):
        own = own[own >= least]
        if len(own):
            inside = np.zeros((size, len(own)))
            inside[block] = twisted_vectors(*part, own)
            found.append(own)
            vectors.append(inside)
    if not found:
        return np.zeros(0), np.zeros((size, 0)), 0.0
    order = np.argsort(-np.concatenate(found), kind="stable")[:most]
    return np.concatenate(found)[order], np.hstack(vectors)[:, order], float(every.sum())


class Whitening(NamedTuple):
    """Fitted on ``count`` distinct vectors of whole numbers with the sums ``sums``."""

    count: int
    sums: np.ndarray
    # One column per component: its direction over its standard deviation.
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; the whole part of the mean goes first, so nothing is lost to rounding."""
        whole = self.sums // max(1, self.count)
        return (x - whole) - (self.sums - whole * self.count) / max(1, self.count)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of (count * x - sums) ** 2 over the dimensions; none where 64 bits do not hold it."""
        far = x * self.count - self.sums
        if len(far) and float(np.abs(far).max()) ** 2 * far.shape[1] > 2 ** 62:
            exact = (far.astype(object) ** 2).sum(axis=1)
            return [int(v) if v < 2 ** 63 else None for v in exact]
        return (far ** 2).sum(axis=1).tolist()


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _factors(rows: DataFrame, prepare) -> DataFrame:
    """One triangular factor per task of all its vectors, each made ready by ``prepare``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in slices(batches, BATCH_ROWS):
            if batch.num_rows:
                more = prepare(batch.column(0))
                r = np.linalg.qr(more if r is None else np.vstack([r, more]), mode="r")
        if r is not None:
            yield pa.RecordBatch.from_arrays([pa.array([r.ravel()])], names=["factor"])

    return rows.mapInArrow(run, "factor array<double>")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The ``components`` directions of greatest variance of a stored table.

    Its only column ``x`` holds vectors of whole numbers, all of one length.
    Directions without variance are left out, so there may be fewer.
    """
    size = (vectors.select(F.size("x")).first() or [0])[0]
    sums = vectors.agg(F.count("*"), *[F.sum(F.col("x")[k]) for k in range(size)]).first()
    found = Whitening(sums[0], np.array(sums[1:], np.int64), np.zeros((size, 0)), np.zeros(0))
    if not size:
        return found
    first = _factors(vectors, lambda column: found.centred(_matrix(column)))
    last = _factors(first.repartition(LAST_FACTORS),
                    lambda column: column.flatten().to_numpy().reshape(-1, size)).collect()
    r = np.linalg.qr(np.vstack([np.reshape(f.factor, (-1, size)) for f in last]), mode="r")
    r = np.vstack([r, np.zeros((size - len(r), size))])
    diagonal, above, v = bidiagonalise(r)
    values, vectors, total = singular_directions(diagonal, above, components)
    return found._replace(directions=v @ vectors / np.sqrt(values / found.count), explained=values / max(total, EPS))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at its worst entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in slices(batches, BATCH_ROWS):
            z = fitted.centred(_matrix(batch.column(0))) @ fitted.directions
            total = total + z.T @ z
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["sums"])

    k = fitted.directions.shape[1]
    sums = vectors.mapInArrow(run, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col"))
    covariance = np.zeros(k * k)
    for place, value in sums.collect():
        covariance[place] = value / fitted.count
    return float(np.abs(covariance.reshape(k, k) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Each row's whitened components: (id, component, n, deviation, whitened, explained, identity_error).

    Entries become whole numbers, ``floor(SCALE * c) + OFFSET``.  The fit
    counts each distinct vector once, however many copies there are; ``n`` is
    their number.  Components count from 1 by falling variance, ``explained``
    is their share of it.  ``deviation`` is the exact sum over all dimensions
    of (n * x - sum of x) ** 2, null beyond 64 bits.  Left out are null and
    empty vectors, those with a null or non-finite entry, those whose length is
    not the most frequent one, and components without variance.  Null and
    repeated ids are ordinary rows.
    """
    number = lambda c: F.floor(F.lit(float(SCALE)) * c.cast("double")) + OFFSET
    finite = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = vectors.where(finite & (F.size(vector_col) > 0)).select(
        F.col(id_col), F.transform(vector_col, number).alias("x"))
    size = F.size("x").alias("size")
    usual = rows.groupBy(size).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("x") == (usual["size"] if usual else 0))
    distinct = reusable(rows.select("x").distinct())
    fitted = fit_whitening(distinct, components)
    error = identity_error(distinct, fitted)
    k = fitted.directions.shape[1]
    schema = T.StructType([
        vectors.schema[id_col], T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in (
            "whitened", "explained", "identity_error")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BATCH_ROWS):
            x, rows = _matrix(batch.column(1)), batch.num_rows
            row = np.repeat(np.arange(rows), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, fitted.count)), pa.array(fitted.deviations(x), pa.int64()).take(pa.array(row)),
                pa.array((fitted.centred(x) @ fitted.directions).ravel()), pa.array(np.tile(fitted.explained, rows)),
                pa.array(np.full(rows * k, error))], names=schema.names)

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The stored embeddings in their sixteen uncorrelated components of greatest variance."""
    return whiten(read_table(spark, root, "embeddings"))
