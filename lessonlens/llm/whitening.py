"""Whiten embedding vectors: project them on their strongest components, each scaled to variance one.

The components are the top eigenvectors of the covariance, found by Chebyshev-filtered
subspace iteration. The covariance itself is never built: every step multiplies a thin
block Q by it in one pass over the centred vectors X, as Xᵀ(XQ) / n, summed by Spark.
A polynomial of such steps damps the unwanted part of the spectrum, QR keeps the block
orthonormal, and a Rayleigh-Ritz step reads the components off it. The iteration ends
when the residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm.common import read_corpus, stored

SCALE, SHIFT = 1024, 100_000  # an entry c becomes the integer floor(SCALE * c) + SHIFT
LARGEST = 2.0**30  # entries beyond it count as it, so that sums stay in 64 bits
GUARD = 24  # further columns of the block, which speed up the last wanted ones
DEGREE = 12  # steps of one filter, at most
GAIN = 1e7  # a filter stops before one direction outgrows the others by more
CERTIFIED = 5e-14  # largest residual, as a share of the first eigenvalue
ROUNDS = 100


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and ``x``, the vector's integers as packed 64-bit floats.

    Vectors that are null, empty or hold null, NaN or infinite entries are left out, as are
    those of another length than most vectors have (ties: the greater length).
    """
    usable = vectors.select("vec_id", "embedding").where(
        (F.size("embedding") > 0)
        & F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    )
    sizes = usable.groupBy(F.size("embedding").alias("length")).count()
    usual = sizes.agg(F.max(F.struct("count", "length"))["length"]).first()[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float)
            values = np.floor(SCALE * np.clip(entries, -LARGEST, LARGEST)) + SHIFT
            ends = np.arange(len(batch) + 1, dtype=np.int32) * (8 * usual)
            packed = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["vec_id", "x"])

    return usable.where(F.size("embedding") == (usual or 0)).mapInArrow(pack, "vec_id long, x binary")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The packed vectors of one batch as rows."""
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(-1, width)


def summed(packed: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], dtype: str = "double") -> np.ndarray:
    """The sum over all vectors of the array that ``of`` gives for a batch of them.

    Each task adds up its own batches. Spark sums the tasks' entries one by one, so the
    driver receives a single array, whatever the number of tasks.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = of(matrix(batch.column(0), width))
            total = part if total is None else total + part
        if total is not None:
            entries = [pa.array(np.arange(total.size)), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(entries, ["at", "value"])

    parts = packed.select("x").mapInArrow(add, f"at long, value {dtype}")
    exact = F.col("value").cast("decimal(28,0)") if dtype == "long" else F.col("value")
    rows = parts.groupBy("at").agg(F.sum(exact).alias("value")).collect()
    out = np.empty(len(rows), object if dtype == "long" else float)
    for row in rows:
        out[row["at"]] = int(row["value"]) if dtype == "long" else row["value"]
    return out


def chebyshev(times: Callable, block: np.ndarray, first: np.ndarray, high: float, degree: int) -> np.ndarray:
    """Apply the polynomial that stays within 1 on eigenvalues from 0 to ``high`` and grows steeply above.

    ``first`` is the product of the covariance with the block, which the caller has already.
    """
    half = high / 2
    before, now = block, first / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) / half - now) - before
    return now


def top_components(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and their unit eigenvectors as columns; ``times`` multiplies by the covariance."""
    block = np.linalg.qr(np.random.default_rng(1).normal(size=(width, min(width, wanted + GUARD))))[0]
    best = np.inf
    for _ in range(ROUNDS):
        product = times(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        if values[0] <= 0:
            return values[:0], block[:, :0]
        miss = np.linalg.norm(product - block * values, axis=0)[:wanted].max() / values[0]
        # Rounding sets a floor; a small residual that no longer falls has reached it.
        if miss <= CERTIFIED or miss > best / 2 and best < 100 * CERTIFIED:
            return values[:wanted], block[:, :wanted]
        best = min(best, miss)
        high = max(values[-1], values[0] * 1e-9)
        growth = np.arccosh(max(2 * values[0] / high - 1, 1 + 1e-9))
        degree = int(np.clip(np.log(2 * GAIN) / growth, 2, DEGREE))
        block = np.linalg.qr(chebyshev(times, block, product, high, degree))[0]
    raise ArithmeticError(f"no components certified after {ROUNDS} rounds; the last residual was {miss:.1e}")


def whitened(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of vectors (vec_id, embedding), one row per vector and component.

    ``component`` counts from 1 by falling variance. Every row also holds n (the number of
    vectors), ``deviation`` (the exact sum of (n * x - S)² over the vector's integers x and
    their sums S; null where it exceeds 64 bits), ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of the whitened coordinates is
    from the identity). Repeated rows count each time. Components without variance are left
    out, so a single vector or equal ones give no rows.
    """
    packed = stored(integer_vectors(vectors), "integer-vectors")
    shape = packed.agg(F.count("*"), F.max(F.length("x"))).first()
    n, width = shape[0], (shape[1] or 0) // 8
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if not n:
        return packed.sparkSession.createDataFrame([], schema)
    sums = summed(packed, width, lambda x: x.astype(np.int64).sum(0), "long")
    mean = np.array([float(s // n) + (s % n) / n for s in sums])
    variance = summed(packed, width, lambda x: ((x - mean) ** 2).sum(0)) / n

    def times(block: np.ndarray) -> np.ndarray:
        return summed(packed, width, lambda x: (x - mean).T @ ((x - mean) @ block)).reshape(block.shape) / n

    values, vectors_ = top_components(times, width, min(components, width))
    real = values > values[:1].sum() * 1e-12
    values, project = values[real], vectors_[:, real] / np.sqrt(values[real])
    if not len(values):
        return packed.sparkSession.createDataFrame([], schema)

    def moments(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ project
        return np.vstack([w.T @ w, w.sum(0)])

    second = summed(packed, width, moments).reshape(-1, len(values)) / n
    error = float(np.abs(second[:-1] - np.outer(second[-1], second[-1]) - np.eye(len(values))).max())
    explained, k = values / variance.sum(), len(values)
    wrapped = np.array([s % 2**64 for s in sums], np.uint64).view(np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            size = len(x)
            each = np.repeat(np.arange(size), k)
            away = n * x.astype(np.int64) - wrapped  # right even where both sides pass 64 bits
            fits = ((n * (x - mean)) ** 2).sum(1) < 2.0**63
            exact = pa.array((away * away).sum(1), mask=~fits)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                pa.array(np.full(size * k, n)),
                exact.take(pa.array(each)),
                pa.array(((x - mean) @ project).ravel()),
                pa.array(np.tile(explained, size)),
                pa.array(np.full(size * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return packed.mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table on its eight strongest components."""
    return whitened(read_corpus(spark, data_dir, "embeddings"))
