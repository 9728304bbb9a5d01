"""Whiten embeddings: project them on their strongest directions, each scaled to unit variance.

The directions are the leading eigenvectors of the covariance, which is never
formed. A pass over the distributed vectors multiplies it with a narrow block of
directions. A polynomial of such products damps all that lies below the block's smallest
eigenvalue; orthogonalising the block and solving the small problem inside it
(Rayleigh-Ritz) then gives better directions, until their residuals certify them.

Vectors are rounded to a grid of whole numbers, so their count and sums are exact and every
pass works on exactly centred values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.text import read_table
from cinelake.plans.tables import fresh_dir

# Entries are multiplied, cut to whole numbers and moved, so that they are positive.
GRID, ORIGIN, LARGEST = 64, 1_000_000, 2.0 ** 61
COMPONENTS = 16
# Products per filter, and residuals (relative to the largest eigenvalue) that certify the components.
DEGREE, RESIDUAL, MOST_ROUNDS = 8, 1e-14, 40
# Directions with a smaller part of the variance are rounding noise and are left out.
LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """Count and sums of the fitted vectors, and the directions as columns, strongest first."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float


def on_grid(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) for vectors (vec_id, embedding): entries as whole numbers.

    Vectors that are NULL or hold a NULL or non-finite entry are dropped. If lengths
    differ, only vectors of the most frequent one remain (of the longest, if tied).
    """
    sound = vectors.where(F.expr("embedding is not null and size(embedding) > 0 and "
                                 "not exists(embedding, c -> c is null or isnan(c) or abs(double(c)) = double('inf'))"))
    usual = sound.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    # an entry beyond LARGEST counts as LARGEST
    limited = lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * GRID))
    whole = F.transform("embedding", lambda c: F.floor(limited(c)).cast("long") + ORIGIN)
    return sound.where(F.size("embedding") == (usual.d if usual else 0)).select("vec_id", whole.alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * vectors - sums`` exactly, with Python's integers where 64 bits might not hold it."""
    if len(vectors) and int(np.abs(vectors).max()) * n >= 1 << 61:
        return vectors.astype(object) * n - sums
    return vectors * n - sums.astype(np.int64)


def _product(fitted: DataFrame, n: int, sums: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance times ``block``, and the covariance's trace, in one pass.

    Tasks send one number per entry of the result, which Spark adds up.
    """
    shared = fitted.sparkSession.sparkContext.broadcast((n, sums, block))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, block = shared.value
        total, squares = np.zeros(block.shape), 0.0
        for batch in batches:
            centred = (_centred(_matrix(batch.column(0), len(sums)), n, sums) / n).astype(float)
            total += centred.T @ (centred @ block)
            squares += np.vdot(centred, centred)
        values = np.append(total.ravel(), squares)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["at", "value"])

    cells = fitted.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    values = np.zeros(block.size + 1)
    values[cells["at"].to_numpy()] = cells["value"].to_numpy()
    shared.unpersist()
    return values[:-1].reshape(block.shape) / n, values[-1] / n


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], width: int, count: int,
                         seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their vectors of a positive matrix, known by its products alone."""
    size = min(width, 2 * count + 8)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, size)))[0]
    before = np.inf
    for _ in range(MOST_ROUNDS):
        image = multiply(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.abs(np.linalg.norm(image - block * values, axis=0)[:count]).max() / max(values[0], 1e-300)
        # rounding sets a floor: below it, further rounds don't help
        if size == width or residual <= RESIDUAL or residual < 1e-11 and residual > before / 2:
            break
        before = residual
        # Chebyshev recurrence, small on [0, cut] and steep above; the first product is already known
        half = max(values[-1], values[0] * 1e-12) / 2
        scale = half / (values[0] - half)
        factor, last, block = scale, block, (image - half * block) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / scale - factor)
            last, block = block, 2 * following / half * (multiply(block) - half * block) - factor * following * last
            factor = following
        block = np.linalg.qr(block)[0]
    return values[:count], block[:, :count]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit the whitening on each distinct vector (x) once; None if there is no vector."""
    path = fresh_dir(vectors.sparkSession, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(path)
    fitted = vectors.sparkSession.read.schema("x array<long>").parquet(path)
    totals = fitted.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).orderBy("at").collect()
    if not totals:
        return None
    n, sums = totals[0].n, np.array([int(row.total) for row in totals], object)
    trace = _product(fitted, n, sums, np.zeros((len(sums), 1)))[1]
    values, block = leading_eigenvectors(lambda q: _product(fitted, n, sums, q)[0], len(sums), min(components, len(sums)))
    kept = values > LEAST_SHARE * trace
    values, block = values[kept], block[:, kept]
    error = 0.0
    if len(values):
        scaled = block / np.sqrt(values)
        error = float(np.abs(scaled.T @ _product(fitted, n, sums, scaled)[0] - np.eye(len(values))).max())
    return Whitening(n, sums, block, values, trace, error)


def _deviation(centred: np.ndarray) -> list[int | None]:
    """Exact sums of squares; NULL where one doesn't fit into 64 bits."""
    if len(centred) and np.abs(centred).max() < np.sqrt(2.0 ** 62 / centred.shape[1]):
        return np.einsum("ij,ij->i", centred, centred).tolist()
    totals = [sum(v * v for v in row) for row in centred.tolist()]
    return [t if t < 1 << 63 else None for t in totals]


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per vector (vec_id, x) and component, numbered from 1 by falling variance.

    ``deviation`` is the squared distance from the mean, times the squared count of
    fitted vectors. Repeated vectors each get their rows. Without variance there are no rows.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (model := shared.value) is None or not len(model.variances):
            return
        scaled, count = model.directions / np.sqrt(model.variances), len(model.variances)
        for batch in batches:
            centred = _centred(_matrix(batch.column(1), len(model.sums)), model.n, model.sums)
            rows = np.repeat(np.arange(len(batch)), count)
            repeat = lambda value: pa.array(np.full(len(rows), value))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                repeat(model.n), pa.array(_deviation(centred), pa.int64()).take(pa.array(rows)),
                pa.array(((centred / model.n).astype(float) @ scaled).ravel()),
                pa.array(np.tile(model.variances / model.trace, len(batch))), repeat(model.identity_error)],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of all sound vectors of the embeddings table."""
    vectors = on_grid(read_table(spark, tables_dir, "embeddings"))
    return whiten(vectors, fit(vectors))
