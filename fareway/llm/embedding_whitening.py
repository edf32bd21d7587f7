"""Whitened embeddings: leading principal components, each scaled to unit variance.

Three passes over the vectors give their sums, their covariance and a check of the result.
Tasks sum up their own vectors, so only a matrix per task is shuffled and only one reaches the
driver, where its spectrum is sliced. Entries are whole numbers and are centred by the exact
sums before anything is multiplied, so a large common offset costs no digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm import spectrum
from fareway.llm.embedding_vectors import matrix, scaled

ROWS = 2048
"""Vectors multiplied at a time."""

WHITENED = "vec_id long, deviation long, whitened array<double>"


class Fit(NamedTuple):
    """What was learnt from the vectors: explained is each component's share of all variance,
    identity_error the largest entry by which the whitened vectors' covariance misses the identity."""
    n: int
    explained: list[float]
    identity_error: float


class Centre:
    """Subtracts the mean of n whole-numbered vectors from their exact sums."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Squared length of n * x - sums; None where it doesn't fit a long."""
        x = x - self.whole
        largest = self.n * (int(np.abs(x).max(initial=0)) + 1)
        if largest ** 2 * x.shape[1] < 1 << 63:
            return ((self.n * x - self.rest) ** 2).sum(axis=1).tolist()
        exact = ((self.n * x.astype(object) - self.rest) ** 2).sum(axis=1)
        return [value if value < 1 << 63 else None for value in exact]


def parts(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            yield part, matrix(part, dimensions)


def moments(vectors: DataFrame, dimensions: int, size: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean product of each two entries of the prepared vectors, which have `size` entries and mean 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((size, size)), 0
        for _, x in parts(batches, dimensions):
            y = prepare(x)
            total += y.T @ y
            n += len(y)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel()),
                                              pa.array(np.full(size * size, n))], names=["place", "value", "n"])

    sums = vectors.mapInArrow(run, "place long, value double, n long").groupBy("place").agg(F.sum("value"), F.sum("n"))
    out = np.zeros(size * size)
    for place, value, n in sums.collect():
        out[place] = value / n
    return out.reshape(size, size)


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> tuple[DataFrame, Fit]:
    """Project vectors on their leading principal components, each scaled to unit variance.

    `vectors` has vec_id and embedding, a list of floats or doubles. An entry becomes the
    whole number floor(scale * entry) + offset. Vectors that are null, hold null or non-finite
    entries, or have another length than most, are left out; all others make up the fit, repeated
    rows each time. Returns a row per vector: vec_id, deviation (squared length of n * x - sum
    of all x; null beyond a long) and whitened, an entry per component by falling variance.
    Components without variance are left out, so equal vectors have none.
    """
    points = scaled(vectors, scale).withColumn("x", F.transform("x", lambda x: x + offset))
    lengths = (points.where(F.size("x") > 0).select(F.size("x").alias("size"), F.posexplode("x"))
               .groupBy("size", "pos").agg(F.count("*").alias("n"), F.sum("col").alias("total")))
    most = lengths.groupBy("size").agg(F.max("n").alias("n")).orderBy(F.desc("n"), "size").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], WHITENED), Fit(0, [], 0.0)
    dimensions, n = most
    points = points.where(F.size("x") == dimensions)
    sums = dict(lengths.where(F.col("size") == dimensions).select("pos", "total").collect())
    centre = Centre(n, [sums[i] for i in range(dimensions)])

    covariance = moments(points, dimensions, dimensions, centre)
    values, axes = spectrum.leading((covariance + covariance.T) / 2, components)
    axes = axes / np.sqrt(values)

    def project(x: np.ndarray) -> np.ndarray:
        return centre(x) @ axes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in parts(batches, dimensions):
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(centre.deviation(x), pa.int64()),
                 pa.array(list(project(x)), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    check = moments(points, dimensions, len(values), project) - np.eye(len(values)) if len(values) else np.zeros(1)
    explained = (values / np.trace(covariance)).tolist() if len(values) else []
    return points.mapInArrow(run, WHITENED), Fit(n, explained, float(np.abs(check).max()))
