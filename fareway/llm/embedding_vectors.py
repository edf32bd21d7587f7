"""Embedding vectors as whole numbers, ready for exact arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 27
"""Scaled entries beyond this count as this, so that squared distances fit a long."""


def finite(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """Columns vec_id and x, the floor of each entry times `scale`, for all vectors of finite numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    inside = F.transform(whole, lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)))
    return vectors.where(finite("embedding")).select(vectors["vec_id"].cast("long"), inside.alias("x"))


def matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    """The column x of a batch, a vector per row."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
