"""Shards in Hilbert-curve order, so that files can be skipped by several columns at once.

Each metadata column is cut at its quantiles into cells, the cells' grid is walked along a
Hilbert curve, and the documents in curve order are cut into runs of equal length. A shard
then covers a compact block of the grid, with a narrow range of every column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 4
"""Each column is cut into 2 ** CELL_BITS cells."""

STEPS = 1024
"""A string column's cell bounds are off by less than one in so many rows."""

SPREAD = 64
"""Parts into which each grid cell's documents are dealt while they are numbered."""


def curve(dimensions: int, bits: int) -> np.ndarray:
    """Hilbert index of each grid cell; a cell's number joins its coordinates, first one highest."""
    side = 1 << bits
    cells = np.indices((side,) * dimensions).reshape(dimensions, -1)
    x = [c.copy() for c in cells]
    bit = side >> 1
    while bit > 1:  # undo the rotations and reflections of the larger cubes
        for i in range(dimensions):
            flip = (x[i] & bit) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] = np.where(flip, x[0] ^ (bit - 1), x[0] ^ swap)
            x[i] = x[i] ^ swap
        bit >>= 1
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = side >> 1
    while bit > 1:
        turn = np.where(x[-1] & bit, turn ^ (bit - 1), turn)
        bit >>= 1
    x = [c ^ turn for c in x]
    index = np.zeros(cells.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for c in x:
            index = index << 1 | c >> level & 1
    return index


def string_bounds(docs: DataFrame, name: str, rows: int, shares: list[float]) -> list[str]:
    """The strings at these shares of the column's `rows` values, in byte order of the whole strings."""
    step = rows / STEPS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, n = None, 0
        for batch in batches:
            marks = []
            for value, more in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                n += more
                if n >= step:
                    marks.append((value, n))
                    n = 0
            yield pa.RecordBatch.from_arrays([pa.array([v for v, _ in marks], pa.string()),
                                              pa.array([n for _, n in marks], pa.int64())], names=["value", "n"])
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([value], pa.string()), pa.array([n], pa.int64())],
                                             names=["value", "n"])

    counts = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    marks = sorted(tuple(r) for r in counts.orderBy("value").mapInArrow(run, "value string, n long").collect())
    reached = np.cumsum([n for _, n in marks])
    return [marks[i][0] for i in np.searchsorted(reached, np.array(shares) * rows)] if marks else []


def shard(docs: DataFrame, shards: int = 8, columns: tuple[str, ...] = ("source", "lang", "n_chars")) -> DataFrame:
    """Put every document into a shard along the curve; shard sizes differ by at most one row.

    Returns a row per input row: doc_id, size (UTF-8 bytes plus 1; 1 for a null text),
    text_crc32 (0 for a null text), law (`rows`: the shards' row counts are equal), shard,
    slot (the row's place in its shard, from 0), grown_shard (null: growing by a shard deals
    all rows anew) and curve (the Hilbert index). Nulls in `columns` come first; equal rows
    stand next to each other. Other columns are ignored.
    """
    cells = 1 << CELL_BITS
    steps = [i / cells for i in range(1, cells)]
    strings = {name for name, kind in docs.dtypes if kind == "string"}
    values = {name: F.col(name) if name in strings else F.col(name).cast("double") for name in columns}
    row = docs.agg(*(F.count(name) if name in strings else F.percentile_approx(values[name], steps, 10_000)
                     for name in columns)).first()

    grid = F.lit(0)
    for i, name in enumerate(columns):
        cell = F.lit(0)
        bounds = string_bounds(docs, name, row[i], steps) if name in strings else row[i]
        for bound in sorted(set(bounds or [])):
            cell = cell + F.when(values[name] >= F.lit(bound), 1).otherwise(0)
        grid = grid * cells + cell
    text = F.coalesce("text", F.lit(""))
    place = [F.element_at(F.lit(curve(len(columns), CELL_BITS)), grid + 1).alias("curve"),
             F.pmod(F.xxhash64("doc_id", *columns), F.lit(SPREAD)).alias("part")]
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), *place)

    # Rows before each part of each cell: cells are few, and each has SPREAD parts.
    parts = docs.select(*place).groupBy("curve", "part").agg(F.count("*").alias("n"))
    along = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    totals = (parts.groupBy("curve").agg(F.sum("n").alias("total"))
              .withColumn("ahead", F.coalesce(F.sum("total").over(along), F.lit(0)))
              .withColumn("rows", F.sum("total").over(Window.partitionBy())))
    inside = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.join(totals, "curve")
              .select("curve", "part", "rows", (F.col("ahead") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
                      .alias("start")))

    number = F.row_number().over(Window.partitionBy("curve", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    at = F.col("start") + F.col("number")
    return (rows.withColumn("number", number).join(starts, ["curve", "part"])
            .withColumn("shard", F.expr(f"((start + number) * {shards}) div rows").cast("int"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (at - F.expr(f"(shard * rows + {shards - 1}) div {shards}")).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "curve"))
