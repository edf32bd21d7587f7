"""Clusters around centroids, with few distances computed after the first round.

Every vector knows its gap: how much nearer its own centroid is than any other. When
centroids move, the gap shrinks at most by the move of its own centroid plus the largest move
of another. Vectors lie in blocks; a block keeps a heap of gaps for each cluster, offset by the
moves summed up to when a vector came in. So only vectors at the top of a heap whose gap has
expired are taken out and compared with all centroids again, and only their moves between
clusters change the clusters' sums. All sums and distances are whole numbers, and results
don't depend on how rows are spread.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.embedding_vectors import matrix, scaled
from fareway.session import stored

BLOCK = 2048
"""Vectors in a block."""

SLACK = 1e-5
"""More than the rounding error of any gap; a gap this small counts as none."""

BLOCKS = "ids binary, points binary, owners binary, gaps binary, rows binary, change array<long>"
ASSIGNED = "vec_id long, cluster int, distance long"


def squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centroid."""
    return np.stack([((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


class Block:
    """Some vectors, the cluster that owns each, and a heap of their gaps for each cluster.

    Owner -1 is for new vectors, whose gap has expired from the start.
    """

    def __init__(self, row: dict, clusters: int):
        self.ids, self.owners, self.gaps, self.rows = (
            np.frombuffer(row[name], kind) for name, kind in
            (("ids", np.int64), ("owners", np.int32), ("gaps", np.float64), ("rows", np.int32)))
        self.points = np.frombuffer(row["points"], np.int64).reshape(len(self.ids), -1)
        self.clusters = clusters

    def heaps(self) -> list[list[tuple[float, int]]]:
        """The heaps of new vectors and of each cluster, as they were kept."""
        ends = np.cumsum(np.bincount(self.owners + 1, minlength=self.clusters + 1))[:-1]
        pairs = zip(np.split(self.gaps, ends), np.split(self.rows, ends), strict=True)
        return [list(zip(gaps.tolist(), rows.tolist(), strict=True)) for gaps, rows in pairs]

    def settle(self, centroids: np.ndarray, moved: list[float]) -> np.ndarray:
        """Compare the vectors whose gap has expired with all centroids.

        `moved` has for each cluster the moves summed up so far. Returns the change of each
        cluster's sum of vectors and, in the last column, of its size.
        """
        change = np.zeros((self.clusters, self.points.shape[1] + 1), np.int64)
        heaps, expired = self.heaps(), []
        for heap, limit in zip(heaps, [math.inf, *moved], strict=True):
            while heap and heap[0][0] <= limit:
                expired.append(heapq.heappop(heap)[1])
        if not expired:
            return change
        points = self.points[expired]
        found = squares(points, centroids)
        nearest = found.argmin(axis=1)
        ordered = np.sqrt(np.sort(found, axis=1))
        gaps = ordered[:, 1] - ordered[:, 0] - SLACK if self.clusters > 1 else np.full(len(found), math.inf)
        for row, owner, gap in zip(expired, nearest.tolist(), gaps.tolist(), strict=True):
            heapq.heappush(heaps[owner + 1], (gap + moved[owner], row))
        before = self.owners[expired]
        for cluster in range(self.clusters):
            for sign, owners, others in ((1, nearest, before), (-1, before, nearest)):
                some = (owners == cluster) & (others != cluster)
                change[cluster, :-1] += sign * points[some].sum(axis=0)
                change[cluster, -1] += sign * some.sum()
        self.owners = self.owners.copy()
        self.owners[expired] = nearest
        self.gaps = np.array([gap for heap in heaps for gap, _ in heap], np.float64)
        self.rows = np.array([row for heap in heaps for _, row in heap], np.int32)
        return change

    def record(self, change: np.ndarray) -> pa.RecordBatch:
        parts = (self.ids, self.points, self.owners, self.gaps, self.rows)
        return pa.RecordBatch.from_arrays(
            [*(pa.array([part.tobytes()], pa.binary()) for part in parts), pa.array([change.ravel()], pa.list_(pa.int64()))],
            names=["ids", "points", "owners", "gaps", "rows", "change"])


def in_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """The scaled vectors in blocks, all of them new."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                n = len(part)
                row = {"ids": part.column("vec_id").fill_null(NO_ID).to_numpy(), "points": matrix(part, dimensions),
                       "owners": np.full(n, -1, np.int32), "gaps": np.zeros(n), "rows": np.arange(n, dtype=np.int32)}
                yield Block({k: v.tobytes() for k, v in row.items()}, 0).record(np.zeros(0, np.int64))

    return vectors.mapInArrow(run, BLOCKS)


NO_ID = -(1 << 63)
"""Stands for a missing id within blocks."""


def per_block(work: Callable[[dict], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                yield work(batch.slice(at, 1).to_pylist()[0])
    return run


def settled(blocks: DataFrame, centroids: np.ndarray, moved: list[float]) -> DataFrame:
    """The blocks after one assignment of all vectors to their nearest centroids."""
    def work(row: dict) -> pa.RecordBatch:
        block = Block(row, len(centroids))
        return block.record(block.settle(centroids, moved))

    return blocks.mapInArrow(per_block(work), BLOCKS)


def assigned(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """A row per vector, with its cluster and squared distance."""
    def work(row: dict) -> pa.RecordBatch:
        block = Block(row, len(centroids))
        distance = ((block.points - centroids[block.owners]) ** 2).sum(axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array(block.ids, mask=block.ids == NO_ID), pa.array(block.owners), pa.array(distance)],
            names=["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(per_block(work), ASSIGNED)


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
            seed: str = "3") -> tuple[DataFrame, list[list[int]]]:
    """Group vectors around `clusters` centroids in so many rounds.

    `vectors` has vec_id and embedding, a list of floats or doubles. Entries become the floor
    of `scale` times their value. Vectors that are null, of another length, or hold null or
    non-finite entries are left out. The first centroids are the vectors with the smallest
    SHA-256 of `seed:vec_id` (missing ids last). A round assigns every vector to the nearest
    centroid, the first of several, and moves each centroid to the floor of its vectors' mean;
    one without vectors stays. After the last round, vectors are assigned once more.

    Returns a row per vector (vec_id, cluster, squared distance) and the centroids. Repeated
    rows count each time. With fewer vectors than clusters, there are as many clusters as vectors.
    """
    points = scaled(vectors.where(F.size("embedding") == dimensions), scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = points.orderBy(order, "x").limit(clusters).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], ASSIGNED), []
    centroids = np.array([row.x for row in first], np.int64)
    sums = np.zeros((len(centroids), dimensions + 1), object)
    moved = np.zeros(len(centroids))

    # Each round's blocks are kept until the next one's are there. A lost executor's blocks are
    # made again from the stored ones, through the rounds so far, without a shuffle.
    blocks = stored(in_blocks(points, dimensions), "vectors")
    for number in range(rounds + 1):
        before, blocks = blocks, settled(blocks, centroids, moved.tolist()).persist()
        changes = blocks.select(F.posexplode("change")).groupBy("pos").agg(F.sum("col")).collect()
        before.unpersist()
        for place, change in changes:
            sums[divmod(place, dimensions + 1)] += change
        if number == rounds:
            break
        means = [row[:-1] // row[-1] if row[-1] else centroid for row, centroid in zip(sums, centroids, strict=True)]
        following = np.array(means, np.int64)
        moves = np.sqrt(((following - centroids) ** 2).sum(axis=1))
        if not moves.any():
            break  # all further rounds would be the same
        others = [max([0.0, *np.delete(moves, i)]) for i in range(len(moves))]
        moved += moves + others
        centroids = following
    result = stored(assigned(blocks, centroids), "clusters")
    blocks.unpersist()
    return result, centroids.tolist()
