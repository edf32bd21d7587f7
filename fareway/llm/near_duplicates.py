"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A document's set holds its distinct word shingles. The sketch throws the set's elements into
bins over several rounds; a bin keeps the smallest value of the first round that reached it,
and the last rounds fill each remaining bin for certain. Two sketches agree in a bin with the
probability of the sets' similarity. Documents that agree in all bins of some band are
candidates. Equal sets are one class from the start, and only classes are compared.

Candidates are confirmed on their full sets in two steps that never list all pairs of a
bucket. First each bucket's members are compared with one of them. Then, only where a bucket
still holds several components, the members outside its largest one are compared, in blocks,
with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.components import components
from fareway.llm.words import Words, mix, slices, window_hashes
from fareway.session import stored

BANDS = 32
ROWS = 6
"""At a similarity of 0.8, all 32 bands of 6 bins miss a pair once in 17,000."""

FIRST_BANDS = 8
"""Bands whose buckets are searched in the first step."""

LEFT_BLOCK = 128
RIGHT_BLOCK = 256
"""Sets that one comparison holds, and sets that it passes by them."""


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within each, and where each text's begin.

    A text with fewer words than `width` has its whole word sequence as its one shingle.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    windows = window_hashes(hashes, width)
    found = []
    for at, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - at >= width:
            found.append(np.unique(windows[at:end - width + 1]))
        elif end > at:
            found.append(window_hashes(hashes[at:end], end - at))
        else:
            found.append(hashes[:0])
    first = np.zeros(len(found) + 1, np.int64)
    np.cumsum([len(x) for x in found], out=first[1:])
    return np.concatenate([hashes[:0], *found]), first


def set_hashes(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set as a whole."""
    scan = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(mix(elements), out=scan[1:])
    return mix(scan[first[1:]] - scan[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def sketches(elements: np.ndarray, first: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """One row of `bins` values per set; empty sets keep the largest value."""
    empty = np.uint64(2 ** 64 - 1)
    out = np.full((len(first) - 1) * bins, empty)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for turn in range(2 * bins):
        value = mix(elements ^ mix(np.array([turn], np.uint64)))
        place = (value % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(out, owner * bins + place, np.uint64(turn) << np.uint64(54) | value >> np.uint64(10))
        open_sets = (out.reshape(-1, bins) == empty).any(axis=1)
        left = open_sets[owner]
        if not left.all():
            elements, owner = elements[left], owner[left]
        if not len(owner):
            break
    return out.reshape(-1, bins)


def describe(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_hash (null for an empty set) and the hash of each band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                elements, first = shingle_sets(part.column("text"), width)
                size = np.diff(first)
                cells = sketches(elements, first).reshape(len(size), BANDS, ROWS)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), cells.shape[:2])
                for row in range(ROWS):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, row])
                flat = pa.array(bands.reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(size), pa.array(set_hashes(elements, first), mask=size == 0),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * BANDS), flat),
                ], names=["doc_id", "n_shingles", "set_hash", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_hash long, bands array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The full set of each wanted class (set_hash, doc_id of one member)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                elements, first = shingle_sets(part.column("text"), width)
                sets = [elements[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                keep = pa.array(set_hashes(elements, first) == part.column("set_hash").to_numpy())
                yield pa.RecordBatch.from_arrays([part.column("set_hash"), pa.array(sets, pa.binary())],
                                                 names=["set_hash", "elements"]).filter(keep)

    return (docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("set_hash", "text")
            .mapInArrow(run, "set_hash long, elements binary"))


class Block:
    """Sets held for comparison, as one sorted list of elements."""

    def __init__(self, sets: list[bytes], names: list[int]):
        parts = [np.frombuffer(x, np.uint64) for x in sets]
        self.size = np.array([len(x) for x in parts])
        values = np.concatenate(parts)
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], np.repeat(np.arange(len(parts)), self.size)[order]
        self.names = names

    def links(self, sets: list[bytes], percent: int) -> np.ndarray:
        """Rows of (given set, held set) whose similarity is at least `percent`."""
        parts = [np.frombuffer(x, np.uint64) for x in sets]
        size = np.array([len(x) for x in parts])
        values, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), size)
        low = np.searchsorted(self.values, values, "left")
        times = np.searchsorted(self.values, values, "right") - low
        start = np.repeat(low - np.cumsum(times) + times, times)
        held = self.owner[start + np.arange(len(start))]
        shared = np.bincount(np.repeat(owner, times) * len(self.size) + held,
                             minlength=len(size) * len(self.size)).reshape(len(size), -1)
        return np.argwhere(100 * shared >= percent * (size[:, None] + self.size - shared))


class Unions:
    """A small union-find over the components met in one comparison."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = self.parent.get(up, up)
            x = up
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def compare(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges between components that a confirmed link joins.

    `tasks` has task, side (0: held, 1: passed by), set_hash and component. The held sets of
    a task are in memory together; the others stream past them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, unions, block = None, [], Unions(), None
        for batch in batches:
            edges = []
            columns = [batch.column(name).to_pylist() for name in ("task", "side", "component", "elements")]
            rows = list(zip(*columns, strict=True))
            at = 0
            while at < len(rows):
                if rows[at][0] != task:
                    task, held, unions, block = rows[at][0], [], Unions(), None
                end = at
                while end < len(rows) and end < at + 64 and rows[end][:2] == rows[at][:2]:
                    end += 1
                run_of = rows[at:end]
                if rows[at][1] == 0:
                    held += run_of
                    block = None
                elif held:
                    block = block or Block([x[3] for x in held], [x[2] for x in held])
                    for given, kept in block.links([x[3] for x in run_of], percent):
                        a, b = run_of[given][2], block.names[kept]
                        if unions.join(a, b):
                            edges.append((a, b))
                at = end
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)],
                                             names=["a", "b"])

    return (tasks.join(sets, "set_hash").repartition("task").sortWithinPartitions("task", "side")
            .select("task", "side", "component", "elements").mapInArrow(run, "a long, b long"))


def salted(rows: DataFrame, key: str, size: str, most: int) -> DataFrame:
    """Adds n_salts, the parts that the key's `size` rows need, and the row's own salt."""
    return (rows.withColumn("n_salts", F.ceil(F.col(size) / most).cast("int"))
            .withColumn("salt", F.pmod(F.xxhash64("set_hash", F.lit(key)), F.col("n_salts")).cast("int")))


def first_step(members: DataFrame) -> DataFrame:
    """Comparisons of each bucket's members with one of them."""
    ranked = F.struct(F.xxhash64("set_hash").alias("r"), "set_hash")  # mostly one head for a small group
    heads = (members.where(F.col("band") < FIRST_BANDS).groupBy("bucket")
             .agg(F.min(ranked)["set_hash"].alias("head")))
    pairs = members.join(heads, "bucket").where("set_hash <> head").select("set_hash", "head").distinct()
    sizes = pairs.groupBy("head").agg(F.count("*").alias("n"))
    passed = salted(pairs.join(sizes, "head"), "head", "n", RIGHT_BLOCK)
    held = salted(sizes.withColumn("set_hash", F.col("head")), "head", "n", RIGHT_BLOCK).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)))
    task = F.xxhash64("head", "salt").alias("task")
    return (passed.select(task, F.lit(1).alias("side"), "set_hash", F.col("set_hash").alias("component"))
            .unionAll(held.select(task, F.lit(0).alias("side"), "set_hash", F.col("set_hash").alias("component"))))


def second_step(members: DataFrame) -> DataFrame:
    """Comparisons in buckets of several components: all members outside the largest with all others."""
    counts = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("set_hash").cast("decimal(38,0)")).alias("content"))
    buckets = (counts.groupBy("bucket")
               .agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.count("*").alias("n_components"),
                    F.max_by("component", F.struct("n", "component")).alias("largest"),
                    F.sum("content").alias("content"))
               .where("n_components > 1")
               .groupBy("n", "content").agg(F.min_by(F.struct("bucket", "most", "largest"), "bucket").alias("b"))
               .select("n", "b.*"))  # buckets of the same members are one
    rows = members.join(buckets, "bucket").withColumn("outside", F.col("n") - F.col("most"))
    blocks, parts = F.ceil(F.col("outside") / LEFT_BLOCK).cast("int"), F.ceil(F.col("n") / RIGHT_BLOCK).cast("int")
    own = lambda count, seed: F.pmod(F.xxhash64("set_hash", F.lit(seed)), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    held = (rows.where("component <> largest").withColumn("block", own(blocks, 1)).withColumn("part", every(parts))
            .withColumn("side", F.lit(0)))
    passed = (rows.withColumn("part", own(parts, 2)).withColumn("block", every(blocks)).withColumn("side", F.lit(1)))
    return held.unionByName(passed).select(F.xxhash64("bucket", "block", "part").alias("task"), "side", "set_hash",
                                           "component")


def find(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a similarity of at least `percent` on `width`-word shingles.

    Returns a row per input row: doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to, itself included) and kept (doc_id is the component's). Words are compared
    without the case of A-Z. A null text or one without words has an empty set, is linked
    with nothing and is kept. A null id never names a component that holds another one, and
    is kept only if its component has none. Rows repeated under one id are judged alike.
    Other columns are ignored.
    """
    described = stored(describe(docs, width), "sketches")
    classes = (described.where("set_hash is not null").groupBy("set_hash")
               .agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")))
    banded = classes.select("set_hash", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(banded.join(shared, "bucket"), "buckets")
    wanted = members.select("set_hash").distinct().join(classes.select("set_hash", "doc_id"), "set_hash")
    sets = stored(full_sets(docs, wanted, width), "sets")

    found = components(compare(first_step(members), sets, percent))
    found = found.withColumnsRenamed({"node": "set_hash"})
    labelled = stored(members.join(found, "set_hash", "left")
                      .withColumn("component", F.coalesce("component", "set_hash")), "labelled")
    joined = components(compare(second_step(labelled), sets, percent))

    labels = (labelled.select("set_hash", "component").distinct()
              .join(joined.select(F.col("node").alias("component"), F.col("component").alias("wider")),
                    "component", "left")
              .select("set_hash", F.coalesce("wider", "component").alias("component")))
    named = (classes.select("set_hash", "doc_id").join(labels, "set_hash", "left")
             .withColumn("component", F.coalesce("component", "set_hash")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(smallest, "component").select("set_hash", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return (described.select("doc_id", "n_shingles", "set_hash").join(groups, "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))
