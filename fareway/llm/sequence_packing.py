"""Training sequences of bounded length, packed from whole documents.

Lengths are whole numbers up to the capacity, so the packing is decided on their histogram
alone, however many documents there are. An index leads from a sum to one, two or three
lengths in stock that make it up. Each kind of sequence starts with the longest piece left,
takes the combination that fills its gap exactly, and is repeated as often as the stock
allows; where no combination fits, the longest piece that does goes in first. The pieces of
one length then take their places by number.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from fareway.llm.words import slices
from fareway.session import stored

CAPACITY = 4096
END = 1
"""The id that closes every document."""

KEPT_BYTES = 200_000_000
"""About so much memory holds a worker's encoded words; beyond it, it starts afresh."""

ENTRY_BYTES = 250
"""Memory of a kept word besides its characters and ids."""

MARK = "\x01"
"""Stands between words that are encoded together."""

TOGETHER = 200
"""So many words are encoded together."""

NUMBER_BITS = 44
"""Enough bits to number all pieces of one length."""

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class WordEncoder:
    """Encodes texts word by word; for tokenizers that drop white space and never join words."""

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use all cores already
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.words: dict[str, bytes] = {}
        self.kept = 0
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else -1  # without a mark, every word is encoded alone
        self.learn(["\n to  be\t", "to", "be"])
        if self.words["\n to  be\t"] != self.words["to"] + self.words["be"]:
            raise ValueError("the tokenizer keeps white space")

    def learn(self, words: list[str]) -> None:
        """Encode words and keep their ids."""
        runs = [words[i:i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        texts = [f" {MARK} ".join(run) for run in runs]
        for run, found in zip(runs, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(ids == self.mark)
            if len(ends) == len(run) - 1:
                joined, ends = ids.tobytes(), (4 * ends).tolist()
                own = [joined[at:to] for at, to in zip([0, *(end + 4 for end in ends)], [*ends, len(joined)])]
            else:  # a word holds the mark itself, or encodes to its id
                alone = self.tokenizer.encode_batch_fast(run, add_special_tokens=False)
                own = [np.array(x.ids, "<u4").tobytes() for x in alone]
            self.words.update(zip(run, own, strict=True))
            self.kept += sum(4 * len(word) + len(x) + ENTRY_BYTES for word, x in zip(run, own))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit numbers."""
        if self.kept > KEPT_BYTES:
            self.words.clear()
            self.kept = 0
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.learn([word for word in distinct if word not in self.words])
        distinct = pa.array(map(self.words.__getitem__, distinct), pa.large_binary())
        ids = distinct.take(words.indices)  # all words' ids, one after the other
        ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:] if len(ids) else np.zeros(1, np.int64)
        ends = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        return [bytes(joined[at:to]) for at, to in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def word_encoder(tokenizer: bytes) -> WordEncoder:
    return WordEncoder(tokenizer)


def cut(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Encode whole texts and cut the longer ones into pieces of `capacity` ids.

    `tokenizer` is the content of a tokenizer's JSON file. Returns a row per piece: doc_id,
    piece (from 0), start (the document's ids before it), length and ids (little-endian
    unsigned 32-bit numbers). Every document ends with the id `end`, so a null or empty text
    has one piece of length 1. Repeated rows and null ids are documents like any other; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    last, step = np.array([end], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            for part in slices(batch):
                ids = [x + last for x in encoder.encode(part.column("text").fill_null(""))]
                row = [i for i, x in enumerate(ids) for _ in range(0, len(x), step)]
                piece = [n for x in ids for n in range(-(-len(x) // step))]
                pieces = [x[i:i + step] for x in ids for i in range(0, len(x), step)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                    pa.array([n * capacity for n in piece], pa.int64()),
                    pa.array([len(x) // 4 for x in pieces], pa.int64()), pa.array(pieces, pa.binary()),
                ], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, PIECES)


class Stock:
    """Pieces left by length, and the combinations found so far for each sum.

    The stock only shrinks, so a sum that no combination makes up never gets one again.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.combinations: dict[tuple[int, int], tuple[int, ...] | None] = {}

    def take(self, length: int, number: int) -> None:
        self.counts[length] -= number

    def longest(self, limit: int) -> int:
        """The longest piece of at most this length, or 0."""
        found = np.flatnonzero(self.counts[1:limit + 1])
        return int(found[-1]) + 1 if len(found) else 0

    def holds(self, lengths: tuple[int, ...]) -> bool:
        return all(self.counts[x] >= lengths.count(x) for x in lengths)

    def exactly(self, total: int, parts: int) -> tuple[int, ...] | None:
        """So many lengths in stock, longest first if it can be, whose sum is `total`."""
        if parts == 1:
            return (total,) if total > 0 and self.counts[total] else None
        key = total, parts
        known = self.combinations.get(key, ())
        if known == () or known and not self.holds(known):
            known = self.combinations[key] = self.search(total, parts)
        return known

    def search(self, total: int, parts: int) -> tuple[int, ...] | None:
        have = self.counts[1:max(total, 1)] > 0
        if parts == 2:
            have = have & have[::-1]
        for first in (np.flatnonzero(have)[::-1] + 1).tolist():
            if first * parts < total:
                break  # the first part is the longest
            rest = self.exactly(total - first, parts - 1)
            if rest and self.holds((first, *rest)):
                return first, *rest
        return None

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths in stock that fill the gap exactly."""
        return self.exactly(gap, 1) or self.exactly(gap, 2) or self.exactly(gap, 3)


def plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go, from the number of pieces of each length.

    Returns rows of (length, number of its first piece, pieces a sequence, first sequence,
    offset), in order: from that piece on, so many of this length go into each sequence.
    There are a few rows for each length in use, whatever the counts.
    """
    stock = Stock(counts)
    used = np.zeros_like(counts)
    rows, sequence = [], 0
    while longest := stock.longest(capacity):
        pattern: Counter[int] = Counter()
        gap, length, copies = capacity, longest, 1
        while length:
            pattern[length] += copies
            stock.take(length, copies)
            gap -= length * copies
            if filling := gap and stock.filling(gap):
                for part in filling:
                    pattern[part] += 1
                    stock.take(part, 1)
                break
            length = stock.longest(gap)
            copies = length and max(1, min(int(stock.counts[length]), gap // length - 3))
        for length, copies in pattern.items():
            stock.take(length, -copies)
        times = min(int(stock.counts[length]) // copies for length, copies in pattern.items())
        offset = 0
        for length, copies in pattern.items():
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += times * copies
            stock.take(length, times * copies)
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a place in as few sequences of at most `capacity` ids as it can.

    `pieces` has a long column `length`, from 1 to `capacity`. Returns its rows with sequence_id
    and offset, the ids before the piece in its sequence; sequences have no gaps. Only the
    histogram of lengths reaches the driver, and only the plan made from it is broadcast.
    """
    rows = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    rows = rows.withColumn("part", F.shiftright("row", 33))  # the task that wrote the row
    counts = rows.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    shared = rows.sparkSession.sparkContext.broadcast(plan(histogram, capacity))

    names = pieces.columns
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    numbered = (rows.withColumn("inside", inside).join(starts, ["length", "part"])
                .select(*names, (F.col("before") + F.col("inside")).alias("number")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, copies, sequence, offset = shared.value.T
        keys = (length << NUMBER_BITS) + first
        for batch in batches:
            own, number = (batch.column(x).to_numpy() for x in ("length", "number"))
            at = np.searchsorted(keys, (own << NUMBER_BITS) + number, side="right") - 1
            number = number - first[at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in names), pa.array(sequence[at] + number // copies[at]),
                 pa.array(offset[at] + number % copies[at] * own)], names=[*names, "sequence_id", "offset"])

    return numbered.mapInArrow(run, StructType([*pieces.schema.fields]).add("sequence_id", LongType())
                               .add("offset", LongType()))


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length and ids, from placed pieces with their ids."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
