"""Benchmark decontamination by spaced-seed hashing.

Fixed masks hash some words of a window and ignore the others, so a test passage is still
found after words were replaced. Three masks of six words find every run of at least 12
words of which 80 % are equal: such a run holds 12 words with up to two replaced, 15 with
three or 20 with four. Test and training hashes are joined inside the scan of the documents;
around each hit, the two word sequences are aligned and compared in full. Items too short
for that are looked up as whole word sequences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.words import Words, mix, slices, window_hashes

MASKS = ("1101111", "111010011", "11100100011")
MIN_WORDS = 12
MIN_EQUAL_PERCENT = 80
"""A leak is at least 12 aligned words of which at least 80 % are equal, or a whole shorter item."""

BLOCK_BYTES = 8 << 20
"""Test text held by a task at a time; a larger benchmark is searched for in several blocks."""

SCHEMA = "doc_id long, item_id long, first_word long, n_words long, n_equal long"


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the kept words of the mask at each word."""
    n = max(0, len(hashes) - len(mask) + 1)
    out = np.zeros(n, np.uint64)
    for at, kept in enumerate(mask):
        if kept == "1":
            out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[at:at + n]
    return mix(out)


class SeedIndex:
    """The test items' words, and where each seed of each mask stands in them."""

    def __init__(self, ids: list[list[int | None]], texts: list[str]):
        self.ids = ids
        words = Words(pa.array(texts, pa.large_string()), lower=True)
        self.first, self.words = words.first, words.hashes()
        self.tables = []
        for mask in MASKS:
            at = within(self.first, mask)
            keys = seeds(self.words, mask)[at]
            order = np.argsort(keys, kind="stable")
            quick = np.zeros(1 << 20, bool)  # a first look that rules out most words
            quick[keys >> np.uint64(44)] = True
            self.tables.append((mask, quick, keys[order], at[order]))
        self.short = []
        sizes = words.counts
        for size in range(1, MIN_WORDS):
            items = np.flatnonzero(sizes == size)
            if len(items):
                keys = window_hashes(self.words, size)[self.first[items]]
                order = np.argsort(keys, kind="stable")
                self.short.append((size, keys[order], items[order]))

    def hits(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Distinct rows of (text, item, word of the text where the item's first word would stand)."""
        found = []
        for mask, quick, keys, places in self.tables:
            own = seeds(hashes, mask)
            at = np.flatnonzero(quick[own >> np.uint64(44)])
            low, high = np.searchsorted(keys, own[at], "left"), np.searchsorted(keys, own[at], "right")
            times = high - low
            at, start = np.repeat(at, times), np.repeat(low - np.cumsum(times) + times, times)
            place = places[start + np.arange(len(at))]
            text = np.searchsorted(words.first, at, "right") - 1
            item = np.searchsorted(self.first, place, "right") - 1
            whole = at + len(mask) <= words.first[text + 1]
            found.append(np.stack([text, item, at - (place - self.first[item])], axis=1)[whole])
        return np.unique(np.concatenate(found), axis=0)

    def copies(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Rows as of `leaks` for the first copy of each item under MIN_WORDS words in each text."""
        owner = words.text_of_word()
        for size, keys, items in self.short:
            own = window_hashes(hashes, size)
            low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
            at = np.flatnonzero((high > low) & (owner[:len(own)] == owner[size - 1:]))
            _, first = np.unique(owner[at] * len(keys) + low[at], return_index=True)
            for start in at[first].tolist():
                text = int(owner[start])
                for item in items[low[start]:high[start]].tolist():
                    yield text, item, start - int(words.first[text]), size, size

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, first word, words and equal words of the best overlap of each leaked item."""
        words = Words(texts, lower=True)
        hashes = words.hashes()
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, begin in self.hits(words, hashes).tolist():
            low = max(begin, int(words.first[text]))
            high = min(begin + int(self.first[item + 1] - self.first[item]), int(words.first[text + 1]))
            other = self.first[item] + low - begin
            equal = hashes[low:high] == self.words[other:other + high - low]
            start, end = longest(equal)
            if end - start >= MIN_WORDS:
                overlap = (int(equal[start:end].sum()), end - start, low + start - int(words.first[text]))
                best[text, item] = max(best.get((text, item), overlap), overlap)
        for (text, item), (same, length, start) in best.items():
            yield text, item, start, length, same
        yield from self.copies(words, hashes)


def within(first: np.ndarray, mask: str) -> np.ndarray:
    """Words at which the mask fits into one text."""
    last = np.repeat(first[1:], np.diff(first)) - len(mask)
    return np.flatnonzero(np.arange(len(last)) <= last)


def longest(equal: np.ndarray) -> tuple[int, int]:
    """The longest run of which at least MIN_EQUAL_PERCENT are equal."""
    surplus = np.concatenate([[0], np.cumsum(100 * equal.astype(np.int64) - MIN_EQUAL_PERCENT)])
    later = np.maximum.accumulate(surplus[::-1])[::-1]  # the largest surplus from here on
    end = np.searchsorted(-later, -surplus, "right") - 1
    start = int(np.argmax(end - np.arange(len(end))))
    return start, int(end[start])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Test passages found in documents.

    Returns a row per document row and leaked item: doc_id, item_id, the overlap's first word
    in the document, its words and how many of them are equal (case of A-Z aside). Items
    (item_id, text) of under 12 words are found where all their words stand in a row, so a
    one-word item is found in every document with that word. Items with equal texts are each
    reported; items without words match nothing, and repeated items count once. Null and empty
    texts have no leaks. Repeated documents and null ids keep their rows; other columns are
    ignored.
    """
    spark = docs.sparkSession
    items = (benchmark.where(F.col("text").isNotNull())
             .groupBy("text").agg(F.collect_set(F.struct(F.col("item_id").cast("long"))).alias("ids")))
    size = items.agg(F.sum(F.octet_length("text") + 8 * F.size("ids"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(SeedIndex([[i for i, in r["ids"]] for r in rows],
                                                         [r["text"] for r in rows]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    leaks = index.value.leaks(part.column("text"))
                    found = [(text, i, *overlap) for text, item, *overlap in leaks for i in index.value.ids[item]]
                    columns = [pa.array([row[i] for row in found], pa.int64()) for i in range(5)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(columns[0]), *columns[1:]],
                        names=["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        return texts.mapInArrow(run, SCHEMA)

    return reduce(DataFrame.unionAll, map(search, range(blocks)))
