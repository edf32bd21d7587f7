"""Removal of passages that repeat across documents, by seed and extend.

Seeds are word runs of fixed length, thinned by winnowing: of the seeds inside each window
of the threshold's length, the one with the smallest hash is the window's anchor. Equal
windows have equal anchors, so documents are first joined on anchors alone. Around anchors
that several documents have, matches are then extended both ways, one word at a time, as far
as whole windows agree with an earlier document; overlapping windows add up to the longest
repeats. Documents with the same words throughout are one from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.words import Words, mix, slices, window_hashes
from fareway.session import stored


def smallest_in_runs(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:]) if len(values) > span else values[:0]
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if len(values) > rest else values[:0]


def windows_of(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, anchor and text of each window of `window` words within one text."""
    seed = max(1, 2 * window // 5)
    anchors = smallest_in_runs(window_hashes(words.hashes(), seed), window - seed + 1)
    text = words.text_of_word()
    start = np.flatnonzero(text[:len(anchors)] == text[window - 1:])
    return start, anchors[start], text[start]


def lists(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.ListArray:
    """The values of each row as a list; `owner` is ascending."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)),
                                    pa.array(values))


def describe(docs: DataFrame, window: int) -> DataFrame:
    """Per text: its hash, words, a hash and a digest of their sequence, and its windows' anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").fill_null("")
                words = Words(texts)
                order = np.arange(len(words)) - np.repeat(words.first[:-1], words.counts)
                scan = np.zeros(len(words) + 1, np.uint64)
                np.cumsum(mix(words.hashes() ^ mix(order.astype(np.uint64))), out=scan[1:])
                sequence = mix(scan[words.first[1:]] - scan[words.first[:-1]] + words.counts.astype(np.uint64))
                _, anchors, owner = windows_of(words, window)
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
                digests = [hashlib.sha256(b" ".join(text.encode().split())).hexdigest() for text in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_hash"), pa.array(words.counts),
                    pa.array(sequence.view(np.int64)), pa.array(digests, pa.string()), lists(anchors[new].view(np.int64), owner[new], len(part)),
                ], names=["doc_id", "text_hash", "n_words", "sequence", "sha256", "anchors"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, n_words long, sequence long, sha256 string, anchors array<long>")


def around_anchors(candidates: DataFrame, window: int) -> DataFrame:
    """Each candidate's text with the start and hash of its windows that have a shared anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"))
                start, anchors, owner = windows_of(words, window)
                shared = part.column("shared")
                of = np.repeat(np.arange(len(part)), shared.value_lengths().to_numpy())
                known = np.unique(mix(shared.flatten().to_numpy().view(np.uint64)) ^ of.astype(np.uint64))
                hit = np.isin(mix(anchors) ^ owner.astype(np.uint64), known)
                start, owner = start[hit], owner[hit]
                hashes = window_hashes(words.hashes(), window)[start].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("sequence"), part.column("text"),
                    lists((start - words.first[owner]).astype(np.int32), owner, len(part)),
                    lists(hashes, owner, len(part)),
                ], names=["doc_id", "sequence", "text", "starts", "hashes"])

    return candidates.select("doc_id", "sequence", "text", "shared").mapInArrow(
        run, "doc_id long, sequence long, text string, starts array<int>, hashes array<long>")


def outside(n_words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Marks the words outside all windows that begin at `starts`."""
    edges = np.zeros(n_words + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return np.cumsum(edges[:-1]) == 0


def cut_text(text: str, starts: np.ndarray, window: int) -> str:
    """The text without those windows; a removed word takes the blanks after it along."""
    words = Words(pa.array([text]))
    kept = np.repeat(np.r_[True, outside(len(words), starts, window)],
                     np.diff(np.r_[0, words.start, len(words.data) - 8]))
    return words.data[:-8][kept].tobytes().decode()


def repeats(docs: DataFrame, described: DataFrame, window: int) -> DataFrame:
    """doc_id, sequence, text and the starts of windows that an earlier document has too.

    Only documents with such windows appear, and of those with equal words only the first.
    """
    first = (described.where(F.col("doc_id").isNotNull() & (F.col("n_words") >= window))
             .groupBy("sequence").agg(F.min("doc_id").alias("doc_id"), F.any_value("anchors").alias("anchors")))
    anchored = first.select("doc_id", "sequence", F.explode("anchors").alias("anchor"))
    shared = (anchored.groupBy("anchor").agg(F.min("sequence").alias("a"), F.max("sequence").alias("b"))
              .where("a <> b").select("anchor"))
    wanted = (anchored.join(shared, "anchor").groupBy("doc_id", "sequence")
              .agg(F.collect_set("anchor").alias("shared")))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    near = stored(around_anchors(texts.join(wanted, "doc_id"), window), "windows")

    opened = near.select("doc_id", "sequence", F.explode(F.arrays_zip("starts", "hashes")).alias("w"))
    opened = opened.select("doc_id", "sequence", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash"))
    # Stored, so that the join reads both sides afresh and a very common passage is split over tasks.
    earliest = stored(opened.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                      .where("first < last").select("hash", "first"), "earliest")
    found = (opened.join(earliest, "hash").where("doc_id > first")
             .groupBy("doc_id", "sequence").agg(F.collect_set("start").alias("starts")))
    return near.select("doc_id", "sequence", "text").join(found, ["doc_id", "sequence"])


def remove(docs: DataFrame, window: int = 50) -> DataFrame:
    """Digest of every document after removing passages that earlier documents have too.

    A word goes if it lies in a run of `window` words that also stands in a document with a
    smaller doc_id; runs are judged on the input. Returns a row per input row: doc_id,
    n_words, n_removed and kept_sha256 (of the kept words joined by one blank). A null text
    has no words. A row without id loses nothing and takes nothing from others; rows repeated
    under one id do not count as earlier. Other columns are ignored.
    """
    described = stored(describe(docs, window), "passages")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True):
                words = text.encode().split()
                kept.append([words[i] for i in np.flatnonzero(outside(len(words), np.array(starts), window))])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("sequence"), pa.array(map(len, kept), pa.int64()),
                pa.array([hashlib.sha256(b" ".join(x)).hexdigest() for x in kept], pa.string()),
            ], names=["doc_id", "sequence", "n_kept", "cut_sha256"])

    cut = (repeats(docs, described, window)
           .mapInArrow(run, "doc_id long, sequence long, n_kept long, cut_sha256 string")
           .dropDuplicates(["doc_id", "sequence"]))
    first = described.groupBy("sequence").agg(F.min("doc_id").alias("first"))
    copy = (F.col("doc_id") > F.col("first")) & (F.col("n_words") >= window)
    return (described.drop("anchors", "text_hash").join(first, "sequence").join(cut, ["doc_id", "sequence"], "left")
            .select("doc_id", "n_words",
                    F.when(copy, F.col("n_words")).otherwise(F.col("n_words") - F.coalesce("n_kept", "n_words"))
                    .alias("n_removed"),
                    F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut_sha256", "sha256"))
                    .alias("kept_sha256")))


def cut(docs: DataFrame, window: int = 50) -> DataFrame:
    """The documents without passages that earlier documents have too, by the rules of `remove`.

    All columns stay; `n_chars`, if there, is brought up to date. Text between the removed
    words stays as it was. Documents of which no word is left are dropped.
    """
    described = stored(describe(docs, window), "passages")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut_text(text, np.array(starts), window) for text, starts in
                     zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"),
                                              pa.array(texts, pa.string())], names=["cut_id", "text_hash", "cut_text"])

    first = described.groupBy("sequence").agg(F.min("doc_id").alias("first"))
    copies = (described.where(F.col("n_words") >= window).join(first, "sequence").where("doc_id > first")
              .select(F.col("doc_id").alias("cut_id"), "text_hash", F.lit("").alias("cut_text")))
    changed = (repeats(docs, described, window).withColumn("text_hash", F.xxhash64("text"))
               .mapInArrow(run, "cut_id long, text_hash long, cut_text string")
               .unionAll(copies).dropDuplicates(["cut_id", "text_hash"]))
    same = (docs["doc_id"] == changed["cut_id"]) & (F.xxhash64(docs["text"]) == changed["text_hash"])
    out = docs.join(changed, same, "left").where("cut_text is null or cut_text rlike '[^ \\t-\\r]'")
    new = {"text": F.coalesce("cut_text", docs["text"])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("cut_text").isNull(), docs["n_chars"]).otherwise(
            F.length("cut_text").cast(docs.schema["n_chars"].dataType))
    return out.select(*(new.get(name, docs[name]).alias(name) for name in docs.columns))
