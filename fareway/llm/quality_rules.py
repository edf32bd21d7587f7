"""Rule-based quality filter: base rules, then a hashed n-gram log-likelihood ratio.

Two multinomials over hashed byte n-grams are estimated: one from all trusted documents
(those labelled good), one from the whole raw corpus. A text's score is the mean log ratio
of its n-grams' probabilities; texts below a fixed threshold go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.words import BLANKS, Words, byte_flags, repeated, slices, totals

GRAM = 4
BUCKETS = 1 << 16
THRESHOLD = -0.25
"""Least mean log ratio per n-gram of a text that stays."""

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, score double")


def grams(words: Words) -> np.ndarray:
    """The bucket of the n-gram at each byte; the last ones of a text reach into the next bytes' zeros."""
    data = words.data[:-8].astype(np.uint32)
    key = np.zeros(len(data), np.uint32)
    for n in range(GRAM):
        key[:len(data) - n] |= data[n:] << np.uint32(8 * n)
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(16)


def whole(words: Words) -> np.ndarray:
    """Marks n-grams that lie within one text."""
    inside = np.ones(len(words.data) - 8, bool)
    for n in range(1, GRAM):
        ends = words.offsets[1:] - n
        inside[ends[ends >= words.offsets[:-1]]] = False
    return inside


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket's n-grams occur in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"))
                total += np.bincount(grams(words)[whole(words)], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])],
                                         names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    rows = (texts.select("text").mapInArrow(run, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts[rows["bucket"]] = rows["n"]
    return counts


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's probability, both smoothed towards the raw corpus."""
    base = (raw + 0.5) / (raw.sum() + 0.5 * BUCKETS)
    weight = 100.0 * BUCKETS ** 0.5
    return np.log((trusted + weight * base) / (trusted.sum() + weight) / base)


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Measure every document and decide which to keep.

    Returns a row per input row: doc_id, n_words, word_chars (code points in words),
    n_symbols, n_dup_lines (lines with a word that repeat an earlier line), n_repeat_words
    (words in 8-word windows standing twice or more), base_failed (fewer than 20 words, or
    over 30 % repeated), kept and the likelihood score. `labels` names trusted documents by
    quality = 1; without any, only the base rules decide. A null text is empty and fails.
    Repeated rows and null ids keep a row each; other columns are ignored.
    """
    # Texts outgrow a sort's memory long before the ids of one partition outgrow a hash table.
    good = labels.where("quality = 1").select("doc_id").hint("shuffle_hash")
    ratios = log_ratios(gram_counts(docs.join(good, "doc_id", "left_semi")), gram_counts(docs))
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    symbol, blank = byte_flags(SYMBOLS), byte_flags(BLANKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").fill_null("")
                words = Words(texts)
                data = words.data[:-8]
                n_words = words.counts
                chars = totals(~blank[data] & ((data & 0xC0) != 0x80), words.offsets)  # first bytes of characters
                repeats = totals(repeated(words, words.hashes(), WINDOW), words.first)
                inside = whole(words)
                score = np.zeros(len(data) + 1)
                np.cumsum(np.where(inside, shared.value[grams(words)], 0.0), out=score[1:])
                score = np.diff(score[words.offsets]) / np.maximum(totals(inside, words.offsets), 1)
                failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(n_words), pa.array(chars),
                    pa.array(totals(symbol[data], words.offsets)),
                    pa.array([repeated_lines(text) for text in texts.to_pylist()], pa.int64()),
                    pa.array(repeats), pa.array(failed), pa.array(~failed & (score >= threshold)), pa.array(score),
                ], names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "score"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, SCHEMA)


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))
