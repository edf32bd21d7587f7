"""Toxicity scores by a factorization machine over hashed terms.

A text's terms are its lower-cased words without outer punctuation, and the words' first
few bytes, which stand for stems. All of them are hashed into one large space. The machine adds
a weight per term and, for each pair of terms, the product of two short vectors: an insult
beside a mention of a group scores higher than the two weights add up to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.samples import labelled
from fareway.llm.words import Words, mix, slices, span_hashes

STEM_BYTES = (4, 5, 6, 8)
SLOT_BITS = 18
"""Terms are hashed into 2 ** SLOT_BITS slots."""

FACTORS = 8
SURE = 6.0
"""A term counts in full from so many standard errors between its labels and all labels."""

FLOOR = 0.2
"""Share of a term's strength that depends on its frequency alone, as it may matter in a pair only."""

SCHEMA = "doc_id long, score double, predicted int"

_LETTER = np.ones(256, bool)
_LETTER[:128] = [chr(i).isalnum() for i in range(128)]


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each text's words and stems, each once: where each text's begin and end, and all slots."""
    words = Words(texts, lower=True)
    letters = np.flatnonzero(_LETTER[words.data[:-8]])
    start = np.append(letters, len(words.data))[np.searchsorted(letters, words.start)]
    end = np.append(-1, letters)[np.searchsorted(letters, words.end)] + 1
    size, text = end - start, words.text_of_word()
    hashes = [span_hashes(words.data, start[size > 0], end[size > 0])]
    owners = [text[size > 0]]
    for n in STEM_BYTES:
        long = size > n
        hashes.append(mix(span_hashes(words.data, start[long], start[long] + n)))
        owners.append(text[long])
    bits = np.uint64(SLOT_BITS)
    keys = np.unique(np.concatenate(owners).astype(np.uint64) << bits | np.concatenate(hashes) >> np.uint64(64) - bits)
    ends = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << bits)
    return ends, (keys & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int32)


def row_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring ends."""
    out = np.zeros((len(ends) - 1, *values.shape[1:]), values.dtype)
    some = ends[1:] > ends[:-1]
    if some.any():
        out[some] = np.add.reduceat(values, ends[:-1][some])
    return out


class FactorizationMachine:
    """A bias and, for every slot, a strength, a weight and a vector."""

    def __init__(self, bias: float, strength: np.ndarray):
        draw = np.random.default_rng(0)
        self.bias, self.strength = bias, strength
        self.weights = np.zeros(len(strength), np.float32)
        self.vectors = draw.normal(0, 0.02, (len(strength), FACTORS)).astype(np.float32)

    def margin(self, ends: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of label 1 for each text, its summed vectors, and the terms' own vectors."""
        strength = self.strength[slots]
        own = self.vectors[slots] * strength[:, None]
        summed = row_sums(own, ends)
        pairs = (summed ** 2).sum(axis=1) - row_sums((own ** 2).sum(axis=1), ends)
        return self.bias + row_sums(self.weights[slots] * strength, ends) + pairs / 2, summed, own

    def score(self, ends: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self.margin(ends, slots)[0].astype(float), -30, 30)))

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, epochs: int = 10, batch: int = 256, rate: float = 0.05,
            penalty: float = 1e-5) -> FactorizationMachine:
        """Minimise the logistic loss in small batches of texts, given as their slots.

        Steps shrink for each slot with its own past slopes, so rare terms learn as fast as
        frequent ones.
        """
        slots = 1 << SLOT_BITS
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
        n, ones = np.zeros((2, slots))
        for at in range(0, len(rows), batch):
            found = np.concatenate(rows[at:at + batch])
            own = np.repeat(labels[at:at + batch], [len(row) for row in rows[at:at + batch]])
            n += np.bincount(found, minlength=slots)
            ones += np.bincount(found, own, slots)
        errors = np.abs(ones - share * n) / np.sqrt(share * (1 - share) * n + 1)
        strength = (1 - FLOOR) * np.minimum(errors / SURE, 1) ** 2 + FLOOR * n / (n + 30)
        model = cls(float(np.log(share / (1 - share))), strength.astype(np.float32))

        past = np.full((2, slots), 1e-3, np.float32)
        draw = np.random.default_rng(0)
        for _ in range(epochs):
            order = draw.permutation(len(rows))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                own_slots = np.concatenate([rows[i] for i in some])
                sizes = np.array([len(rows[i]) for i in some])
                ends = np.append(0, np.cumsum(sizes))
                margin, summed, own = model.margin(ends, own_slots)
                error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[some]
                touched, place = np.unique(own_slots, return_inverse=True)
                slope = np.repeat(error, sizes) * model.strength[own_slots]
                others = slope[:, None] * (np.repeat(summed, sizes, axis=0) - own)
                weights = np.bincount(place, slope, len(touched)) + penalty * len(some) * model.weights[touched]
                vectors = np.stack([np.bincount(place, column, len(touched)) for column in others.T], axis=1)
                vectors += penalty * len(some) * model.vectors[touched]
                past[0, touched] += weights ** 2
                past[1, touched] += (vectors ** 2).mean(axis=1)
                model.weights[touched] -= rate * weights / np.sqrt(past[0, touched])
                model.vectors[touched] -= rate * vectors / np.sqrt(past[1, touched])[:, None]
                model.bias -= rate * float(error.mean()) / 10
        return model


def train(docs: DataFrame, labels: DataFrame, where: Column | None = None) -> FactorizationMachine:
    """A machine fitted on a bounded sample of the labelled documents that `where` admits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ends, slots = terms(part.column("text"))
                rows = [slots[at:to].tobytes() for at, to in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.binary()), part.column("label")],
                                                 names=["doc_id", "row", "label"])

    sample = labelled(docs, labels, "toxic", where=where).select("doc_id", "text", "label")
    found = sample.mapInArrow(run, "doc_id long, row binary, label int").toPandas().sort_values(["doc_id", "row"])
    return FactorizationMachine.fit([np.frombuffer(row, np.int32) for row in found["row"]], found["label"].to_numpy(float))


def score(docs: DataFrame, labels: DataFrame, where: Column | None = None) -> DataFrame:
    """Score every whole text's toxicity with a machine fitted on `labels`.

    Returns a row per input row: doc_id, score (0 to 1) and predicted (1 from 0.5). `where`
    restricts the labels to learn from. A null or empty text has no terms and gets about the
    share of toxic texts. Without labels every score is near 0. Repeated rows and null ids keep
    a row each; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, where))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = model.value.score(*terms(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, SCHEMA)
