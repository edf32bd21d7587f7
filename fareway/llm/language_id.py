"""Language identification by rank-order profiles.

A language's profile is its most frequent byte n-grams in order, counted over all training
texts. A text is given the language whose profile puts the text's own most frequent n-grams
least out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.words import Words, slices

PROFILE = 300
GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 17
UNKNOWN = "und"
SCHEMA = "doc_id long, lang_pred string, score double"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every n-gram; other ASCII characters than letters act as blanks."""
    words = Words(pc.utf8_lower(texts.fill_null("")))
    data = _LETTERS[words.data[:-8]].astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    key = np.zeros(len(data), np.uint32)
    owners, keys = [], []
    for n in GRAMS:
        size = max(0, len(data) - n + 1)
        key = key[:size] | data[n - 1:] << np.uint32(8 * (n - 1))
        # Runs of blanks say nothing about a language.
        kept = (owner[:size] == owner[n - 1:]) & (data[:size] != 32 if n == 1 else
                                                  (data[:size] != 32) | (data[1:size + 1] != 32))
        owners.append(owner[:size][kept])
        keys.append((key[kept] * np.uint32(0x9E3779B1) + np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(15))
    return np.concatenate(owners), np.concatenate(keys)


def learn(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, most frequent first, over all texts with a lang."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                names = part.column("lang").dictionary_encode()
                owner, keys = grams(part.column("text"))
                of = names.indices.to_numpy(zero_copy_only=False)[owner].astype(np.int64)
                count = np.bincount(of * BUCKETS + keys, minlength=len(names.dictionary) * BUCKETS)
                for i, name in enumerate(names.dictionary.to_pylist()):
                    total[name] = total.get(name, 0) + count[i * BUCKETS:(i + 1) * BUCKETS]
        for name, count in total.items():
            found = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(count[found])],
                names=["lang", "gram", "n"])

    counts = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
              .mapInArrow(run, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).toPandas()
    return {str(name): rows.sort_values("place")["gram"].to_numpy() for name, rows in top.groupby("lang")}


class Profiles:
    """The place of every n-gram in each language's profile."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE):
        self.size, self.names = size, sorted(profiles)
        self.places = np.full((len(self.names), BUCKETS), 2 * size, np.int32)  # out of place by `size` for any text
        for i, name in enumerate(self.names):
            self.places[i, profiles[name]] = np.arange(len(profiles[name]))

    def closeness(self, found: np.ndarray) -> np.ndarray:
        """How near a text's n-grams are to their places in each profile, from 0 to 1 (all in place)."""
        found, n = np.unique(found, return_counts=True)
        found = found[np.argsort(-n, kind="stable")[:self.size]]
        away = np.minimum(np.abs(self.places[:, found] - np.arange(len(found))), self.size)
        return 1 - away.sum(axis=1) / (self.size * max(len(found), 1))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and closeness of each text."""
        owner, keys = grams(texts)
        # All n-grams of each length stand in the order of the texts.
        starts = [0, *(np.flatnonzero(owner[1:] < owner[:-1]) + 1).tolist(), len(owner)]
        ends = [at + np.searchsorted(owner[at:to], np.arange(len(texts) + 1)) for at, to in zip(starts, starts[1:])]
        names, scores = [], np.zeros(len(texts))
        for i, text in enumerate(texts.to_pylist()):
            if not self.names or text is None or not (text.isalpha() or any(map(str.isalpha, text))):
                names.append(UNKNOWN)
                continue
            close = self.closeness(np.concatenate([keys[end[i]:end[i + 1]] for end in ends]))
            best = int(close.argmax())
            names.append(self.names[best])
            scores[i] = close[best]
        return names, scores


def identify(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Predict the language of every whole text from profiles learnt on the same table.

    Returns a row per input row: doc_id, lang_pred (a learnt lang value) and score (0 to 1).
    `learn_from` restricts the rows to learn from. A text that is null or has no letter is
    `und` with score 0, as is every text if no row has a lang. N-grams that a profile lacks
    count as furthest out of place, so a text in a language never seen scores near 0. Ties go to
    the first language by name. Repeated rows and null ids keep a row each; other columns are ignored.
    """
    known = docs if learn_from is None else docs.where(learn_from)
    shared = docs.sparkSession.sparkContext.broadcast(Profiles(learn(known)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                names, score = shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, SCHEMA)
