"""Quality classifier with hierarchical empirical Bayes over sites and their sections.

A logistic model reads evidence from each text. Its mean verdict per site and per section of
a site, gathered over all documents, gives each place a rate of good documents: a section's
rate is shrunk towards its site's, and a site's towards the corpus's, so that sparse places say
little. How strongly, the places themselves tell: the more alike their rates, the more the
wider rate counts. The shrunk rate then replaces the training sample's base rate as the prior
of the place's documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.samples import labelled
from fareway.llm.words import Words, byte_flags, repeated, slices, totals
from fareway.session import stored

PSEUDO_DOCUMENTS = (2.0, 2_000.0)
"""Least and largest weight of the wider level's rate, in documents."""

RATE_BOUNDS = (0.02, 0.98)
"""A place alone never decides a document."""

_MARKS = {"symbols": b"#*$%&<>", "bars": b"|", "exclamations": b"!", "digits": b"0123456789",
          "capitals": bytes(range(65, 91)), "stops": b".,;:?", "lines": b"\n"}
_FLAGS = {name: byte_flags(characters) for name, characters in _MARKS.items()}


N_EVIDENCE = 5 + len(_MARKS)


def evidence(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: length, word shape, character shares and repetition."""
    words = Words(texts)
    data = words.data[:-8]
    n_words, size = words.counts, np.maximum(np.diff(words.offsets), 1)
    some = np.maximum(n_words, 1)
    hashes = words.hashes()
    text = words.text_of_word()
    same = np.zeros(len(words), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    columns = [np.log1p(n_words), np.minimum(totals(words.end - words.start, words.first) / some, 30) / 10,
               totals(same, words.first) / some, totals(repeated(words, hashes, 4), words.first) / some]
    columns += [np.sqrt(totals(flags[data], words.offsets) / size) for flags in _FLAGS.values()]
    return np.stack([np.ones(len(n_words)), *columns], axis=1)


def fit(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    weights = np.zeros(rows.shape[1])
    ridge = np.full(rows.shape[1], penalty)
    ridge[0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + ridge * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Weights of the text model and the good share of its bounded training sample."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(evidence(part.column("text")).tolist(), pa.list_(pa.float64())), part.column("label")],
                    names=["row", "label"])

    sample = (labelled(docs, labels, "quality").select("text", "label")
              .mapInArrow(run, "row array<double>, label int").toPandas())
    if sample["label"].nunique() < 2:  # nothing to tell apart: every text gets the labels' own rate
        base = 0.98 if sample.empty else float(np.clip(sample["label"].mean(), *RATE_BOUNDS))
        return np.array([np.log(base / (1 - base)), *np.zeros(N_EVIDENCE - 1)]), base
    rows, good = np.stack(sample["row"].to_numpy()), sample["label"].to_numpy(float)
    return fit(rows, good), float(good.mean())


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def prior_weight(places: DataFrame, good: str, n: str, wider: Column) -> float:
    """Documents that the wider level's rate counts for, from how far places differ from it.

    Places that differ no more than chance makes them share one rate, and get the largest weight.
    This is the moment estimate for beta-distributed rates.
    """
    rate = F.least(F.greatest(wider, F.lit(RATE_BOUNDS[0])), F.lit(RATE_BOUNDS[1]))
    surplus = (F.col(good) - F.col(n) * rate) ** 2 / (F.col(n) * rate * (1 - rate))
    total, more, count = places.agg(F.sum(surplus), F.sum(F.col(n) - 1), F.count("*")).first()
    alike = (total - count) / more if more else 0.0  # correlation of documents within a place
    least, largest = PSEUDO_DOCUMENTS
    return min(max(1 / alike - 1, least), largest) if alike > 0 else largest


def classify(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
             least: float = 0.5) -> DataFrame:
    """Judge every document's quality from its text, its site and its section of the site.

    Returns a row per input row: doc_id, text_score (the text model alone), site_rate,
    section_rate, score and kept (score at least `least`). `site` and `section` name columns
    of `docs`; nulls form a place of their own. A null text is an empty one. Repeated rows and
    null ids keep a row each and count as often as they stand; other columns are ignored.
    Labels of one kind alone tell nothing about texts: every text then gets their rate, and is
    kept if they are good or if there are none.
    """
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], "doc_id long, text_score double, site_rate double, "
                                         "section_rate double, score double, kept boolean")
    weights, base = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = 1 / (1 + np.exp(-np.clip(evidence(part.column("text")) @ weights, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("site"), part.column("section"), pa.array(score)],
                    names=["doc_id", "site", "section", "text_score"])

    place = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias)
             for name, alias in ((site, "site"), (section, "section"))]
    texts = docs.select(F.col("doc_id").cast("long"), "text", *place)
    # Read twice: for the rates and for the verdicts.
    scored = stored(texts.mapInArrow(run, "doc_id long, site string, section string, text_score double"), "site-quality")

    sections = scored.groupBy("site", "section").agg(F.sum("text_score").alias("good"), F.count("*").alias("n"))
    sites = sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    corpus = sites.agg((F.sum("site_good") / F.sum("site_n")).alias("rate")).first()["rate"]
    shrunk = lambda good, n, wider, weight: (F.col(good) + weight * wider) / (F.col(n) + weight)
    by_site = prior_weight(sites, "site_good", "site_n", F.lit(corpus))
    known = sections.join(sites, "site").withColumn("site_rate", shrunk("site_good", "site_n", F.lit(corpus), by_site))
    by_section = prior_weight(known, "good", "n", F.col("site_rate"))
    rates = (known.withColumn("section_rate", shrunk("good", "n", F.col("site_rate"), by_section))
             .select("site", "section", "site_rate", "section_rate"))
    bounded = lambda p: F.least(F.greatest(p, F.lit(RATE_BOUNDS[0])), F.lit(RATE_BOUNDS[1]))
    sure = F.least(F.greatest("text_score", F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = log_odds(sure) - log_odds(F.lit(base)) + log_odds(bounded(F.col("section_rate")))
    return (scored.join(rates, ["site", "section"])
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "text_score", "site_rate", "section_rate", "score",
                    (F.col("score") >= least).alias("kept")))
