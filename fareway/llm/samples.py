"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000
"""At most this many labelled documents are used to fit a model."""


def labelled(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS,
             where: Column | None = None) -> DataFrame:
    """Texts with a 0/1 label: doc_id, text, label, for at most `rows` labelled ids.

    Which ids are taken depends on their hash alone, so it is the same on every run and
    layout. The sample of ids is bounded, hence broadcast, and no text is shuffled. Rows
    without id or label are left out; an id labelled twice counts once, with its larger label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if where is not None:
        known = known.where(where)
    ids = (known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
