"""Corpus preparation: the stages that turn raw documents into encoded training text.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one before it
kept. All but the last return documents with their own columns; the last returns token ids.
A row without doc_id can't be named by a verdict and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.llm import byte_bpe, decontamination, near_duplicates, repeated_passages, site_quality
from fareway.llm.queries import tokenizer_file
from fareway.session import stored
from fareway.sources.tables import read_table


def without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose id is not among the verdicts."""
    return docs.join(verdicts.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return without(docs, site_quality.classify(docs, read_table(spark, tables_dir, "labels")).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return without(docs, near_duplicates.find(docs).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has too."""
    return repeated_passages.cut(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without(docs, decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each remaining document, checked by decoding them."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
