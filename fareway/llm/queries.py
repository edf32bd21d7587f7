"""The operators over the `documents` and `embeddings` tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm import (byte_bpe, centroid_clusters, decontamination, embedding_whitening, hilbert_shards, language_id,
                         near_duplicates, quality_rules, repeated_passages, sequence_packing, site_quality, token_counts,
                         toxicity)
from fareway.sources.tables import read_table


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32k piece model, and which exceed a 4,096-token context."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"),
                                     tokenizer_file("piece_bpe_32k.model"))


def document_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the multilingual 50k byte vocabulary and decoded again, as digests."""
    return byte_bpe.encode_digests(read_table(spark, tables_dir, "documents"),
                                   tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of all documents along a Hilbert curve over source, language and length."""
    return hilbert_shards.shard(read_table(spark, tables_dir, "documents"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures of every document and whether it stays in the corpus."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                            where=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify(read_table(spark, tables_dir, "documents"), learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in documents, words replaced or not."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every document from its text, its source and its source's language section."""
    return site_quality.classify(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose word pairs are at least 80 % the same, and the one to keep of each."""
    return near_duplicates.find(read_table(spark, tables_dir, "documents"), width=2)


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document has too, as digests."""
    return repeated_passages.remove(read_table(spark, tables_dir, "documents"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = sequence_packing.cut(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return sequence_packing.place(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings, with how tight each is and a digest of its centroid."""
    rows, centroids = centroid_clusters.cluster(read_table(spark, tables_dir, "embeddings"))
    sums = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    own = F.get(F.lit([sums.get(i, 0) for i in range(len(centroids))]).cast("array<long>"), "cluster")
    return rows.select("vec_id", "cluster", "distance", own.alias("cluster_inertia"),
                       F.lit(sum(sums.values())).cast("long").alias("inertia"),
                       F.get(F.lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their 32 leading principal components, scaled to unit variance: a row for each."""
    rows, fit = embedding_whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(F.lit(fit.explained).cast("array<double>"), "place").alias("explained"),
                    F.lit(fit.identity_error).alias("identity_error")))
