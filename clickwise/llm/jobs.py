"""The corpus operators over a folder of tables: ``documents``, ``labels`` and ``embeddings``.

Each job takes a session and the folder, works on whole tables and returns one row for each document,
or for each query and result in ``nearest_embeddings``. Tokenizer files are looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import (line_dedup, mixing, near_dedup, nearest_vectors, perplexity, quality_rules, ranked_search,
                           repeated_passages, sharding, similar_texts, subwords, token_counts)
from clickwise.llm.tables import read
from clickwise.workspace import Workspace

MODEL = "piece_bpe_32k.model"
#: Documents with more tokens don't fit a training sequence.
TOKEN_LIMIT = 4096


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every text with a tenth of the merges dropped, and whether they decode to the text."""
    encoded = subwords.encode_texts(read(spark, data_dir, "documents"), model_path(), seed=1, dropout=0.1)
    decoded = subwords.decode_ids(encoded, model_path())
    text = F.coalesce("row.text", F.lit(""))
    return decoded.select("row.doc_id", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == text).alias("lossless"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every text and the smallest document id of its group of near-copies."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents"))


def readable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every text under a model of all documents labelled good and harmless, and who passes."""
    labels = read(spark, data_dir, "labels")
    trusted = labels.where("quality = 1 AND coalesce(toxic, 0) = 0")
    return perplexity.classify(read(spark, data_dir, "documents"), trusted, labels.where("quality = 0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with half as many words again takes from each document, its sources weighed 3, 1, 2."""
    return mixing.mix(read(spark, data_dir, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document in eight shards of nearly equal bytes."""
    return sharding.shard(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by integer inner product."""
    vectors = nearest_vectors.scaled(read(spark, data_dir, "embeddings"))
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every text, and whether they are too many for one training sequence.

    Counts are stored in a folder of this run; pass a lasting one to ``count_tokens`` to reuse them.
    """
    counts = Workspace.fresh(spark, "token-cache").path("counts")
    return token_counts.count_tokens(read(spark, data_dir, "documents"), model_path(), counts).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and repetition counts of every text and the verdict of rules and classifier."""
    judged = quality_rules.apply_quality_rules(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.select("row.doc_id", "rules.*")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without passages of 50 bytes that an earlier document holds."""
    return repeated_passages.drop_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without lines that an earlier document holds."""
    return line_dedup.drop_repeated_lines(read(spark, data_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document among those that share 85% of their five-word shingles, and who stays."""
    return similar_texts.similar_groups(read(spark, data_dir, "documents"))


def documents_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return ranked_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=10)
