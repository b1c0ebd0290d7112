"""Count tokens of texts, encoding each distinct text once and never again.

Counts are stored in a table under the digest of the text and the digest of the tokenizer's file. A
run joins its documents to the stored counts, encodes one text for each digest that has none, and
appends those counts for later runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.tables import store
from clickwise.sources.tables import path_exists

CACHE = "content binary, n_tokens long, tokenizer string"


@cache
def tokenizer(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer of a model file's content, loaded once in each worker."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def count_tokens(docs: DataFrame, model_path: str, cache_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for whole texts, without begin, end or other added tokens.

    ``docs`` needs ``doc_id, text``; ``model_path`` is a SentencePiece model that the driver can read and
    ``cache_path`` a folder for the stored counts, made at the first run. A null text counts as empty:
    no bytes, no tokens. Repeated rows stay; other columns are ignored; an empty table gives an empty one.
    Runs may append at the same time: a text that both encode is stored twice with the same count.
    """
    spark, model = docs.sparkSession, Path(model_path).read_bytes()
    version = hashlib.sha256(model).hexdigest()
    content = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", content.alias("text"), F.unhex(F.sha2(content, 256)).alias("content"))
    keyed = store(texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")), "token-digests")

    def stored() -> DataFrame:
        if not path_exists(spark, cache_path):
            return spark.createDataFrame([], CACHE)
        return spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [len(tokenizer(model).encode(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    # One document stands for all with its text. Joined by document, a text that many share is moved once.
    missing = keyed.groupBy("content").agg(F.min("doc_id").alias("of")).join(stored(), "content", "left_anti")
    missing = missing.select("of", F.col("content").alias("missed")).hint("shuffle_hash")
    misses = texts.join(missing, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("content") == F.col("missed")))
    (misses.select("content", "text").mapInArrow(encode, "content binary, n_tokens long")
     .withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache_path))
    counts = store(stored().groupBy("content").agg(F.max("n_tokens").alias("n_tokens")), "token-counts")
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
