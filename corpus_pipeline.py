"""Turn raw documents into token ids for training, in five stages.

Documents of poor quality go, then lines that repeat across documents, then near-copies. Sources are
mixed to their weights, which repeats some documents, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import jobs, line_dedup, mixing, near_dedup, quality_rules, subwords
from clickwise.llm.tables import read, store


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules.apply_quality_rules(docs, read(spark, data_dir, "labels"))
    return judged.where("rules.kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds; ``n_chars``, if there, follows the text."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(F.when(F.col("n_dropped") > 0, row).otherwise(F.col("row")).alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; ``copy`` numbers the copies of each, replacing such a column."""
    return mixing.mixed_corpus(docs, copy="copy")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, source, lang, ids``: the token ids of every document."""
    encoded = subwords.encode_texts(docs, jobs.model_path(), seed=1, dropout=0.1, copy="copy")
    return encoded.select("row.doc_id", "row.source", "row.lang", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
