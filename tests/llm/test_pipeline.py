"""The corpus pipeline from made-up documents to token ids."""

import random
import tempfile

import pytest

import corpus_pipeline
from clickwise.llm.subwords import decode_ids


@pytest.fixture(scope="module")
def folder(spark):
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choice(["one", "two", "three", "four", "five", "six", "seven"]) + str(draw.randrange(90)) for _ in range(n))
    rows = [(i if i % 11 else None, text(80) + "\n" + text(70), ["a", "b", None][i % 3], "mine", 7) for i in range(60)]
    rows += [(3, rows[3][1], "b", "mine", 7), (3, text(90), "b", "mine", 7), (101, rows[5][1], "a", "mine", 7),
             (102, text(60) + "\n" + rows[7][1].split("\n")[0], "a", "mine", 7), (103, None, "a", None, 7), (104, "too short", "a", None, 7)]
    path = tempfile.mkdtemp(prefix="clickwise-corpus-")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string, size int").selectExpr("*", "'en' AS lang")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_all_stages_take_odd_rows_and_other_columns(spark, folder, model_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert set(docs.columns) == {"doc_id", "text", "source", "copy", "size", "lang"}, name
    encoded = corpus_pipeline.run(spark, folder)
    ids = [r["doc_id"] for r in encoded.collect()]
    assert {103, 104}.isdisjoint(ids) and {3, 6, 9, 102} <= set(ids)
    decoded = {r["decoded"] for r in decode_ids(encoded, model_path).collect()}
    # One document lost a line and one, a copy, both of its lines.
    assert len(decoded - texts - {""}) == 1


def test_an_empty_table_and_no_further_columns(spark, folder):
    path = tempfile.mkdtemp(prefix="clickwise-corpus-")
    spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source", "lang").limit(0).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
