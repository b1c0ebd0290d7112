"""Mixing and sharding: budgets, balance and repeatability."""

import re
import zlib

import pytest

from clickwise.llm.mixing import mix, mixed_corpus
from clickwise.llm.sharding import shard


def filled(sizes, weights, share, most):
    """Targets by handing out the excess again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        level = (total - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        over = {s: most * sizes[s] for s in rest if weight[s] * level > most * sizes[s]}
        if not over:
            return full | {s: weight[s] * level for s in rest}
        full |= over


def test_mix_meets_the_targets(docs, rows):
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    source = {r[0]: r[3] for r in rows}
    sizes = {s: sum(words[i] for i in words if source[i] == s) for s in set(source.values())}
    goal = filled(sizes, (3, 1, 2), 1.5, 2)
    got = mix(docs).collect()
    assert {r["row"]["doc_id"]: r["size"] for r in got} == words
    assert all(r["row"]["size"] == "mine" for r in got)
    for s in sizes:
        own = [r for r in got if r["row"]["source"] == s]
        assert own[0]["source_size"] == sizes[s] and own[0]["target"] == pytest.approx(goal[s])
        taken = sum(r["size"] * r["copies"] for r in own)
        assert abs(taken - goal[s]) <= max(r["size"] for r in own)
        assert all(0 <= r["copies"] <= 2 for r in own)
    again = {r["row"]["doc_id"]: r["copies"] for r in mix(docs.repartition(5)).collect()}
    assert again == {r["row"]["doc_id"]: r["copies"] for r in got}
    corpus = mixed_corpus(docs)
    assert corpus.columns == docs.columns and corpus.count() == sum(again.values())


def test_shards_are_even_and_numbered(docs, rows):
    got = {r["doc_id"]: r for r in shard(docs, shards=4, ranges=64, sample=500).collect()}
    size = {i: len((t or "").encode()) + 1 for i, t, *_ in rows}
    assert {i: (r["size"], r["text_crc32"]) for i, r in got.items()} == {i: (size[i], zlib.crc32((t or "").encode())) for i, t, *_ in rows}
    for s in range(4):
        own = [r for r in got.values() if r["shard"] == s]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(size.values()) / 4) <= max(size.values())


def test_one_text_in_a_third_of_all_rows_is_divided(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'copy', concat('text ', id)) AS text")
    sizes = [r["bytes"] for r in shard(docs, ranges=64, sample=2000).groupBy("shard").agg({"size": "sum"}).withColumnRenamed("sum(size)", "bytes").collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 20


def test_nothing_and_texts_without_words(no_docs, docs):
    assert mix(no_docs).count() == 0
    assert shard(no_docs).count() == 0
    blank = docs.where("text IS NULL OR text = ''")
    assert {(r["size"], r["target"], r["copies"]) for r in mix(blank).collect()} == {(0, 0.0, 0)}
    assert shard(blank).count() == 2


def test_rows_without_an_id_are_taken_apart(spark):
    docs = spark.range(1000).selectExpr("CAST(NULL AS long) AS doc_id", "concat_ws(' ', 'a few words', id) AS text", "'a' AS source", "1 AS copy")
    got = mix(docs, share=1.3).collect()
    assert abs(sum(r["size"] * r["copies"] for r in got) - got[0]["target"]) <= 4
    assert mixed_corpus(docs, copy="copy").columns == ["doc_id", "text", "source", "copy"]
