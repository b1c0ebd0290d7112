"""Encoding, decoding and counting tokens against the tokenizer library."""

import random

import numpy as np
import sentencepiece

from clickwise.llm import token_counts
from clickwise.llm.mixing import mixed_corpus
from clickwise.llm.subwords import decode_ids, encode_texts, vocabulary


def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


ODD = ["", " ", "  two  spaces ", "tabs\tand\r\nlines\n\n", "<s>not special</s> <unk>", "日本語 emoji 🙂 \0", "x" * 5000, "ab " * 3000, "a     b"]


def test_without_dropout_ids_are_the_librarys(docs, rows, model_path):
    known = library(model_path)
    for r in encode_texts(docs, model_path, dropout=0.0).collect():
        assert r["ids"] == known.encode(r["row"]["text"] or "")
    encode = vocabulary(open(model_path, "rb").read()).encoder(0.0)
    assert encode(ODD, np.arange(len(ODD))).to_pylist() == known.encode(ODD)


def test_dropout_varies_by_seed_and_decodes_to_the_text(docs, model_path):
    first, again, other = (
        {r["row"]["doc_id"]: (r["ids"], r["decoded"], r["row"]["text"]) for r in decode_ids(encode_texts(docs, model_path, seed, 0.3), model_path).collect()}
        for seed in (1, 1, 2))
    assert first == again
    assert first != other
    assert all(decoded == (text or "") for found in (first, other) for _, decoded, text in found.values())
    known = vocabulary(open(model_path, "rb").read())
    for text in [*ODD, "a ▁ bar ▁▁"]:
        for dropout in (0.0, 0.5, 1.0):
            assert known.decode(known.encoder(dropout)([text], np.array([4]))[0].as_py()) == text


def test_counts_match_and_are_stored_once(spark, docs, rows, no_docs, model_path, tmp_path, monkeypatch):
    cache = str(tmp_path / "counts")
    want = {i: (len((t or "").encode()), len(library(model_path).encode(t or ""))) for i, t, *_ in rows}
    half = docs.where("doc_id % 2 = 0")
    assert token_counts.count_tokens(no_docs, model_path, cache).count() == 0
    for table in (half, docs, docs):
        got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(table, model_path, cache).collect()}
        assert got == {i: want[i] for i in got}
    assert len(got) == len(want)
    assert spark.read.parquet(cache).count() == len({t or "" for _, t, *_ in rows})


def test_units_segment_alike_alone_and_together(model_path):
    known = vocabulary(open(model_path, "rb").read())
    units = [" internationalisation", " straightforwardly", "réglementation", " " * 30, " aaaaaaaaaaaaaaaaaaaaaaaa", " THEORETICAL", "a"]
    draw = random.Random(5)
    for _ in range(20):
        skipped = [tuple(i for i in range(60) if draw.random() < 0.3) for _ in units]
        ids, sizes, _ = known.segment_many(units, skipped)
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [known.segment(u, s) for u, s in zip(units, skipped)]


def test_each_occurrence_of_a_word_is_drawn_anew(spark, model_path):
    text = " ".join(["internationalisation"] * 400)
    docs = spark.createDataFrame([(i, text, "web") for i in range(2)], "doc_id long, text string, source string")
    known = vocabulary(open(model_path, "rb").read())
    copies = encode_texts(mixed_corpus(docs, copy="copy", share=2.0), model_path, copy="copy").collect()
    assert sorted((r["row"]["doc_id"], r["row"]["copy"]) for r in copies) == [(0, 1), (0, 2), (1, 1), (1, 2)]
    assert len({tuple(r["ids"]) for r in copies}) == 4
    for r in copies:
        words = "|".join(known.bytes_of[i].decode() for i in r["ids"]).split(" ")[1:]
        assert len(set(words)) > 5
    one_merge = known.encoder(0.1)(["a" + " a" * 9999], np.array([1]))[0].as_py()
    assert 0.08 < (len(one_merge) - 10_000) / 10_000 < 0.12


def test_ids_from_elsewhere_and_empty_tables(spark, no_docs, model_path):
    known = vocabulary(open(model_path, "rb").read())
    broken = [known.byte_ids[32], known.byte_ids[0xC3]]  # a character cut in two
    fine = known.encoder(0.2)(["some text"], np.array([1]))[0].as_py()
    table = spark.createDataFrame([(1, broken), (2, None), (3, []), (4, fine)], "doc_id long, ids array<int>")
    assert {r["doc_id"]: r["decoded"] for r in decode_ids(table, model_path).collect()} == {1: "\ufffd", 2: "", 3: "", 4: "some text"}
    assert decode_ids(encode_texts(no_docs, model_path), model_path).count() == 0
