"""Quality rules, classifier and perplexity, on made-up prose and made-up junk."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm import perplexity
from clickwise.llm.quality_rules import COUNTS, apply_quality_rules


def prose_and_junk(count=600):
    draw = random.Random(8)
    syllables = ["the", "an", "re", "tion", "ou", "er", "st", "ble"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 3)))
    for i in range(count):
        good = i % 3 > 0
        words = [word() for _ in range(draw.randint(60, 200))]
        yield i, " ".join(words if good else [w.upper() + draw.choice(["!!", "$$$", "###"]) for w in words]), ["en", "fr"][i % 2], int(good)


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(list(prose_and_junk()), "doc_id long, text string, lang string, quality int").cache()


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_counts_and_base_rules(docs, no_docs, labelled):
    for r in apply_quality_rules(docs, labelled.limit(0)).collect():
        want = slow_counts(r["row"]["text"])
        assert [r["rules"][c] for c in COUNTS] == want
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert (r["rules"]["base_failed"], r["rules"]["kept"]) == (failed, not failed)
    assert apply_quality_rules(no_docs, labelled).count() == 0


def test_classifier_on_texts_without_a_label(labelled):
    seen = labelled.where("doc_id < 400").select("doc_id", "quality")
    judged = apply_quality_rules(labelled, seen).where("row.doc_id >= 400").select("row.quality", "rules.kept", "rules.base_failed")
    right = judged.where("NOT base_failed").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_perplexity_tells_prose_from_junk(labelled, no_docs):
    trusted = labelled.where("doc_id < 400 AND quality = 1")
    got = {r["doc_id"]: r for r in perplexity.classify(labelled, trusted).collect()}
    unseen = [r for r in labelled.collect() if r["doc_id"] >= 400]
    assert sum(got[r["doc_id"]]["kept"] == bool(r["quality"]) for r in unseen) / len(unseen) > 0.95
    assert perplexity.classify(no_docs, trusted).count() == 0
    for r in perplexity.classify(labelled, trusted, shards=50).collect():  # many shards add up to the same
        assert r["perplexity"] == pytest.approx(got[r["doc_id"]]["perplexity"])


def test_odd_trusted_texts_do_not_let_repeated_words_pass(spark, labelled):
    # Made-up junk: texts that repeat one word, and a few shouted texts that are trusted by mistake.
    repeated = [(1000 + i, " ".join([word] * 120), ["en", "fr"][i % 2], 0) for i, word in enumerate(["tiou", "blan", "erthst", "nouer", "ouble", "stre"] * 20)]
    odd = [(2000 + i, "THE!! TION$$$ " * 50, ["en", "fr"][i % 2], 1) for i in range(20)]
    docs = labelled.where("quality = 1").union(spark.createDataFrame(repeated + odd, labelled.schema))
    seen = docs.where("doc_id < 400 OR doc_id BETWEEN 1000 AND 1059 OR doc_id >= 2000 AND doc_id % 10 < 2")
    judged = perplexity.classify(docs, seen.where("quality = 1"), seen.where("quality = 0")).where("doc_id < 2000").join(
        seen, "doc_id", "left_anti").join(docs.select("doc_id", "quality"), "doc_id")
    kept = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.05
    assert kept[1] > 0.85


def plain_model(texts):
    """Interpolated modified Kneser-Ney over pairs of words, with dictionaries."""
    number = lambda w: int(perplexity.numbered(w.encode())[1]) if w != "\n" else int(perplexity.numbered(b"")[0])
    counts = Counter(p for t in texts for w in [["\n", *t.split()]] for p in zip(map(number, w), map(number, w[1:])))
    follows = Counter(b for _, b in counts)

    def discount(table):
        n = [max(1, sum(c == i for c in table.values())) for i in (1, 2, 3, 4)]
        taken = [min(i, max(0.1, i - (i + 1) * n[0] / (n[0] + 2 * n[1]) * n[i] / n[i - 1])) for i in (1, 2, 3)]
        return lambda c: taken[min(c, 3) - 1] if c else 0

    of_pair, of_word = discount(counts), discount(follows)
    free = sum(map(of_word, follows.values())) / len(counts)
    alone = lambda b: (follows[b] - of_word(follows[b])) / len(counts) + free / perplexity.WORDS

    def probability(first, second):
        a, b = number(first), number(second)
        after = {k: c for k, c in counts.items() if k[0] == a}
        if not after:
            return alone(b)
        return (counts[a, b] - of_pair(counts[a, b]) + sum(map(of_pair, after.values())) * alone(b)) / sum(after.values())

    return probability


def test_perplexity_matches_a_plain_model(spark):
    trusted = ["the cat sat on the mat", "the cat ran", "a dog sat on the cat", "the dog sat", "on the mat the dog ran"]
    texts = [*trusted, "the dog sat on a mat", "unknown words the cat", "cat", "", None, "the cat ran"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    probability = plain_model(trusted)
    for shards in (1, 7):
        counts = perplexity.count_pairs(docs.where("doc_id < 5"), shards)
        got = {r["doc_id"]: r["perplexity"] for r in perplexity.score(docs, counts, shards).collect()}
        for i, text in enumerate(texts):
            words = ["\n", *(text or "").split()]
            want = math.exp(-sum(math.log(probability(*p)) for p in zip(words, words[1:])) / (len(words) - 1)) if len(words) > 1 else None
            assert got[i] == (want and pytest.approx(want, rel=1e-4))


def test_rows_with_given_ids(spark, monkeypatch):
    docs = spark.range(-500, 500).selectExpr("id AS doc_id", "'text' AS text").union(spark.createDataFrame([(None, "x"), (3, "again")], "doc_id long, text string"))
    ids = docs.where("doc_id % 3 = 0").select("doc_id").distinct()
    for marks in (perplexity.ID_MARKS, 8):  # the second is far too small
        monkeypatch.setattr(perplexity, "ID_MARKS", marks)
        got = [r["doc_id"] for r in perplexity.with_ids(docs, ids).collect()]
        assert sorted(got) == sorted([i for i in range(-500, 500) if i % 3 == 0] + [3])


def test_probabilities_after_a_word_add_up_to_one(labelled):
    counts = perplexity.count_pairs(labelled.where("quality = 1"), 3)
    words = perplexity.word_tables(counts)
    pair, n = (np.concatenate(c) for c in zip(*(perplexity.unpack(r["body"], "i8", "u4") for r in counts.collect())))
    for first in (*perplexity.numbered(b"the an tion"), 12345):
        after = first << perplexity.BITS | np.arange(perplexity.WORDS)
        own = pair >> perplexity.BITS == first
        p = words.unseen(after)
        p[pair[own] & (perplexity.WORDS - 1)] = words.seen(pair[own], n[own])
        assert p.sum() == pytest.approx(1, rel=1e-4)


def test_odd_texts_have_a_verdict(docs):
    got = {r["doc_id"]: r for r in perplexity.classify(docs, docs.where("doc_id > 60")).collect()}
    assert len(got) == docs.count()
    assert got[0]["perplexity"] is None and not got[0]["kept"]


def test_repeated_rows_stay_apart_in_every_number_of_shards(labelled):
    twice = labelled.where("doc_id < 60").union(labelled.where("doc_id < 3"))
    trusted, found = labelled.where("quality = 1 AND doc_id < 60"), []
    for shards in (1, 50):
        found.append(sorted((r["doc_id"], r["perplexity"]) for r in perplexity.classify(twice, trusted, shards=shards).collect()))
    assert [i for i, _ in found[0]] == [i for i, _ in found[1]] and len(found[0]) == 63
    assert [p for _, p in found[0]] == pytest.approx([p for _, p in found[1]], rel=1e-5)


def test_trusted_texts_are_found_whatever_the_map_lets_through(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "ID_MARKS", 4)  # nearly every id shares its mark with a trusted one
    docs = spark.createDataFrame([(i, f"text {i}") for i in [*range(40), 7, None]], "doc_id long, text string")
    ids = spark.createDataFrame([(7,), (7,), (12,), (99,), (None,)], "doc_id long")
    assert sorted(r["doc_id"] for r in perplexity.with_ids(docs, ids).collect()) == [7, 7, 12]
    assert perplexity.with_ids(docs, ids.limit(0)).count() == 0
