"""MinHash groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from clickwise.llm import similar_texts
from clickwise.llm.similar_texts import link_sets, similar_groups


def slow_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or {tuple(words)} - {()}


def slow_groups(sets):
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def edited(count=260):
    """Made-up near copies, each made from an earlier one by changing some words."""
    draw = random.Random(5)
    texts = [[f"w{draw.randrange(3000)}" for _ in range(300)] for _ in range(3)]
    while len(texts) < count:
        copy = list(draw.choice(texts))
        for _ in range(draw.randint(0, 5)):
            copy[draw.randrange(len(copy))] = f"w{draw.randrange(3000)}"
        texts.append(copy)
    return [" ".join(t) for t in texts]


def as_table(frame):
    got = frame.collect()
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got}


def wanted(texts):
    sets = {i: slow_set(t) for i, t in texts.items()}
    return {i: (len(sets[i]), r, r == i) for i, r in slow_groups(sets).items()}


def test_groups_match_all_pairs(docs, rows):
    assert as_table(similar_groups(docs)) == wanted({r[0]: r[1] for r in rows})


@pytest.mark.parametrize("full, largest", [(32, 1 << 21), (2, 3000)])
def test_crowds_of_near_copies_match_all_pairs(spark, monkeypatch, full, largest):
    monkeypatch.setattr(similar_texts, "FULL", full)
    monkeypatch.setattr(similar_texts, "LARGEST", largest)
    texts = dict(enumerate(edited()))
    want = wanted(texts)
    assert len({r for _, r, _ in want.values()}) > 20  # neither all apart nor all in one group
    assert as_table(similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))) == want


def test_links_join_what_all_pairs_join():
    draw = np.random.default_rng(3)
    base = np.arange(100)
    sets = [np.unique(np.r_[draw.choice(base, draw.integers(88, 100), replace=False), draw.integers(100, 5000, 3)]).astype("u8") for _ in range(120)]
    root = list(range(len(sets)))
    for a, b in link_sets(sets, 85):
        root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert dict(enumerate(root)) == slow_groups({i: set(s.tolist()) for i, s in enumerate(sets)})


def test_odd_rows(spark, no_docs):
    rows = [(None, "no id but a text of some more words"), (None, None), (3, "no id but a text of some more words"), (4, None), (5, " "), (4, None), (7, "Two words"), (8, "two  words")]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (None, 5, None, True), (None, 0, None, True), (3, 5, 3, True), (4, 0, 4, True), (5, 0, 5, True), (4, 0, 4, True),
        (7, 1, 7, True), (8, 1, 7, False)], key=str)
    assert similar_groups(no_docs).count() == 0
