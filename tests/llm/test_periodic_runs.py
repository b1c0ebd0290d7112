"""Runs of repeated words against trying every start and period."""

import hashlib
import random

import numpy as np
import pytest

from clickwise.llm import periodic_runs
from clickwise.llm.periodic_runs import WaveletTree, find_runs, summarize_runs


def slow_runs(words):
    best = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(24, 3 * q):
                best.setdefault((start, end), q)
            start = end - q + 1
    return sorted((s, e - s, q) for (s, e), q in best.items())


def repetitive(draw, length):
    """Made-up words from a small set, with repeated stretches that repeat in turn."""
    words = []
    while len(words) < length:
        kind = draw.random()
        if kind < 0.4 and words:
            part = words[-draw.randint(1, min(len(words), 60)):]
            words += (part * 6)[:draw.randint(1, 5 * len(part))]
        elif kind < 0.6:
            words += [draw.choice("ab")] * draw.randint(1, 40)
        else:
            words += [draw.choice("abcdefgh") for _ in range(draw.randint(1, 12))]
    return words[:length]


def test_runs_match_all_starts_and_periods():
    draw = random.Random(1)
    cases = [["a"] * 23, ["a"] * 24, ["a"] * 100, list("ab" * 11) + ["a"], list("ab" * 12), list("abcdefgh" * 3), list("abcdefghi" * 3)[:-1],
             *((["a"] * k + ["b"]) * 4 for k in range(5, 40)), *(repetitive(draw, draw.randint(1, 700)) for _ in range(400))]
    found = 0
    for words in cases:
        got = find_runs(np.array([*map(ord, words), 0])).tolist()
        want = slow_runs(words)
        assert [*map(tuple, got)] == want
        found += len(want)
    assert found > 1000


def test_tree_finds_the_next_value_of_a_range():
    draw = np.random.default_rng(1)
    values = draw.permutation(300)
    tree = WaveletTree(values)
    low, high, bound = draw.integers(0, 301, 2000), draw.integers(0, 301, 2000), draw.integers(0, 400, 2000)
    low, high = np.minimum(low, high), np.maximum(low, high)
    want = [min([v for v in values[a:b] if v >= x], default=-1) for a, b, x in zip(low, high, bound)]
    assert tree.successor(low, high, bound, -1).tolist() == want


def summary(text):
    words = (text or "").split()  # the texts here have no other white space
    runs = slow_runs(words)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    start, length, period = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2])) if runs else (None,) * 3
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (len(runs), start, length, period, runs and 1000 * length // period or None,
            sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in gone)))


@pytest.mark.parametrize("portion", [1 << 17, 50])
def test_summaries_of_whole_tables(spark, docs, rows, no_docs, monkeypatch, portion):
    monkeypatch.setattr(periodic_runs, "PORTION", portion)
    draw = random.Random(2)
    texts = {r[0]: r[1] for r in rows} | {1000 + i: " \n".join(repetitive(draw, 300)) for i in range(60)}
    table = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, runs string")
    assert {r[0]: tuple(r)[1:] for r in summarize_runs(table).collect()} == {i: summary(t) for i, t in texts.items()}
    assert summarize_runs(no_docs).count() == 0


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = [(None, "la " * 30), (1, "la " * 30), (1, "la " * 30)]
    got = summarize_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["n_runs"], r["length"], r["period"]) for r in got] == [(1, 30, 1)] * 3
