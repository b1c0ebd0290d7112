"""The streamed search against scoring every document for every item."""

import math
import re

from clickwise.llm import ranked_search
from clickwise.llm.ranked_search import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_search(texts, items, k):
    held = {i: terms(t) for i, t in texts.items()}
    documents, length = sum(map(bool, held.values())), sum(map(len, held.values()))
    weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(t in h for h in held.values()) + 1)))
    for item, text in items.items():
        wanted = [(t, weight(t)) for t in terms(text)]
        scores = []
        for i, own in held.items():
            m = 100 - 75 + 75 * len(own) * documents // length
            score = sum(w * (1_000_000_000 * own.count(t) // (1000 * own.count(t) + 8 * m)) for t, w in wanted)
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]))


def test_ranks_match_full_scores(spark, docs, rows, monkeypatch):
    texts = {r[0]: r[1] for r in rows}
    pick = [t for t in texts.values() if t and len(t) > 300]
    items = {7: pick[0][:150], 1: pick[3][20:90].upper() + " ka ka ka", 2: None, 3: "", 4: "!?", 5: "never-seen", 9: "é" * 9 + " x Y a", 12: pick[5]}
    table = spark.createDataFrame([(i, t, 1) for i, t in items.items()], "item_id long, text string, score int")
    want = sorted(slow_search(texts, items, 4))
    assert len(want) > 10
    assert sorted(map(tuple, search(docs, table, 4).collect())) == want
    monkeypatch.setattr(ranked_search, "INDEX", 10)  # several passes, and few pairs at a time
    monkeypatch.setattr(ranked_search, "TOGETHER", 8)
    assert sorted(map(tuple, search(docs, table, 4).collect())) == want


def test_repeated_rows_null_ids_and_empty_tables(spark, no_docs):
    docs = spark.createDataFrame([(2, "one two"), (2, "one two"), (None, "one two"), (1, "one two"), (5, "three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    got = search(docs, items, 4).collect()
    assert sorted((r["rank"], r["doc_id"]) for r in got) == [(1, 1), (2, 2), (3, 2), (4, None)]
    assert len({r["score"] for r in got}) == 1
    assert search(no_docs, items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
