"""The threshold search against scoring everything."""

import numpy as np

from clickwise.llm import nearest_vectors
from clickwise.llm.nearest_vectors import nearest, scaled


def test_matches_full_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK", 60)
    monkeypatch.setattr(nearest_vectors, "QUERIES", 7)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 8)).round(1)
    vectors[100:200] = vectors[100]  # a third are copies, which tie
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), rows[5]]
    table = scaled(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    whole = np.floor(256 * vectors.astype("f4").astype("f8")).astype("i8")
    want = []
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = sorted((-scores[i], i) for i in range(300) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, nearest(table, table.where("vec_id % 10 = 0")).collect())) == want
    few = table.where("vec_id < 3")
    assert nearest(few, few).count() == 6
    assert nearest(table.limit(0), table).count() == 0
    assert nearest(table, table.limit(0)).count() == 0


def test_mixed_lengths_and_large_components(spark):
    rows = [(0, [1.0]), (1, [1e7, -3.0]), (2, [1e7, 2.0]), (3, [1.5, 4.0]), (4, []), (5, [2.0])]
    table = scaled(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {i: [int(256 * x) for x in v] for i, v in rows}
    want = []
    for q in whole:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and v and len(v) == len(whole[q]))
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, nearest(table, table).collect())) == sorted(want)
