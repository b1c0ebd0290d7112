"""Stored summaries: drift per load and window, and medians, against the rows themselves."""

import math
import tempfile
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clickwise.functions.timecols import utc_date
from clickwise.operators.summaries import compare_stretches, summarize
from clickwise.plans import batch, jobs
from clickwise.workspace import Workspace


def values_by_day(impressions):
    held = defaultdict(lambda: defaultdict(list))
    for row in impressions.select(utc_date("logged_at").alias("day"), *batch.SCREENED).collect():
        for c in batch.SCREENED:
            held[c][row["day"]].append(row[c])
    return held


def slow_row(held, feature, day, length, before):
    side = lambda days: [v for d in days for v in held[feature].get(day - timedelta(d), [])]
    own, ref = side(range(length)), side(range(length, length + before))
    real = lambda vs: [v for v in vs if v is not None and v == v]
    a, b = Counter(real(own)), Counter(real(ref))
    n, m = sum(a.values()), sum(b.values())
    score = None
    if n and m and feature in batch.SCREENED_CONTINUOUS:
        score = low = 0
        for v in sorted(a | b):
            low += a[v] / n - b[v] / m
            score = max(score, abs(low))
    elif n and m:
        part = lambda x, y: sum(x[k] * math.log(2 * x[k] / (x[k] + y[k])) for k in x if x[k])
        p, q = ({k: c[k] / t for k in a | b} for c, t in ((a, n), (b, m)))
        score = math.sqrt(max(0, part(p, q) + part(q, p)) / 2)
    return len(own), len(own) - n, len(a.keys() - b.keys()) if feature in batch.SCREENED_TEXTS else None, score


def check(report, held, day_column, length, before):
    got = {(r[day_column], r["feature"]): r for r in report.collect()}
    assert set(got) == {(d, f) for f in held for d in held[f]}
    for (day, feature), row in got.items():
        *counts, score = slow_row(held, feature, day, length, before)
        assert [row["row_count"], row["missing"], row["new_values"]] == counts, (day, feature)
        assert (row["score"] is None) == (score is None)
        if score is not None:
            error = 0.002 if feature in batch.SCREENED_CONTINUOUS else 1e-9
            assert abs(row["score"] - score) < error
            assert row["drifted"] == (row["score"] >= 0.1)


def test_loads_and_windows_match_the_rows(spark, sf0001):
    held = values_by_day(spark.read.parquet(f"{sf0001}/impressions.parquet"))
    ws = Workspace.at(tempfile.mkdtemp(prefix="clickwise-screen-"))
    check(jobs.screen_impression_loads(spark, sf0001, workspace=ws), held, "load_day", 1, 7)
    check(jobs.drift_by_window(spark, sf0001, length=3, before=5, workspace=ws), held, "last_day", 3, 5)


def test_loading_one_by_one_gives_the_same_rows(spark, sf0001):
    impressions = spark.read.parquet(f"{sf0001}/impressions.parquet").filter("logged_at < '2024-03-08'")
    folders = [tempfile.mkdtemp(prefix="clickwise-screen-") for _ in range(2)]
    for until in ("2024-03-04", "2024-03-04", "2024-03-08"):
        report = batch.screen_loads(impressions.filter(F.col("logged_at") < until), folders[0])
        early = sorted(map(tuple, report.filter("load_day < '2024-03-04'").collect()))
    assert early and sorted(map(tuple, report.collect())) == sorted(map(tuple, batch.screen_loads(impressions, folders[1]).collect()))


@pytest.mark.parametrize("points", [4, 25])
def test_few_points_keep_the_stated_error(spark, points):
    rows = spark.range(6000).selectExpr("date_add(date'2024-03-01', int(id % 6)) AS day", "pow(rand(3), id % 6 + 1) AS x")
    exact, rough = (summarize(rows, F.col("day"), ["x"], ["x"], p) for p in (10_000, points))
    assert rough.count() <= 6 * points
    score = lambda s: {r["day"]: r["score"] for r in compare_stretches(s, ["x"], [], 2, 3).collect()}
    want, got = score(exact), score(rough)
    assert all(abs(got[d] - want[d]) <= 1 / points for d in want if want[d] is not None)


def test_median_after_every_load(spark, sf0001):
    impressions = spark.read.parquet(f"{sf0001}/impressions.parquet")
    folder = tempfile.mkdtemp(prefix="clickwise-medians-")
    for until in ("2024-03-02", "2024-03-05", "2024-03-05", "2025-01-01"):
        got = batch.load_medians(impressions.filter(F.col("logged_at") < until), folder).collect()
    rows = impressions.select(utc_date("logged_at").alias("day"), "ad_spend_cpm").collect()
    assert {r["load_day"] for r in got} == {r["day"] for r in rows}
    for r in got:
        values = [x["ad_spend_cpm"] for x in rows if x["day"] <= r["load_day"] and x["ad_spend_cpm"] is not None and x["ad_spend_cpm"] == x["ad_spend_cpm"]]
        assert r["n_values"] == len(values) and r["median_cpm"] in values
        assert sum(v < r["median_cpm"] for v in values) <= 0.51 * len(values)
        assert sum(v <= r["median_cpm"] for v in values) >= 0.49 * len(values)


def test_median_without_values(spark, sf0001):
    none = spark.read.parquet(f"{sf0001}/impressions.parquet").limit(20).withColumn("ad_spend_cpm", F.lit(float("nan")))
    got = batch.load_medians(none, tempfile.mkdtemp(prefix="clickwise-medians-")).collect()
    assert {(r["n_values"], r["median_cpm"]) for r in got} == {(0, None)}
