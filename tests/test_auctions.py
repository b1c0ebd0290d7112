"""Settled bids, win rates, thresholds, click histories and the refreshed feature table on small made-up rows."""

import math
from datetime import date, datetime, timedelta

from clickwise.operators import auctions as au
from clickwise.operators.features import user_click_history
from clickwise.plans import batch
from clickwise.sources.tables import AUCTION_RESULTS, IMPRESSIONS

T = datetime(2024, 3, 10, 12)


def test_every_outcome_of_a_bid_and_its_day(spark):
    bids = spark.createDataFrame(
        [(1, T, 2.0), (2, T, 2.0), (3, T, 2.0), (4, T, None), (5, T, 2.0), (6, T + timedelta(days=1), None), (7, T, 2.0)],
        "request_id long, received_at timestamp, price double")
    reports = spark.createDataFrame(
        [(1, T, 1.5), (1, T, 1.5), (2, T, 2.0000001), (3, T, None), (4, T, 1.0), (7, T, math.nan), (9, T, 1.0)], AUCTION_RESULTS)
    settled = au.settle_bids(bids, reports)
    got = {r["request_id"]: (r["highest_rival_bid"], r["outcome"], r["paid"]) for r in settled.collect()}
    assert got == {1: (1.5, "won", 2.0), 2: (2.0000001, "lost", None), 3: (None, "won", 2.0), 4: (1.0, "unpriced", None),
                   5: (None, "unreported", None), 6: (None, "unpriced", None), 7: (None, "won", 2.0)}
    assert sorted(tuple(r) for r in au.win_rate_by_day(settled).collect()) == [
        (date(2024, 3, 10), 6, 4, 3, 75.0, 6.0), (date(2024, 3, 11), 1, 0, 0, 0.0, 0.0)]


def test_thresholds_are_strict_and_all_have_a_row(spark):
    schema = "proba double, label int, ad_spend_cpm double"
    scored = spark.createDataFrame([(0.01, 1, 1000.0), (0.015, 0, 1000.0), (0.5, 1, 2000.0)], schema)
    got = {r["threshold_pct"]: tuple(r)[1:] for r in au.threshold_tradeoff(scored, 2).collect()}
    assert got == {0: (3, 2, 1.0, 4.0, 2.0), 1: (2, 1, 0.5, 3.0, 3.0), 2: (1, 1, 0.5, 2.0, 2.0)}
    empty = au.threshold_tradeoff(spark.createDataFrame([], schema), 2).collect()
    assert sorted(tuple(r) for r in empty) == [(t, 0, 0, None, 0.0, None) for t in range(3)]


def impression(i, shown, logged, user=1, clicked=0, cpm=2.0):
    return i, T + timedelta(minutes=shown), T + timedelta(minutes=logged), user, "general", "mobile", "news", 12, cpm, 0.1, clicked


def test_history_holds_only_labels_logged_before(spark):
    rows = [impression(i, (i * 7) % 40, (i * 7) % 40 + (i % 3) * 9, user=i % 5 // 4, clicked=(None, 0, 1)[i % 3]) for i in range(60)]
    want = {}
    for r in rows:
        known = [o[10] for o in rows if o[3] == r[3] and o[10] is not None and o[2] < r[1]]
        want[r[0]] = (r[3], len(known), sum(known), sum(known) / len(known) if known else None)
    got = user_click_history(spark.createDataFrame(rows + rows[:9], IMPRESSIONS)).collect()
    assert len(got) == 60 and {r[0]: tuple(r)[1:] for r in got} == want


def test_a_load_adds_to_its_days_once_and_keeps_the_fill(spark, tmp_path):
    folder = str(tmp_path)
    first = spark.createDataFrame([impression(1, 0, 0), impression(2, 0, 0, cpm=None)], IMPRESSIONS)
    second = spark.createDataFrame([impression(3, 0, 9000, cpm=None), impression(4, 9000, 9000, cpm=9.0)], IMPRESSIONS)
    wrote = [batch.load_features(df, name, folder).rows_written for df, name in ((first, "a"), (second, "b"), (second, "b"))]
    assert wrote == [2, 2, 0]
    table = spark.read.parquet(f"{folder}/features")
    assert {(r["impression_id"], r["day"], r["ad_spend_cpm"]) for r in table.collect()} == {
        (1, date(2024, 3, 10), 2.0), (2, date(2024, 3, 10), 2.0), (3, date(2024, 3, 10), 2.0), (4, date(2024, 3, 16), 9.0)}
