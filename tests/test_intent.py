from datetime import datetime, timedelta

from pyspark.sql import functions as F

from clickwise.operators import intent as it
from clickwise.plans import jobs


def requests(spark, items):
    t0 = datetime(2024, 3, 1, 12, 0, 0)
    rows = [(i + 1, t0 + timedelta(minutes=i), t0 + timedelta(minutes=i), email, q)
            for i, (email, q) in enumerate(items)]
    df = spark.createDataFrame(rows, "request_id long, ts timestamp, received_at timestamp, email string, query string")
    return it.request_intent(df)


def test_running_scores_cap_at_one(spark):
    df = requests(spark, [("u@example.com", "laptop")] * 6)
    out = it.running_intent_profile(df).orderBy("request_id").collect()
    assert [r["electronics"] for r in out] == [0.205, 0.405, 0.605, 0.805, 1.0, 1.0]


def test_dominant_ties_go_to_electronics(spark):
    df = requests(spark, [("u@example.com", "tesla"), ("u@example.com", "phone")])
    out = it.running_intent_profile(df).orderBy("request_id").collect()
    assert [r["dominant_category"] for r in out] == ["automotive", "electronics"]


def test_twenty_general_hits_tie_one_electronics_hit_exactly(spark):
    df = requests(spark, [("u@example.com", "laptop")] + [("u@example.com", "weather")] * 21)
    out = it.running_intent_profile(df).orderBy("request_id").collect()
    assert out[20]["general"] == out[20]["electronics"] == 0.205
    assert out[20]["dominant_category"] == "electronics"
    assert out[21]["dominant_category"] == "general"


def test_copies_count_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/bid_requests.parquet")
    assert raw.count() > raw.select("request_id").distinct().count()
    out = jobs.running_intent_profile(spark, sf001)
    assert out.count() == out.select("request_id").distinct().count()


def test_running_profile_ends_at_final_profile(spark, sf001):
    running = jobs.running_intent_profile(spark, sf001)
    final = {r["uid"]: r for r in jobs.intent_profiles(spark, sf001).collect()}
    rows = jobs._running(spark, sf001).select("uid", "received_at", "request_id", "electronics", "automotive",
                                              "general", "dominant_category").collect()
    last = {}
    for r in rows:
        key = (r["received_at"], r["request_id"])
        if r["uid"] not in last or key > last[r["uid"]][0]:
            last[r["uid"]] = (key, r)
    assert set(last) == set(final)
    for uid, (_, r) in last.items():
        f = final[uid]
        assert (r["electronics"], r["automotive"], r["general"], r["dominant_category"]) == (
            f["electronics"], f["automotive"], f["general"], f["dominant_category"])
    assert running.count() == running.select("request_id").distinct().count()


def test_merge_equals_profiles_over_everything(spark, sf001):
    merged = {r["uid"]: tuple(r) for r in jobs.merge_intent_profiles(spark, sf001).collect()}
    full = {r["uid"]: tuple(r) for r in jobs.intent_profiles(spark, sf001).collect()}
    assert merged == full


def test_profile_lookup_defaults_unknown_users(spark, sf001):
    out = jobs.profile_lookup(spark, sf001)
    unknown = out.filter(~F.col("known")).collect()
    assert unknown and all(r["electronics"] == r["automotive"] == r["general"] == 0.005 for r in unknown)
