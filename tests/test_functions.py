from pyspark.sql import functions as F

from clickwise.functions import bidding as fb
from clickwise.functions import features as ff
from clickwise.functions import intent as fi


def col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_peak_hour_is_inclusive_and_null_is_off(spark):
    assert col(spark, [16, 17, 21, 22, None, 24], "long", ff.peak_hour) == [0, 1, 1, 0, 0, 0]


def test_mobile_lowercases_without_trimming(spark):
    assert col(spark, ["MOBILE", "tablet", " mobile", None, "Mobile "], "string", ff.mobile) == [1, 0, 0, 0, 0]


def test_shopping_is_case_sensitive(spark):
    assert col(spark, ["shopping", "Shopping", None, "SHOPPING "], "string", ff.shopping_site) == [1, 0, 0, 0]


def test_hash_identity_keeps_case(spark):
    out = col(spark, ["a@example.com", "A@example.com"], "string", fi.hash_identity)
    assert out[0].startswith("08168cd8") and out[1].startswith("d2b9f228")


def test_classify_intent_substrings_in_rule_order(spark):
    queries = ["phone holder for car", "wool scarf", "HEADPHONES", "tire", "", "ＬＡＰＴＯＰ", "Tesla"]
    assert col(spark, queries, "string", fi.classify_intent) == [
        "electronics", "automotive", "electronics", "general", "general", "general", "automotive"]


def test_bid_is_strictly_above_threshold(spark):
    assert col(spark, [0.05, 0.0501], "double", fb.bid_decision) == [False, True]


def test_bid_rate_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0, 0), (1, 3), (1, 16)], "bids long, total long")
    assert [r[0] for r in df.select(fb.bid_rate("bids", "total")).collect()] == [0.0, 33.3, 6.2]


def test_percent_label(spark):
    assert col(spark, [0.0105, 0.1435, 1.0], "double", fb.percent_label) == ["1.0%", "14.4%", "100.0%"]
