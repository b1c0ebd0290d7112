import os
import tempfile

from pyspark.sql import functions as F

from clickwise.plans import jobs
from clickwise.sources import requests as rq


def decode(spark, bodies):
    rows = [(i, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id long, body string").withColumn(
        "ts", F.current_timestamp()).withColumn("received_at", F.current_timestamp())
    return {r["request_id"]: r for r in rq.decode(df).collect()}


def test_validation_rules(spark):
    # Made-up request bodies for the test, including deliberately broken ones.
    out = decode(spark, [
        '{"email": "a@example.com"}',
        '{"email": 5, "query": "phone"}',
        '{"email": "a@example.com", "query": "pho',
        '{"email": "a@example.com", "query": ""}',
        '{"email": "a@example.com", "query": null}',
        '{"email": "a@example.com", "query": 7}',
        '[1, 2]',
        '{"query":"x","floor_price":"1.5","email":" A@example.com ","site":"news"}',
        '{"email": "a@example.com", "query": "x", "floor_price": 0.45, "site": 3}',
    ])
    assert [out[i]["valid"] for i in range(9)] == [False, False, False, True, False, False, False, True, True]
    assert out[0]["reason"] == rq.REASON_QUERY_MISSING
    assert out[1]["reason"] == rq.REASON_EMAIL_TYPE
    assert out[2]["reason"] == rq.REASON_BROKEN
    assert out[4]["reason"] == rq.REASON_QUERY_TYPE
    assert out[6]["reason"] == rq.REASON_NOT_OBJECT
    assert out[3]["query"] == ""
    assert out[7]["email"] == " A@example.com " and out[7]["floor_price"] is None and out[7]["site"] == "news"
    assert out[8]["floor_price"] == 0.45 and out[8]["site"] is None


def test_text_around_the_object_is_broken_json(spark):
    # Made-up bodies: one object, followed or preceded by something that doesn't belong there.
    good = '{"email": "a@example.com", "query": "x"}'
    odd = [good + " trailing", good + "}", good + good, good + ", 1", good + "]", "]" + good, good + ' , "', '{"email": "a", "email": "b", "query": "x"}']
    out = decode(spark, [*odd, good, f"  {good}\n"])
    assert [out[i]["reason"] for i in range(len(odd))] == [rq.REASON_BROKEN] * len(odd)
    assert out[len(odd)]["valid"] and out[len(odd) + 1]["valid"]


def test_every_request_lands_once(spark, sf001):
    from clickwise.sources.tables import read_named

    raw = read_named(spark, sf001, "bid_requests")
    decoded = rq.decode(rq.one_per_request(raw))
    ids = raw.select("request_id").distinct().count()
    acc = rq.accepted(decoded).count()
    rej = rq.rejected(decoded).count()
    assert acc + rej == ids
    assert rq.rejected(decoded).filter(F.col("reason").isNull()).count() == 0


def test_a_filter_on_decoded_requests_parses_each_body_once(spark, sf0001):
    valid = rq.accepted(rq.decode(spark.read.parquet(f"{sf0001}/bid_requests.parquet")))
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_running_profiles_parse_each_body_once(spark, sf0001):
    """Hits are counted in one pass over the requests and joined to them in another."""
    profiles = jobs.running_intent_profile(spark, sf0001)
    assert profiles._jdf.queryExecution().optimizedPlan().toString().count("parseJson") <= 1


def test_bodies_are_parsed_by_compiled_code(spark, sf0001):
    """Steps inside a lambda are interpreted for each row, which took more than twice as long."""
    valid = rq.accepted(rq.decode(spark.read.parquet(f"{sf0001}/bid_requests.parquet")))
    assert "lambda" not in valid._jdf.queryExecution().optimizedPlan().toString()
