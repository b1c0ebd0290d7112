"""The click model: quality bounds, calibration, run recording and refusal without a model."""

import tempfile

import pytest
from pyspark.sql import functions as F

from clickwise.functions.features import MODEL_INPUTS
from clickwise.operators import bidding as bd
from clickwise.plans import jobs
from clickwise.workspace import Workspace


@pytest.fixture(scope="module")
def root():
    return tempfile.mkdtemp(prefix="clickwise-model-")


@pytest.fixture(scope="module")
def trained(spark, sf001, root):
    return jobs.train_and_evaluate(spark, sf001, root=root).first()


def test_training_meets_bounds(spark, sf001, trained):
    labelled = spark.read.parquet(f"{sf001}/impressions.parquet").filter(F.col("is_clicked").isNotNull())
    assert trained["status"] == "FINISHED"
    assert trained["train_rows"] + trained["test_rows"] == labelled.count()
    assert trained["roc_auc"] >= 0.72
    test_ids = jobs.train_test_split(spark, sf001).filter("split = 'test'").select("impression_id")
    test = labelled.join(test_ids, "impression_id")
    non_click_share = test.filter("is_clicked = 0").count() / test.count()
    assert trained["accuracy"] >= non_click_share - 0.005


def test_evaluation_report(spark, sf001, root, trained):
    r = jobs.evaluate_model(spark, sf001, root=root).first()
    assert r["test_rows"] == trained["test_rows"]
    assert abs(r["roc_auc"] - trained["roc_auc"]) < 1e-12
    assert r["log_loss"] <= 0.15


def test_scoring_is_repeatable_and_bids_follow_proba(spark, sf001, root, trained):
    a = jobs.score_bids(spark, sf001, root=root)
    assert a.filter(F.col("bid") != (F.col("proba") > 0.05)).count() == 0
    b = jobs.score_bids(spark, sf001, root=root)
    pa = {r["request_id"]: r["proba"] for r in a.collect()}
    pb = {r["request_id"]: r["proba"] for r in b.collect()}
    assert pa == pb


def test_a_repeated_bidder_run_adds_no_rows(spark, sf0001, root, trained, sf001):
    ws = Workspace.at(tempfile.mkdtemp(prefix="clickwise-bids-"))
    requests, source = spark.read.parquet(f"{sf0001}/bid_requests.parquet"), f"{sf001}/impressions.parquet"
    first = jobs.run_scored_bidder(spark, requests.limit(100), source, ws, root).count()
    twice = [jobs.run_scored_bidder(spark, requests, source, ws, root).select("request_id").collect() for _ in range(2)]
    assert 0 < first < len(twice[0]) == len(twice[1]) == len(set(twice[1]))
    quarantine = spark.read.parquet(ws.path("quarantine")).select("request_id").collect()
    assert quarantine and len(set(quarantine)) == len(quarantine)


def test_calibration_bins_cover_the_test_rows(spark, sf001, root, trained):
    bins = sorted(jobs.click_model_calibration(spark, sf001, root=root).collect(), key=lambda r: r["bin"])
    assert sum(r["rows"] for r in bins) == trained["test_rows"]
    assert all(a["max_proba"] <= b["min_proba"] for a, b in zip(bins, bins[1:]))
    assert bins[-1]["click_rate"] > bins[0]["click_rate"]


def test_bids_look_up_the_score_of_their_inputs(spark, sf001, root, trained):
    """In tables and streams alike, trees score the few combinations of serving inputs and not every request."""
    _, model = jobs.ensure_click_model(spark, sf001, root)
    cases = bd.serving_cases(spark)
    assert cases.distinct().count() == cases.count()
    features = jobs.serving_features(spark, sf001)
    looked_up = bd.model_scorer(model, cases=cases)(features)
    assert looked_up.exceptAll(bd.model_scorer(model)(features)).count() == features.count() - looked_up.count() == 0
