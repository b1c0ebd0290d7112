"""The bidder over a table of requests, and the dashboard figures over its decisions.

For each valid request the bidder builds seven serving features from the user's running
intent profile (the profile including that request), scores them and bids when the click
probability is strictly above the threshold.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions import bidding as fb
from clickwise.functions import features as ff
from clickwise.functions import intent as fi
from clickwise.functions.timecols import utc_date, utc_hms, utc_hour
from clickwise.operators.intent import hits_to_cap

# Serving defaults: the bidder has no CPM or device for a request, so it uses these.
SERVING_CPM = 2.5
SERVING_MOBILE = 1
RECENT_LIMIT = 15

Scorer = Callable[[DataFrame], DataFrame]


def serving_features(running: DataFrame, cpm: float = SERVING_CPM,
                     mobile: int = SERVING_MOBILE) -> DataFrame:
    """The seven model inputs per request, from a running profile.

    Historical CTR is the dominant category's score; the peak flag comes from the UTC hour of
    the request's ``ts``; shopping is assumed unless the dominant category is general.
    Other request columns are kept.
    """
    dom = F.col("dominant_category")
    score = (
        F.when(dom == "electronics", F.col("electronics"))
        .when(dom == "automotive", F.col("automotive"))
        .otherwise(F.col("general"))
    )
    return running.select(
        "*",
        F.lit(float(cpm)).alias("ad_spend_cpm"),
        score.alias("historical_user_ctr"),
        ff.peak_hour(utc_hour("ts")).alias("is_peak_hour"),
        F.lit(int(mobile)).alias("is_mobile"),
        ff.flag(dom == "electronics").alias("intent_electronics"),
        ff.flag(dom == "automotive").alias("intent_automotive"),
        ff.flag(dom != "general").alias("is_shopping_site"),
    )


def serving_cases(spark: SparkSession) -> DataFrame:
    """Every combination of model inputs that :func:`serving_features` can give, one row each.

    They follow from the dominant category, its score and the peak flag. A score stops at its cap, so there are few.
    """
    hits = [spark.range(1, hits_to_cap(own) + 1, numPartitions=1).select(*[
        (F.col("id") if c == own else F.lit(0).cast("long")).alias(c) for c in fi.CATEGORIES]) for own in fi.CATEGORIES]
    hours = F.array(F.lit(0), F.lit(ff.PEAK_START_HOUR))
    running = reduce(DataFrame.union, hits).select(
        *fi.profile_columns(*[F.col(c) for c in fi.CATEGORIES]), F.explode(hours).alias("hour"),
    ).withColumn("ts", F.timestamp_seconds(F.col("hour") * 3600))
    return serving_features(running).select(*ff.MODEL_INPUTS)


def fixed_scorer(features: DataFrame) -> DataFrame:
    """The known click probability of the impression generator: 0.7 CTR + 0.02 at peak."""
    return features.withColumn(
        "proba", F.lit(0.7) * F.col("historical_user_ctr") + F.lit(0.02) * F.col("is_peak_hour")
    )


def decide(scored: DataFrame, threshold: float = fb.BID_THRESHOLD) -> DataFrame:
    """Decision rows from scored serving features: bid flag and ad text."""
    return scored.select(
        "request_id",
        "received_at",
        "uid",
        F.col("dominant_category").alias("category"),
        F.col("proba").cast("double").alias("proba"),
        fb.bid_decision("proba", threshold).alias("bid"),
        fb.render_ad("dominant_category").alias("adm"),
        *[c for c in ("floor_price", "ts") if c in scored.columns],
    )


DECISION_COLUMNS = ["request_id", "received_at", "uid", "category", "proba", "bid", "adm"]


def bid_decisions(features: DataFrame, scorer: Scorer = fixed_scorer,
                  threshold: float = fb.BID_THRESHOLD) -> DataFrame:
    """Score serving features with ``scorer`` (a frame-to-frame function adding ``proba``)."""
    return decide(scorer(features), threshold)


def auction_summary(decisions: DataFrame) -> DataFrame:
    """Decisions, bids and the bid rate in percent."""
    return decisions.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("bid")).alias("bids")
    ).withColumn("bid_rate", fb.bid_rate("bids", "total"))


def bid_rate_by_category(decisions: DataFrame) -> DataFrame:
    return (
        decisions.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("bid")).alias("bids"),
            F.avg("proba").alias("mean_proba"),
        )
        .select("category", "total", "bids", fb.bid_rate("bids", "total").alias("bid_rate"), "mean_proba")
    )


def bid_rate_by_day(decisions: DataFrame) -> DataFrame:
    """Decisions, bids, bid rate and mean probability per UTC day of arrival."""
    return (
        decisions.groupBy(utc_date("received_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("bid")).alias("bids"),
            F.avg("proba").alias("mean_proba"),
        )
        .select("day", "total", "bids", fb.bid_rate("bids", "total").alias("bid_rate"), "mean_proba")
    )


def recent_decisions(decisions: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """The newest decisions (latest received_at, then larger request_id), newest first.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a merge, with no full sort;
    the position is numbered over the k kept rows only.
    """
    newest = decisions.orderBy(F.desc("received_at"), F.desc("request_id")).limit(limit)
    w = Window.orderBy(F.desc("received_at"), F.desc("request_id"))
    return newest.select(
        F.row_number().over(w).alias("position"),
        "request_id", "received_at", "uid", "category", "proba", "bid",
    )


def recent_decisions_display(recent: DataFrame) -> DataFrame:
    """The recent-decisions list as display strings."""
    return recent.select(
        "position",
        utc_hms("received_at").alias("shown_time"),
        F.substring("uid", 1, 8).alias("short_user"),
        "category",
        fb.result_label("bid").alias("result"),
        fb.percent_label("proba").alias("percent"),
    )


def bid_prices(decisions: DataFrame, markup: float = fb.BID_MARKUP) -> DataFrame:
    """Price per decision: floor times ``markup`` on a bid with a floor, else NULL."""
    return decisions.select(
        "request_id", "bid", "floor_price", fb.bid_price("floor_price", "bid", markup).alias("price")
    )


def model_scorer(model, inputs: list[str] = ff.MODEL_INPUTS, cases: DataFrame | None = None) -> Scorer:
    """A scorer that applies a fitted pipeline model and keeps the click-class probability.

    With ``cases``, which must hold every combination of inputs that occurs, once each, the model scores only those, and
    rows look theirs up. This works for tables and streams.
    """
    from pyspark.ml.functions import vector_to_array

    def score(features: DataFrame) -> DataFrame:
        proba: Column = vector_to_array(F.col("probability"))[1]
        if cases is None:
            return model.transform(features).select(*features.columns, proba.alias("proba"))
        known = model.transform(cases).select(*inputs, proba.alias("proba"))
        # An inner join would test the inputs for NULL first, and so compute them anew from the profile.
        return features.join(F.broadcast(known), inputs, "left").select(*features.columns, "proba")

    return score
