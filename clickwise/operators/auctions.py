"""What bids came to: settlement against the exchange's reports, win rates, and the price of a bid threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.bidding import bid_rate
from clickwise.functions.features import missing_to_null
from clickwise.functions.timecols import utc_date


def settle_bids(bids: DataFrame, reports: DataFrame) -> DataFrame:
    """The outcome of every bid in a first-price auction, and what was paid.

    ``bids`` has ``request_id, received_at, price``, one row per bid. A bid without a price is ``unpriced``
    and one without a report ``unreported``. It is ``won`` if nobody else bid or the price is above the
    best rival to six decimals, else ``lost``. Copies of a report count once.
    """
    one = reports.groupBy("request_id").agg(F.max(missing_to_null("highest_rival_bid")).alias("highest_rival_bid"),
                                            F.lit(True).alias("reported"))
    rival = F.col("highest_rival_bid")
    outcome = (
        F.when(F.col("price").isNull(), "unpriced")
        .when(F.col("reported").isNull(), "unreported")
        .when(rival.isNull() | (F.round("price", 6) > F.round(rival, 6)), "won")
        .otherwise("lost")
    )
    return bids.join(one, "request_id", "left").select(
        "request_id", "received_at", "price", "highest_rival_bid", outcome.alias("outcome"),
    ).withColumn("paid", F.when(F.col("outcome") == "won", F.col("price")))


def win_rate_by_day(settled: DataFrame) -> DataFrame:
    """Bids, wins among those with a known outcome, and spend per UTC day of arrival."""
    return (
        settled.groupBy(utc_date("received_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("bids"),
            F.count_if(F.col("outcome").isin("won", "lost")).alias("settled"),
            F.count_if(F.col("outcome") == "won").alias("wins"),
            F.coalesce(F.sum("paid"), F.lit(0.0)).alias("spend"),
        )
        .select("day", "bids", "settled", "wins", bid_rate("wins", "settled").alias("win_rate"), "spend")
    )


def threshold_tradeoff(scored: DataFrame, highest_pct: int = 20) -> DataFrame:
    """Impressions, clicks and cost that each bid threshold from 0 to ``highest_pct`` percent would buy.

    ``scored`` has ``proba, label, ad_spend_cpm``. Rows are first summed by how many thresholds they pass,
    so what is spread over the thresholds is a handful of rows.
    """
    passed = F.size(F.filter(F.array(*[F.lit(t / 100) for t in range(highest_pct + 1)]), lambda t: F.col("proba") > t))
    levels = scored.groupBy(passed.alias("passed")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("c"), F.sum(F.col("ad_spend_cpm") / 1000).alias("cost"))
    bought = F.col("threshold_pct") < F.col("passed")
    sums = levels.withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(highest_pct)))).groupBy("threshold_pct").agg(
        F.sum(F.when(bought, F.col("n"))).alias("n"), F.sum(F.when(bought, F.col("c"))).alias("c"),
        F.sum(F.when(bought, F.col("cost"))).alias("cost"), F.sum("c").alias("all_clicks"))
    every = scored.sparkSession.range(highest_pct + 1).select(F.col("id").cast("int").alias("threshold_pct"))
    return every.join(F.broadcast(sums), "threshold_pct", "left").select(
        "threshold_pct", F.coalesce("n", F.lit(0)).alias("impressions"), F.coalesce("c", F.lit(0)).alias("clicks"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"), "all_clicks",
    ).select(
        "threshold_pct", "impressions", "clicks", F.try_divide("clicks", "all_clicks").alias("click_share"), "cost",
        F.try_divide("cost", "clicks").alias("cost_per_click"))
