"""The click feature build and the feature-table profiles built on it.

``build_features`` is one scan for the median (a mergeable quantile summary, so only
per-partition summaries travel) and one projection; it never shuffles row-level data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions import features as ff
from clickwise.operators.ordered import ordered_scan

# Rank error of the approximate median: 1 / MEDIAN_ACCURACY of the value count.
MEDIAN_ACCURACY = 10_000
# The exact median is looked for among this share of the values on either side of the middle.
MEDIAN_MARGIN = 0.001


def cpm_values(impressions: DataFrame, column: str = "ad_spend_cpm") -> DataFrame:
    """Non-missing CPM values (NULL and NaN removed), one row per input row."""
    return impressions.select(ff.missing_to_null(column).alias("v")).filter(F.col("v").isNotNull())


def approx_median(impressions: DataFrame, column: str = "ad_spend_cpm",
                  accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """One row: an observed value within ``1/accuracy`` rank error of the median, and n."""
    vals = cpm_values(impressions, column)
    return vals.agg(
        F.percentile_approx("v", 0.5, accuracy).alias("median_cpm"),
        F.count("v").alias("n_values"),
    )


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Columns of several one-row frames as one row (an equi-join on a constant key)."""
    out = frames[0].withColumn("__one", F.lit(0))
    for other in frames[1:]:
        out = out.join(F.broadcast(other.withColumn("__one", F.lit(0))), "__one", "inner")
    return out.drop("__one")


def exact_lower_median(values: DataFrame, value: str = "v") -> DataFrame:
    """One row: the smallest value v with at least half the values at most v, and n.

    Approximate quantiles on both sides, well beyond their rank error, enclose the median. Values below are
    only counted; those in between are ranked by an ordered scan. NULL when there are no values.
    """
    around = [0.5 - MEDIAN_MARGIN, 0.5 + MEDIAN_MARGIN]
    found = values.agg(F.percentile_approx(value, around, MEDIAN_ACCURACY).alias("ends"), F.count(value).alias("n")).first()
    low, high = found["ends"] or (None, None)
    counts = values.filter(F.col(value).between(F.lit(low), F.lit(high))).groupBy(value).agg(F.count(F.lit(1)).alias("c"))
    summed = ordered_scan(counts, [], F.col(value), sums={"cum": F.col("c")})
    below = values.agg(F.count_if(F.col(value) < F.lit(low)).alias("below"))
    reached = (F.col("below") + F.col("cum")) * 2 >= F.lit(found["n"])
    return side_by_side(summed, below).agg(
        F.min(F.when(reached, F.col(value).cast("double"))).alias("median_cpm"),
        F.lit(found["n"]).cast("bigint").alias("n_values"),
    )


def exact_median(impressions: DataFrame, column: str = "ad_spend_cpm") -> DataFrame:
    return exact_lower_median(cpm_values(impressions, column))


def scalar(df: DataFrame, column: str):
    """The value of ``column`` in a one-row aggregate (a single small action)."""
    row = df.select(column).first()
    return None if row is None else row[0]


def feature_expressions(fill_cpm: float | None, user_id_type: str = "int") -> list[Column]:
    """The ten feature columns from raw impression columns, in table order."""
    cpm = ff.missing_to_null("ad_spend_cpm")
    filled = cpm if fill_cpm is None else F.coalesce(cpm, F.lit(float(fill_cpm)))
    return [
        F.col("user_id").cast(user_id_type).alias("user_id"),
        F.col("ts").alias("event_timestamp"),
        filled.cast("double").alias("ad_spend_cpm"),
        F.col("historical_user_ctr").cast("double").alias("historical_user_ctr"),
        ff.peak_hour("hour_of_day").alias("is_peak_hour"),
        ff.mobile("device_type").alias("is_mobile"),
        ff.intent_electronics("segment").alias("intent_electronics"),
        ff.intent_automotive("segment").alias("intent_automotive"),
        ff.shopping_site("site_category").alias("is_shopping_site"),
        F.col("is_clicked").cast("int").alias("is_clicked"),
    ]


@dataclass(frozen=True)
class FeatureBuild:
    """A feature projection together with the fill value it used."""

    fill_cpm: float | None
    rows: DataFrame  # feature columns plus impression_id


def feature_rows(impressions: DataFrame, fill_cpm: float | None = None,
                 exact: bool = False, keep: tuple[str, ...] = ("impression_id",)) -> FeatureBuild:
    """Feature rows with the source columns in ``keep``; the CPM fill is computed if not given.

    The fill is the approximate median (``exact=False``) or the exact lower median. It is a
    literal in the projection, so the feature rows need no join.
    """
    if fill_cpm is None:
        med = exact_median(impressions) if exact else approx_median(impressions)
        fill_cpm = scalar(med, "median_cpm")
    rows = impressions.select(*[F.col(k) for k in keep], *feature_expressions(fill_cpm))
    return FeatureBuild(fill_cpm, rows)


def build_features(impressions: DataFrame, fill_cpm: float | None = None) -> DataFrame:
    """The typed ten-column click feature table, one row per impression row."""
    return feature_rows(impressions, fill_cpm, keep=()).rows


def model_input_table(features: DataFrame) -> DataFrame:
    """Labelled feature rows with metadata removed: the seven inputs in order, then the label."""
    return features.filter(F.col(ff.LABEL).isNotNull()).select(*ff.MODEL_INPUTS, ff.LABEL)


def _ctr_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("impressions"),
        F.count("is_clicked").alias("labelled"),
        F.count_if(F.col("is_clicked") == 1).alias("clicks"),
    ]


def _with_ctr(df: DataFrame) -> DataFrame:
    return df.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"), F.col("labelled").cast("double")))


def ctr_by_intent_peak(impressions: DataFrame) -> DataFrame:
    """Click-through rate per (intent_electronics, intent_automotive, is_peak_hour)."""
    flags = impressions.select(
        ff.intent_electronics("segment").alias("intent_electronics"),
        ff.intent_automotive("segment").alias("intent_automotive"),
        ff.peak_hour("hour_of_day").alias("is_peak_hour"),
        "is_clicked",
    )
    return _with_ctr(
        flags.groupBy("intent_electronics", "intent_automotive", "is_peak_hour").agg(*_ctr_aggs())
    )


def ctr_by_dimensions(rows: DataFrame, dimensions: list[str], subsets: list[list[str]] | None = None) -> DataFrame:
    """Click-through rate per combination of values, for each of ``subsets`` of the dimensions or for all of them.

    ``grouped_by`` names a row's dimensions, joined by commas; the others are NULL in it. So a NULL value and
    "all values" stay apart. One aggregation computes all subsets, combining rows before the shuffle.
    """
    subsets = [[d for i, d in enumerate(dimensions) if n >> i & 1] for n in range(1 << len(dimensions))] if subsets is None else subsets
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    grouped = rows.groupingSets([tuple(F.col(d) for d in own) for own in subsets], *dimensions)
    return _with_ctr(grouped.agg(named.alias("grouped_by"), *_ctr_aggs())).select(
        "grouped_by", *dimensions, "impressions", "labelled", "clicks", "ctr")


def ctr_by_slice(impressions: DataFrame) -> DataFrame:
    """Overall, mobile and per-raw-segment click-through rates in one aggregation."""
    rows = impressions.select("segment", F.when(ff.mobile("device_type") == 1, "mobile").alias("mobile"), "is_clicked")
    table = ctr_by_dimensions(rows, ["segment", "mobile"], [[], ["segment"], ["mobile"]])
    return table.filter("grouped_by <> 'mobile' OR mobile IS NOT NULL").select(
        F.when(F.col("grouped_by") == "", "overall").otherwise(F.col("grouped_by")).alias("slice"),
        F.coalesce("segment", "mobile").alias("slice_value"), "impressions", "labelled", "clicks", "ctr")


def ctr_by_hour_of_day(impressions: DataFrame) -> DataFrame:
    """Click-through rate per reported hour, out-of-range and NULL hours included."""
    return _with_ctr(
        impressions.groupBy("hour_of_day")
        .agg(*_ctr_aggs())
        .withColumn("is_peak_hour", ff.peak_hour("hour_of_day"))
        .select("hour_of_day", "is_peak_hour", "impressions", "labelled", "clicks")
    )


def feature_build_summary(impressions: DataFrame) -> DataFrame:
    """One-row profile of a feature build's input: counts, the exact median and flag totals."""
    cpm = ff.missing_to_null("ad_spend_cpm")
    counts = impressions.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("is_clicked") == 1).alias("clicks"),
        F.count_if(F.col("is_clicked").isNull()).alias("unlabelled"),
        F.count_if(cpm.isNull()).alias("missing_cpm"),
        F.count_if(ff.peak_hour("hour_of_day") == 1).alias("peak_rows"),
        F.count_if(ff.mobile("device_type") == 1).alias("mobile_rows"),
        F.count_if(ff.shopping_site("site_category") == 1).alias("shopping_rows"),
        F.count_if(ff.intent_electronics("segment") == 1).alias("electronics_rows"),
        F.count_if(ff.intent_automotive("segment") == 1).alias("automotive_rows"),
    )
    median = exact_median(impressions).select("median_cpm")
    return side_by_side(counts, median).select(
        "row_count", "users", "clicks", "unlabelled", "missing_cpm", "median_cpm",
        "peak_rows", "mobile_rows", "shopping_rows", "electronics_rows", "automotive_rows",
    )


def peak_cpm_pricing(impressions: DataFrame, factor: float = 2.5,
                     device_premium: Column | None = None) -> DataFrame:
    """Each impression's CPM times ``factor`` in peak hours; missing CPM stays NULL."""
    from clickwise.functions.bidding import peak_cpm

    cpm = ff.missing_to_null("ad_spend_cpm")
    peak = ff.peak_hour("hour_of_day")
    return impressions.select(
        "impression_id",
        cpm.alias("ad_spend_cpm"),
        peak.alias("is_peak_hour"),
        peak_cpm(cpm, peak, factor, device_premium).alias("priced_cpm"),
    )


def user_click_history(impressions: DataFrame) -> DataFrame:
    """Each impression's click rate of its user, from the labels logged before it was shown.

    Labels at the time they were logged and impressions at the time they were shown are scanned together in
    order of time. An impression is logged after it is shown, so its own label is never in its history.
    """
    one = impressions.dropDuplicates(["impression_id"])
    shown = one.select("user_id", "impression_id", (F.unix_micros("ts") * 2).alias("at"),
                       F.lit(0).alias("label"), F.lit(0).alias("click"))
    logged = one.where("is_clicked IS NOT NULL").select(
        "user_id", F.lit(None).cast("long").alias("impression_id"), (F.unix_micros("logged_at") * 2 + 1).alias("at"),
        F.lit(1).alias("label"), (F.col("is_clicked") == 1).cast("int").alias("click"))
    scanned = ordered_scan(shown.unionByName(logged), ["user_id"], F.col("at"), sums={
        "prior_impressions": F.col("label"), "prior_clicks": F.col("click")})
    return scanned.where("impression_id IS NOT NULL").select(
        "impression_id", "user_id", "prior_impressions", "prior_clicks",
        F.try_divide("prior_clicks", "prior_impressions").alias("user_ctr"))
