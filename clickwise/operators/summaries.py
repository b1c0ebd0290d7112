"""Stored daily summaries of a table's columns, and drift between any two stretches of days.

A day's summary holds its value counts. For continuous columns neighbouring values are put together until
``POINTS`` are left, each with the rows up to it. So the share of rows up to any value stays exact to
1 / ``POINTS``, and as summaries are added and never summarised again, this holds for stretches of any length.
Comparing stretches reads summaries only, never the rows behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.drift import DISTANCE_THRESHOLD, long_values
from clickwise.operators.ordered import ordered_scan

#: Most values kept of a continuous column and day.
POINTS = 1000


def summarize(rows: DataFrame, day: Column, columns: list[str], continuous: list[str], points: int = POINTS) -> DataFrame:
    """``day, feature, text, value, n``: value counts per day; missing cells are counted with both NULL."""
    cells = long_values(rows, columns, day, missing=True).withColumnRenamed("grp", "day")
    counts = cells.groupBy("day", "feature", "text", "value").agg(F.count(F.lit(1)).alias("n"))
    many = F.col("feature").isin(continuous) & F.col("value").isNotNull()
    summed = ordered_scan(counts.filter(many).drop("text"), ["day", "feature"], F.col("value"), sums={"upto": F.col("n")})
    totals = summed.groupBy("day", "feature").agg(F.sum("n").alias("total"))
    step = lambda upto: F.floor(upto * points / F.col("total"))
    kept = summed.join(totals, ["day", "feature"]).filter(step(F.col("upto")) > step(F.col("upto") - F.col("n")))
    before = F.lag("upto", 1, 0).over(Window.partitionBy("day", "feature").orderBy("value"))
    return counts.filter(~many).unionByName(kept.select(
        "day", "feature", F.lit(None).cast("string").alias("text"), "value", (F.col("upto") - before).alias("n")))


def compare_stretches(summary: DataFrame, continuous: list[str], texts: list[str], length: int = 1, before: int = 7) -> DataFrame:
    """Each stretch of ``length`` days against the ``before`` days ahead of it, one row per column.

    ``day`` (the stretch's last, for every day with rows), ``feature, row_count, missing, new_values, score, drifted``.
    The score is the Kolmogorov-Smirnov statistic for ``continuous`` columns and the Jensen-Shannon distance for
    others, NULL if either side has no values. ``new_values`` counts the values of columns in ``texts`` that the days
    before lack; it is NULL for others.
    """
    back = F.explode(F.sequence(F.lit(0), F.lit(length + before - 1))).alias("back")
    days = summary.select(F.col("day").alias("last")).distinct()
    sides = summary.select("*", back).withColumn("last", F.date_add("day", F.col("back"))).join(days, "last", "left_semi")
    own = F.col("back") < length
    cells = sides.groupBy(F.col("last").alias("day"), "feature", "text", "value").agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("cur"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("ref"))
    present = F.col("text").isNotNull() | F.col("value").isNotNull()
    # At most the points of length + before days meet in one group of these windows.
    column = Window.partitionBy("day", "feature")
    whole = lambda side: F.sum(F.when(present, F.col(side)).otherwise(0)).over(column)
    shares = cells.select("*", *[F.try_divide(F.when(present, F.col(s)).otherwise(0), whole(s)).alias(f"{s}_share") for s in ("cur", "ref")])
    upto = column.orderBy(F.col("value").asc_nulls_first())
    middle = (F.col("cur_share") + F.col("ref_share")) / 2
    term = lambda share: F.when(F.col(share) > 0, F.col(share) * F.log(F.col(share) / middle)).otherwise(0.0)
    scored = shares.withColumn("apart", F.abs(F.sum(F.col("cur_share") - F.col("ref_share")).over(upto)))
    both = F.max("cur_share").isNotNull() & F.max("ref_share").isNotNull()
    distance = F.sqrt(F.greatest(F.lit(0.0), F.sum(term("cur_share") + term("ref_share")) / 2))
    new = F.when(F.col("feature").isin(texts), F.count_if(present & (F.col("cur") > 0) & (F.col("ref") == 0)))
    report = scored.groupBy("day", "feature").agg(
        F.sum("cur").alias("row_count"), F.sum(F.when(present, 0).otherwise(F.col("cur"))).alias("missing"), new.alias("new_values"),
        F.when(both, F.when(F.col("feature").isin(continuous), F.max("apart")).otherwise(distance)).alias("score"))
    return report.withColumn("drifted", F.coalesce(F.col("score") >= DISTANCE_THRESHOLD, F.lit(False)))
