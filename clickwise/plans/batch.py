"""Batch jobs that write tables: feature build, request ingest, online tables and reports.

Each job reads its inputs, runs the operators and writes what it owns into a ``Workspace``;
it returns what it wrote so callers can chain or inspect it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import feature_store as fs
from clickwise.operators import intent as it
from clickwise.functions.timecols import utc_date
from clickwise.operators.features import exact_median, feature_expressions, feature_rows, scalar
from clickwise.operators.ordered import materialize
from clickwise.operators.summaries import compare_stretches, summarize
from clickwise.sources import requests as rq
from clickwise.sources.sinks import read_versioned, write_table, write_versioned
from clickwise.sources.tables import IMPRESSIONS, check_schema, path_exists, read_table
from clickwise.workspace import Workspace


@dataclass(frozen=True)
class BuildResult:
    path: str
    rows_written: int
    fill_cpm: float | None


def run_feature_build(spark: SparkSession, impressions_path: str, out_path: str) -> BuildResult:
    """Read impressions (stopping if the path is missing), check the schema, build the
    feature table, replace ``out_path`` with it and report the rows written."""
    raw = read_table(spark, impressions_path)
    check_schema(raw, IMPRESSIONS, "impressions")
    build = feature_rows(raw, keep=())
    rows = write_table(build.rows, out_path, mode="overwrite")
    return BuildResult(out_path, rows, build.fill_cpm)


def load_features(impressions: DataFrame, load: str, folder: str) -> BuildResult:
    """Add newly logged impressions to the feature table in ``folder``, in the days they belong to.

    The first load fixes the CPM fill, its exact median, which is kept beside the table. Rows are
    stored by load and day, so a load touches only days that gain rows. One that was interrupted can be
    run again, and one that is complete is left alone.
    """
    spark, table, fill_path = impressions.sparkSession, f"{folder}/features", f"{folder}/fill"
    if not path_exists(spark, f"{fill_path}/_SUCCESS"):
        exact_median(impressions).write.mode("overwrite").parquet(fill_path)
    fill = scalar(spark.read.parquet(fill_path), "median_cpm")
    path = f"{table}/load={load}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return BuildResult(path, 0, fill)
    rows = impressions.select("impression_id", utc_date("ts").alias("day"), *feature_expressions(fill))
    return BuildResult(path, write_table(rows.hint("rebalance", "day"), path, partition_by=["day"]), fill)


#: Columns of raw impressions that are screened; the continuous ones are compared by their distribution functions.
SCREENED_TEXTS = ["segment", "device_type", "site_category"]
SCREENED_CONTINUOUS = ["hour_of_day", "ad_spend_cpm", "historical_user_ctr"]
SCREENED = [*SCREENED_TEXTS, "is_clicked", *SCREENED_CONTINUOUS]
SUMMARY = "day date, feature string, text string, value double, n long"


def summarize_loads(impressions: DataFrame, folder: str) -> DataFrame:
    """Store a summary of each day of logged impressions that has none yet, and return all summaries.

    Only rows of new days are summarised. A day appears whole or not at all, so a run that was
    interrupted can be repeated, and a load given twice changes nothing.
    """
    spark, path = impressions.sparkSession, f"{folder}/summaries"
    rows, day = impressions, utc_date("logged_at")
    if path_exists(spark, path):
        done = materialize(spark.read.schema(SUMMARY).parquet(path).select(F.col("day").alias("done")).distinct())
        rows = rows.join(done, day == F.col("done"), "left_anti")
    new = summarize(rows, day, SCREENED, SCREENED_CONTINUOUS)
    new.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return spark.read.schema(SUMMARY).parquet(path)


def screen_loads(impressions: DataFrame, folder: str) -> DataFrame:
    """Compare each new day of logged impressions with the week before it and add it to the report in ``folder``.

    Reads earlier days from their summaries only. Days already reported keep their rows.
    """
    summaries, path = summarize_loads(impressions, folder), f"{folder}/report"
    report = compare_stretches(summaries, SCREENED_CONTINUOUS, SCREENED_TEXTS).withColumnRenamed("day", "load_day")
    spark = impressions.sparkSession
    if path_exists(spark, path):
        done = materialize(spark.read.schema(report.schema).parquet(path).select("load_day").distinct())
        report = report.join(done, "load_day", "left_anti")
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_day").parquet(path)
    return spark.read.schema(report.schema).parquet(path).select(report.columns)


#: Values that a median sketch keeps grow with this; ranks stay within about 0.1% (Spark's largest is 65,535).
SKETCH_SIZE = 4096


def load_medians(impressions: DataFrame, folder: str) -> DataFrame:
    """Keep the median CPM current: ``load_day, n_values, median_cpm`` for each day of logged impressions.

    The table in ``folder`` also keeps a quantile sketch of all values up to each day. A new day is sketched
    alone and merged with the newest stored one, so no earlier impression is read again. Days arrive in
    order; stored ones keep their rows.
    """
    spark, day = impressions.sparkSession, utc_date("logged_at")
    values = impressions.select(day.alias("load_day"), F.nanvl("ad_spend_cpm", F.lit(None).cast("double")).alias("v"))
    last = read_versioned(spark, folder)
    if last is not None:
        values = values.filter(F.col("load_day") > F.lit(last.agg(F.max("load_day")).first()[0]))
    parts = values.groupBy("load_day").agg(F.count("v").alias("n"), F.expr(f"kll_sketch_agg_double(v, {SKETCH_SIZE})").alias("part"))
    if last is not None:
        newest = last.orderBy(F.desc("load_day")).limit(1)
        parts = parts.unionByName(newest.select("load_day", F.col("n_values").alias("n"), F.col("sketch").alias("part")))
    # One row for each new day.
    merged = parts.selectExpr(
        "load_day", "sum(n) OVER (ORDER BY load_day) AS n_values",
        f"kll_merge_agg_double(part, {SKETCH_SIZE}) OVER (ORDER BY load_day) AS sketch")
    if last is not None:
        merged = merged.join(last.select("load_day"), "load_day", "left_anti")
    median = F.when(F.col("n_values") > 0, F.expr("kll_sketch_get_quantile_double(sketch, 0.5D)"))
    rows = merged.select("load_day", "n_values", median.alias("median_cpm"), "sketch")
    if last is not None:
        rows = last.unionByName(rows)
    write_versioned(rows, folder)
    return read_versioned(spark, folder).drop("sketch")


@dataclass(frozen=True)
class IngestResult:
    accepted_path: str
    rejected_path: str


def run_request_ingest(raw: DataFrame, ws: Workspace) -> IngestResult:
    """Decode requests once, then write accepted rows and the quarantine (with reasons).

    The decoded frame is written once to a staging table partitioned by validity, so the
    JSON is parsed a single time and every request id lands in exactly one of the two.
    """
    decoded = rq.decode(rq.one_per_request(raw))
    staging = ws.path("requests_decoded")
    decoded.write.mode("overwrite").partitionBy("valid").parquet(staging)
    staged = raw.sparkSession.read.parquet(staging).withColumn("valid", F.col("valid").cast("boolean"))
    accepted_path, rejected_path = ws.path("accepted_requests"), ws.path("rejected_requests")
    rq.accepted(staged.filter(F.col("valid"))).write.mode("overwrite").parquet(accepted_path)
    rq.rejected(staged.filter(~F.col("valid"))).write.mode("overwrite").parquet(rejected_path)
    return IngestResult(accepted_path, rejected_path)


def ingest_lines(lines: DataFrame, load: str, ws: Workspace) -> None:
    """Write the valid requests among ``lines`` to the table ``requests`` and the others to ``quarantine``.

    A load that is written again replaces its own rows. The lines are decoded once for both tables.
    """
    decoded = rq.decode_lines(lines).persist()
    for table, own in (("requests", F.col("accepted")), ("quarantine", ~F.col("accepted"))):
        decoded.filter(own).write.mode("overwrite").parquet(ws.path(table, f"load={load}"))
    decoded.unpersist()


def ingested_lines(spark: SparkSession, ws: Workspace) -> DataFrame:
    """All lines of both tables, with ``accepted`` and ``reason``."""
    tables = [spark.read.parquet(ws.path(t)).drop("load") for t in ("requests", "quarantine")]
    return tables[0].unionByName(tables[1])


def save_report(report: DataFrame, path: str) -> DataFrame:
    """Save a drift report as a table and return the saved table."""
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


def materialize_online(view_rows: DataFrame, as_of: datetime, path: str) -> DataFrame:
    """Replace the online feature table with the newest in-TTL row per user as of ``as_of``."""
    fs.latest_features(view_rows, as_of).write.mode("overwrite").parquet(path)
    return view_rows.sparkSession.read.parquet(path)


def upsert_online(view_rows_batch: DataFrame, folder: str) -> DataFrame:
    """Merge a batch of view rows into the versioned online table; returns the new version."""
    spark = view_rows_batch.sparkSession
    stored = read_versioned(spark, folder)
    if stored is None:
        merged = fs.newest_per_entity(view_rows_batch)
    else:
        merged = fs.upsert_newest(stored, view_rows_batch)
    write_versioned(merged, folder)
    return read_versioned(spark, folder)


def merge_profiles(batch_intents: DataFrame, batch_id: str, folder: str) -> DataFrame:
    """Add a batch's hit counts to the versioned profile table, once per ``batch_id``.

    Each version has a row without a uid that lists the applied batches, so profiles and batch ids
    appear together or not at all, and an interrupted merge can be run again.
    """
    spark, path = batch_intents.sparkSession, f"{folder}/profiles"
    version = read_versioned(spark, path)
    applied: list[str] = []
    if version is None:
        merged = it.intent_profiles(batch_intents)
    else:
        applied = version.filter("uid IS NULL").first()["batches"]
        if batch_id in applied:
            return _profiles(version)
        merged = it.merge_hit_counts(_profiles(version), batch_intents)
    batches = spark.createDataFrame([([*applied, batch_id],)], "batches array<string>")
    write_versioned(merged.select(*it.PROFILE_COLUMNS).unionByName(batches, allowMissingColumns=True), path)
    return _profiles(read_versioned(spark, path))


def _profiles(version: DataFrame) -> DataFrame:
    return version.filter("uid IS NOT NULL").select(*it.PROFILE_COLUMNS)
