"""Table readers with an existence check before the scan and a schema check after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

IMPRESSIONS = T.StructType(
    [
        T.StructField("impression_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("site_category", T.StringType()),
        T.StructField("hour_of_day", T.LongType()),
        T.StructField("ad_spend_cpm", T.DoubleType()),
        T.StructField("historical_user_ctr", T.DoubleType()),
        T.StructField("is_clicked", T.LongType()),
    ]
)

BID_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

ENTITY_ROWS = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampType()),
    ]
)

AUCTION_RESULTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("highest_rival_bid", T.DoubleType()),
    ]
)

EXPERIMENTS = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lifecycle_stage", T.StringType()),
        T.StructField("artifact_location", T.StringType()),
        T.StructField("creation_time", T.TimestampType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("model_uri", T.StringType()),
        T.StructField("signature", T.StringType()),
        T.StructField("params", T.StringType()),
    ]
)

SCHEMAS = {
    "impressions": IMPRESSIONS,
    "bid_requests": BID_REQUESTS,
    "auction_results": AUCTION_RESULTS,
    "entity_rows": ENTITY_ROWS,
    "experiments": EXPERIMENTS,
    "model_runs": MODEL_RUNS,
}


class SchemaError(ValueError):
    """A table lacks a required column or has it with the wrong type."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store, ...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def check_schema(df: DataFrame, expected: T.StructType, name: str = "table") -> DataFrame:
    """Raise ``SchemaError`` unless every expected column is present with its type.

    Extra columns are allowed; the returned frame is ``df`` unchanged.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{name}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               name: str | None = None) -> DataFrame:
    """Read a Parquet table, stopping before the scan when the path is missing."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input table not found: {path}")
    df = spark.read.parquet(path)
    if schema is not None:
        check_schema(df, schema, name or path)
    return df


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables from a folder, checking its schema."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS.get(name), name)
