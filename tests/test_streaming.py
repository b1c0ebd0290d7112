"""Streams equal their batch jobs after several micro-batches and a restart."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from clickwise.operators import intent as it
from clickwise.plans import jobs
from clickwise.streaming import streams as st
from clickwise.workspace import Workspace

PARTS = 4


@pytest.fixture(scope="module")
def parts(spark, sf001):
    """Requests and probes cut into time-ordered pieces, written once to a staging folder."""
    staging = tempfile.mkdtemp(prefix="clickwise-stream-")
    for name, order in (("bid_requests", "received_at"), ("entity_rows", "probe_id")):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        ordered = df.withColumn("__part", F.ntile(PARTS).over(Window.orderBy(order, df.columns[0])))
        for i in range(PARTS):
            ordered.filter(F.col("__part") == i + 1).drop("__part").coalesce(1) \
                .write.parquet(f"{staging}/{name}/{i}")
    return sf001, staging


def run_twice(spark, fn, parts, **kwargs):
    """Run a stream over the first half of the pieces, add the rest, and run it again on the
    same checkpoint. Returns the final result and the folder holding all pieces."""
    sf001, staging = parts
    live = tempfile.mkdtemp(prefix="clickwise-live-")
    for name in ("impressions", "experiments", "model_runs"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{live}/{name}.parquet")

    def add(pieces):
        for name in ("bid_requests", "entity_rows"):
            for i in pieces:
                spark.read.parquet(f"{staging}/{name}/{i}").write.mode("append").parquet(f"{live}/{name}.parquet")

    ws = Workspace.at(tempfile.mkdtemp(prefix="clickwise-ws-"))
    add(range(PARTS // 2))
    fn(spark, live, workspace=ws, max_files_per_trigger=1, **kwargs)
    add(range(PARTS // 2, PARTS))
    return fn(spark, live, workspace=ws, max_files_per_trigger=1, **kwargs), live


def rows(df):
    """Rows sorted, with floats compared to 9 decimals (sums may add in another order)."""
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_busy_user_is_counted_in_parts(spark):
    """One user sends most requests, out of order and with equal times; few of them are held in memory."""
    category = F.element_at(F.array(*[F.lit(c) for c in ("general", "electronics", "automotive", "general")]), (F.col("id") % 4 + 1).cast("int"))
    requests = spark.range(900).select(
        F.col("id").alias("request_id"), F.timestamp_seconds(1_700_000_000 + F.col("id")).alias("ts"),
        F.timestamp_seconds(1_700_000_000 + F.floor(F.col("id") / 7)).alias("received_at"),
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("u"), F.col("id") % 30)).otherwise("busy").alias("uid"),
        F.when(F.col("id") < 500, "general").otherwise(category).alias("category"),
        F.when(F.col("id") % 3 > 0, F.col("id") / 8).alias("floor_price"))
    folder = Workspace.at(tempfile.mkdtemp(prefix="clickwise-busy-"))
    for part in (F.col("request_id") < 60, F.col("request_id") >= 60):
        requests.where(part).orderBy(F.hash("request_id")).coalesce(1).write.mode("append").parquet(folder.path("in"))
        hits = st.running_hits_stream(st.read_stream(spark, folder.path("in"), requests.schema), held=16)
        st.run_to_end(st.append_stream(hits, folder.path("out"), folder.path("checkpoint")))
    out = spark.read.parquet(folder.path("out"))
    expected = it.running_hits(requests).select(*out.columns)
    assert out.count() == 900
    assert out.exceptAll(expected).count() == 0
