"""Structured Streaming versions of the ingest, profile, bidder and dashboard jobs.

Every stream keeps its progress and state in a checkpoint folder, so a stopped job resumes
where it left off. Sinks are either Spark's file sink (exactly-once through its commit log)
or ``foreachBatch`` writers that overwrite a per-batch folder, so a re-run micro-batch
replaces its own output instead of adding to it.

Request ids already seen are dropped with a streaming ``dropDuplicates`` on the id, whose
state is spread over the shuffle partitions by id. The bidder keeps three hit counts per
user in a RocksDB state store (``transformWithState`` grouped by uid) and counts each user's
requests of a micro-batch in ``(received_at, request_id)`` order.
"""

from __future__ import annotations

from bisect import bisect_right
from contextlib import contextmanager
from heapq import nsmallest
from itertools import chain, islice
from typing import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from clickwise.functions import intent as fi
from clickwise.functions.timecols import utc_date
from clickwise.operators import bidding as bd
from clickwise.operators import intent as it
from clickwise.sources import requests as rq
from clickwise.sources.tables import path_exists

#: Input of one micro-batch.
BATCH_BYTES = 512 << 20
#: Requests of one user held in memory; more of them wait in the state store.
HELD_REQUESTS = 10_000
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SCHEMA = "electronics long, automotive long, general long"
REQUEST_COLUMNS = ["request_id", "ts", "received_at", "uid", "category", "floor_price"]
REQUEST_SCHEMA = "request_id long, ts long, received_at long, uid string, category string, floor_price double"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder of files, or a single file.

    A micro-batch takes ``max_files_per_trigger`` files, by default about ``BATCH_BYTES``.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_writer(path: str, partition: str = "batch_id") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that overwrites ``path/<partition>=<id>`` for each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{partition}={batch_id}")

    return write


# ---------------------------------------------------------------- ingest


def ingest_stream(requests: DataFrame, accepted_path: str, rejected_path: str, checkpoint: str):
    """Decode and validate a request stream; accepted rows and the quarantine per batch.

    A request id is emitted once, whatever micro-batch its copies arrive in.
    """
    decoded = rq.decode(requests.dropDuplicates(["request_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rq.accepted(batch).write.mode("overwrite").parquet(f"{accepted_path}/batch_id={batch_id}")
        rq.rejected(batch).write.mode("overwrite").parquet(f"{rejected_path}/batch_id={batch_id}")
        batch.unpersist()

    return (
        decoded.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def quarantine_stream(requests: DataFrame, path: str, checkpoint: str):
    """Append each rejected request, once per id, with its reason."""
    rejected = rq.rejected(rq.decode(requests)).dropDuplicates(["request_id"])
    return (
        rejected.writeStream.format("parquet").option("path", path)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


# ---------------------------------------------------------------- intent profiles


def valid_intents_stream(requests: DataFrame) -> DataFrame:
    """Valid requests of a stream, each id once, with uid and category."""
    valid = rq.accepted(rq.decode(requests)).dropDuplicates(["request_id"])
    return it.request_intent(valid)


def profile_stream(requests: DataFrame, path: str, checkpoint: str):
    """Keep per-uid hit counts as streaming aggregation state; each batch's changed profiles
    are written to their own folder."""
    counts = it.hit_counts(valid_intents_stream(requests))
    profiles = it.profiles_from_counts(counts)
    return (
        profiles.writeStream.outputMode("update").foreachBatch(batch_writer(path))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def latest_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Each uid's last emitted profile."""
    updates = spark.read.parquet(path)
    newest = updates.groupBy("uid").agg(F.max_by(F.struct(*it.PROFILE_COLUMNS), "batch_id").alias("p"))
    return newest.select("p.*")


# ---------------------------------------------------------------- bidder


def _hit_counter(limits: dict[str, int], held: int) -> StatefulProcessor:
    """The per-user state function; its class is made here so that it travels to executors by value.

    A category's hits count up to its limit, so a user's first few requests of each category tell how many
    hits every other one has seen. They are found while the requests arrive. Those that don't fit
    in memory wait in the state store until the last one is there.
    """

    counted = Row(*REQUEST_COLUMNS, *[f"{c}_hits" for c in limits])

    class HitCounter(StatefulProcessor):
        def init(self, handle) -> None:
            self.counts = handle.getValueState("counts", STATE_SCHEMA)
            self.waiting = handle.getListState("waiting", REQUEST_SCHEMA)

        def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
            before = self.counts.get() or (0,) * len(limits)
            room = [limit - n for limit, n in zip(limits.values(), before)]
            first: list[list] = [[] for _ in limits]
            last: list[Row] = []
            waiting = False
            while part := list(islice(rows, held)):
                for i, category in enumerate(limits):
                    places = ((r.received_at, r.request_id) for r in part if r.category == category)
                    first[i] = nsmallest(room[i], chain(first[i], places))
                if last:
                    self.waiting.appendList([tuple(r) for r in last])
                    waiting = True
                last = part
            self.counts.update(tuple(n + len(f) for n, f in zip(before, first)))
            for r in chain(self.waiting.get() if waiting else (), last):
                request_id, _, received_at, *_ = r
                yield counted(*r, *(n + bisect_right(f, (received_at, request_id)) for n, f in zip(before, first)))
            if waiting:
                self.waiting.clear()

        def close(self) -> None:
            pass

    return HitCounter()


def running_hits_stream(intents: DataFrame, held: int = HELD_REQUESTS) -> DataFrame:
    """Each request with its user's hit counts up to it, from per-user state; counts stop at the score's cap.

    A user's requests in one micro-batch may come in any order and number: at most ``2 * held`` are in memory.
    Start the stream within ``rocksdb_state``.
    """
    times = ["ts", "received_at"]
    requests = intents.withColumns({c: F.unix_micros(c) for c in times}).select(*REQUEST_COLUMNS)
    counts = ", ".join(f"{c}_hits long" for c in fi.CATEGORIES)
    hits = requests.groupBy("uid").transformWithState(
        _hit_counter({c: it.hits_to_cap(c) for c in fi.CATEGORIES}, held), f"{REQUEST_SCHEMA}, {counts}", "append", "none")
    return hits.withColumns({c: F.timestamp_micros(c) for c in times})


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, on disk and not in the heap of the executors."""
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def decision_stream(requests: DataFrame, scorer: bd.Scorer = bd.fixed_scorer) -> DataFrame:
    """One bid decision per valid request id of a stream, from the user's kept profile."""
    hits = running_hits_stream(valid_intents_stream(requests))
    running = hits.select(
        "*", *fi.profile_columns(F.col("electronics_hits"), F.col("automotive_hits"), F.col("general_hits"))
    )
    return bd.bid_decisions(bd.serving_features(running), scorer)


def serving_stream(requests: DataFrame) -> DataFrame:
    """Serving features of each valid request id of a stream, from the user's kept profile."""
    hits = running_hits_stream(valid_intents_stream(requests))
    running = hits.select(
        "*", *fi.profile_columns(F.col("electronics_hits"), F.col("automotive_hits"), F.col("general_hits"))
    )
    return bd.serving_features(running)


def append_stream(df: DataFrame, path: str, checkpoint: str):
    """Append a stream to a Parquet table through the file sink (exactly once)."""
    with rocksdb_state(df.sparkSession):
        return (
            df.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )


# ---------------------------------------------------------------- dashboard over decisions


def counters_stream(decisions: DataFrame, path: str, checkpoint: str):
    """Running totals over a decisions stream; a decision delivered twice counts once."""
    totals = decisions.dropDuplicates(["request_id"]).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("bid")).alias("bids")
    ).withColumn("bid_rate", bd.fb.bid_rate("bids", "total"))
    return (
        totals.writeStream.outputMode("complete").foreachBatch(batch_writer(path))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def daily_rates_stream(decisions: DataFrame, path: str, checkpoint: str):
    """Decisions, bids and bid rate per UTC day of the request; a late one revises its day."""
    daily = decisions.dropDuplicates(["request_id"]).groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("bid")).alias("bids")
    ).withColumn("bid_rate", bd.fb.bid_rate("bids", "total"))
    return (
        daily.writeStream.outputMode("complete").foreachBatch(batch_writer(path))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the highest batch folder."""
    rows = spark.read.parquet(path)
    top = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(top, "batch_id").drop("batch_id")


def recent_stream(decisions: DataFrame, path: str, checkpoint: str, limit: int = bd.RECENT_LIMIT):
    """Keep the newest decisions: each batch merges into the previous list and writes a new one.

    A batch reads the newest list written by an earlier batch, never its own, so running a
    batch again rewrites the same list.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = ["request_id", "received_at", "uid", "category", "proba", "bid"]
        pool = batch.select(*cols)
        if path_exists(spark, path):
            earlier = spark.read.parquet(path).filter(F.col("batch_id") < batch_id)
            top = earlier.agg(F.max("batch_id").alias("batch_id"))
            prev = earlier.join(top, "batch_id").select(*cols)
            pool = pool.unionByName(prev)
        pool = pool.dropDuplicates(["request_id"])
        bd.recent_decisions(pool, limit).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (
        decisions.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
