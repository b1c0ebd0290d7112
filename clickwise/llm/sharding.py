"""Lay a corpus out in shards of nearly equal bytes by sampled splitters.

Documents are ordered by a key that puts equal texts side by side and spreads the copies of one
text evenly over a small interval. A sample of keys, drawn in proportion to size, gives splitters
between ranges of about equal bytes. A range that still holds too much is divided again. Ranges are
then numbered through independently, so no task sorts more than one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.tables import store

#: Low bits of the key, which order the copies of one text.
COPY_BITS = 30


def order_key(crc32: Column, doc_id: Column) -> Column:
    """A 62-bit key: the text's checksum, then a hash of the id."""
    return F.shiftleft(crc32, COPY_BITS) + F.shiftrightunsigned(F.xxhash64(doc_id), 64 - COPY_BITS)


def splitters(keyed: DataFrame, ranges: int, sample: int) -> list[int]:
    """Keys that divide all bytes into about ``ranges`` equal parts.

    Draws about ``sample`` keys, each document in proportion to its size and a large one several
    times. The draw is a hash of the key, so reruns agree. Only the splitters reach the driver.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("draw"), "key"), 11) / float(1 << 53)
    draws = F.floor(F.col("size") * (sample / max(total, 1)) + chance).cast("int")
    drawn = keyed.select("key", draws.alias("n")).where("n > 0").select("key", F.explode(F.sequence(F.lit(1), "n")))
    cuts = drawn.agg(F.percentile_approx("key", [k / ranges for k in range(1, ranges)], 10 * ranges)).first()[0]
    return sorted(set(cuts or []))


def find_range(key: Column, cuts: list[int]) -> Column:
    """Index of the range that holds a key, by comparing with every 32nd splitter and then within those."""
    step = 32
    coarse = F.array(*[F.lit(c).cast("long") for c in cuts[::step]])
    fine = F.array(*[F.array(*[F.lit(c).cast("long") for c in cuts[i:i + step]]) for i in range(0, len(cuts), step)])
    passed = F.size(F.filter(coarse, lambda c: c <= key))
    inside = F.size(F.filter(F.get(fine, passed - 1), lambda c: c <= key))
    return F.when(passed > 0, (passed - 1) * step + inside).otherwise(0) if cuts else F.lit(0)


def shard(docs: DataFrame, shards: int = 8, ranges: int = 1024, sample: int = 50_000) -> DataFrame:
    """Place every document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``docs`` needs ``doc_id, text``. ``size`` is the text's UTF-8 bytes plus 1; a null text has no
    bytes and the checksum of none. Shards take equal shares of all bytes, each within the size of
    one document (``law`` is ``bytes``); copies of a text stay in one shard unless its end falls among them.
    ``slot`` numbers the documents of a shard from 0 without gaps. ``grown_shard`` is null, as this
    law moves documents when a shard is added. Other columns are ignored; an empty table gives an empty one.
    """
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    sized = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    keyed = store(sized.withColumn("key", order_key(F.col("text_crc32"), F.col("doc_id"))), "shard-sizes")
    ranged = keyed.withColumn("range", find_range(F.col("key"), splitters(keyed, ranges, sample)))

    # One row for each range, at most as many as there are splitters. Overfull ranges are divided evenly by key.
    held = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
    share = F.sum("bytes").over(Window.partitionBy()) / ranges
    parts = held.select(F.col("range").alias("of"), "low", "high", F.ceil(F.col("bytes") / share / 2).alias("parts"))
    width = (F.col("high") - F.col("low")) / F.col("parts") + 1
    cut = store(
        ranged.join(parts, F.col("range") == F.col("of"))
        .withColumn("part", F.floor((F.col("key") - F.col("low")) / width))
        .select("doc_id", "size", "text_crc32", "key", "range", "part"), "shard-ranges")

    before = Window.partitionBy().orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"), F.sum("bytes").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("range", "part").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("bytes_before") + F.coalesce(F.col("bytes_in"), F.lit(0)) + F.col("size") / 2
    placed = store(
        cut.withColumn("bytes_in", F.sum("size").over(inside)).withColumn("rows_in", F.count("*").over(inside))
        .join(starts, ["range", "part"])
        .select("doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("rows_in")).alias("row"),
                F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard")), "shard-rows")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("row") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
