"""Remove lines that repeat across documents, keeping them where they come first.

One scan puts every line's hash into two Bloom filters, for lines seen once and seen twice. A second
scan shuffles only lines that the second filter knows, to confirm them exactly and to find the first
document of each. Most lines of a corpus are unique and never leave their task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.bloom import pack, seen_twice
from clickwise.llm.tables import store

#: Shorter lines, in code points, are never removed.
LEAST = 10


def line_keys(text: bytes | None) -> dict[bytes, list[int]]:
    """Line numbers by key (stripped, A-Z in lower case) for the lines long enough to be compared."""
    found: dict[bytes, list[int]] = {}
    for i, line in enumerate((text or b"").lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * LEAST or len(key) >= LEAST and len(key.decode()) >= LEAST:
            found.setdefault(key, []).append(i)
    return found


def hash_all(keys: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(k) for k in keys], "u8")


def repeated_lines(docs: DataFrame, megabytes: int = 32) -> DataFrame:
    """``doc_id, lines``: the numbers of the lines to remove from each document that has any."""
    texts = docs.select("doc_id", "text")

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pack(hash_all(k for t in batch.column("text").cast(pa.binary()) for k in line_keys(t.as_py())))

    twice = docs.sparkSession.sparkContext.broadcast(seen_twice(texts.mapInArrow(hashes, "part int, hashes binary"), megabytes))

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, lines = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                own = line_keys(text.as_py())
                for (key, at), again in zip(own.items(), twice.value(hash_all(own))):
                    if again:
                        keys.append(hashlib.blake2b(key, digest_size=16).digest())
                        ids.append(doc_id)
                        lines.append(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(lines, pa.list_(pa.int32()))], ["key", "doc_id", "lines"])

    held = store(texts.mapInArrow(suspects, "key binary, doc_id long, lines array<int>"), "line-suspects")
    first = held.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = store(first.where("first < last").select("key", "first"), "line-firsts")
    return held.join(first, "key").where("doc_id > first").groupBy("doc_id").agg(F.flatten(F.collect_list("lines")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, megabytes: int = 32) -> DataFrame:
    """Remove repeated lines: ``row, kept_text, n_lines, n_dropped``.

    ``docs`` needs ``doc_id, text``; ``row`` is the whole input row as a struct, so further columns
    of any name pass through. Lines are compared without white space at their ends and with A-Z in
    lower case. A line of at least ten code points found in two or more documents stays only in the
    one with the smallest id, as often as it stands there. A null or empty text is one empty line
    and its ``kept_text`` is empty. Rows that share a ``doc_id`` count as one document; rows with a
    null ``doc_id`` are left alone. An empty table gives an empty one.
    """
    drops = store(repeated_lines(docs, megabytes), "line-drops").select(F.col("doc_id").alias("of"), "lines").hint("shuffle_hash")
    joined = docs.select(F.struct("*").alias("row")).join(drops, F.col("row.doc_id") == F.col("of"), "left")
    lines = F.split(F.coalesce("row.text", F.lit("")), "\n", -1)
    numbers = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "lines")
    kept = F.array_join(F.transform(numbers, lambda i: F.get("all", i)), "\n")
    return joined.withColumn("all", lines).select(
        "row", F.when(F.col("lines").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(kept).alias("kept_text"),
        F.size("all").cast("long").alias("n_lines"), F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_dropped"))
