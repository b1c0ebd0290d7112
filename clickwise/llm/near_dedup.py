"""Near-duplicate groups by SimHash, found on a grid of segment bit counts.

A 64-bit fingerprint is embedded as the number of set bits in each of its sixteen 4-bit segments.
Two fingerprints that differ in d bits lie at most d apart in Manhattan distance, so those within 2
bits share a grid point at most 1 away from either. Each fingerprint registers at its own point and
the next ones; only fingerprints that meet are compared bit by bit. Where very many meet at one
point, the segments shrink to single bits: the embedding is then the fingerprint itself, and all
that meet are within 2 bits of each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.tables import store

#: Differing bits up to which fingerprints are linked. The grid registers half of it around each point.
MAX_BITS = 2
#: More fingerprints than this at one grid point are told apart by single bits.
FULL = 64
#: The bits of every byte value, lowest first.
BITS_OF = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1, bitorder="little").astype("i8")


def fingerprint(text: bytes, words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text over its word shingles, repeats included; 0 without words."""
    found = text.lower().split()
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    if not found:
        return 0
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], "<u8")
    ones = np.concatenate([np.bincount(byte, minlength=256) @ BITS_OF for byte in hashes.view("u1").reshape(-1, 8).T])
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every text as a signed long. A null text counts as empty."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            bits = np.array([fingerprint(t.as_py() or b"", words, seed) for t in texts], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, bits long")


def segment_counts(bits: Column) -> Column:
    """Set bits of each 4-bit segment, as the sixteen hexadecimal digits of a long."""
    a, b = bits.bitwiseAND(0x5555555555555555), F.shiftrightunsigned(bits, 1).bitwiseAND(0x5555555555555555)
    pairs = a.bitwiseXOR(b).bitwiseOR(F.shiftleft(a.bitwiseAND(b), 1))
    return pairs.bitwiseAND(0x3333333333333333) + F.shiftrightunsigned(pairs, 2).bitwiseAND(0x3333333333333333)


def grid_points(counts: Column) -> Column:
    """The point itself and all points one step away."""
    near = [counts]
    for i in range(0, 64, 4):
        digit = F.shiftrightunsigned(counts, i).bitwiseAND(15)
        near += [F.when(digit < 4, counts + (1 << i)), F.when(digit > 0, counts - (1 << i))]
    return F.array_compact(F.array(*near))


def links(nodes: DataFrame) -> DataFrame:
    """``a, b``: links that join all ``nodes`` (``node, bits``, bits distinct) within ``MAX_BITS`` bits.

    Every pair within the distance is linked directly or, in crowded places, through others.
    """
    met = nodes.withColumn("counts", segment_counts(F.col("bits"))).select(
        "node", "bits", F.explode(grid_points(F.col("counts"))).alias("point"))
    sizes = store(met.groupBy("point").count().where("count > 1"), "near-points")
    few = met.join(sizes.where(F.col("count") <= FULL), "point").select("point", "node", "bits")
    few = store(few, "near-met")
    other = few.select("point", F.col("node").alias("b"), F.col("bits").alias("other"))
    close = few.join(other, "point").where(
        (F.col("node") < F.col("b")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= MAX_BITS))
    crowded = met.join(sizes.where(F.col("count") > FULL), "point", "left_semi").select("node", "bits").distinct()
    flips = F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")) for i in range(64)])
    exact = store(crowded.select("node", F.explode(flips).alias("point")), "near-bits")
    stars = exact.join(exact.groupBy("point").agg(F.min("node").alias("b")), "point").where("node > b")
    return close.select(F.col("node").alias("a"), "b").union(stars.select(F.col("node").alias("a"), "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of ``edges`` (``a, b``) can reach.

    Alternates two steps that hang each node's neighbours onto its smallest one, until every
    component is a star. Nodes that are roots themselves are left out.
    """
    edges, before = store(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        hung = larger.join(least, "a")
        smaller = hung.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        edges = store(smaller.distinct(), "components")


def near_duplicates(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """Group near-copies: ``doc_id, fingerprint, component_id``.

    ``docs`` needs ``doc_id, text``. Documents whose fingerprints differ in at most two bits are
    linked, and ``component_id`` is the smallest ``doc_id`` reachable over links. Texts without
    words, null ones included, have fingerprint zero and are linked like any other. Repeated rows
    stay. Other columns are ignored; an empty table gives an empty one.
    """
    prints = store(fingerprints(docs, words, seed), "near-prints")
    nodes = store(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "near-nodes")
    found = components(links(nodes.where("node IS NOT NULL")))
    named = store(nodes.join(found, "node", "left").select(
        F.col("bits"), F.coalesce("root", "node").alias("component_id")), "near-groups")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group, with all columns of ``docs``.

    Of rows that repeat a ``doc_id``, one stays. Rows without an id can't be named as copies, so all of them stay.
    """
    named = docs.where("doc_id IS NOT NULL")
    kept = near_duplicates(named).where("doc_id = component_id").select("doc_id").distinct()
    return named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id IS NULL"))
