"""Groups of documents that share most of their word shingles, found by MinHash.

Every text is the set of its distinct shingles. For each of ``BANDS * ROWS`` universal hash functions the
least hash over the set is taken; two sets agree in one of these minima as often as their similarity says.

1. Sets that agree in all ``ROWS`` minima of a band meet. At a similarity of 0.85 a pair fails to meet in
   any of the 32 bands less than once in three million times.
2. Where few meet, one bit of every minimum estimates the similarity of each pair, and clearly different
   ones part again. Where many meet, all of them stay suspects together.
3. Suspects that hang together come to one task, which links them by their full sets.
4. Links become groups by alternating large-star and small-star steps.

Groups of suspects too large for one task are cut into parts. Each part is first compared with one common
text, which unites the members of a large group of near-copies; only what is still apart then meets the
other parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.near_dedup import components
from clickwise.llm.tables import store

BANDS, ROWS = 32, 6
#: Differing bits of the signatures, of BANDS * ROWS, up to which a pair is confirmed. At a similarity of 0.85 about 14 differ.
MAX_BITS = 40
#: Where more sets than this meet in a band, they are not told apart by their signatures.
FULL = 32
#: Shingles of the suspects that one task compares, on average and at most.
USUAL, LARGEST = 1 << 19, 1 << 21
DRAWN = np.random.default_rng(11).integers(1 << 63, size=(2, BANDS * ROWS, 1), dtype="u8")
FACTORS, ADDENDS = DRAWN[0] * np.uint64(2) + np.uint64(1), DRAWN[1]


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; a text with fewer words is a single one."""
    found = text.lower().split()
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)] * bool(found)
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), "u8"))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set that is not empty."""
    parts = (shingles[i:i + 512] for i in range(0, len(shingles), 512))
    return np.min([(FACTORS * part + ADDENDS).min(axis=1) for part in parts], axis=0)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One hash of each band's minima."""
    keys = np.arange(BANDS, dtype="u8")
    for row in least.reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys


def texts_of(batch: pa.RecordBatch | pa.Table) -> Iterator[bytes]:
    return (t.as_py() or b"" for t in batch.column("text").cast(pa.binary()))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, content, keys, bits``: a digest of each set, its band keys and its signature."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, bits = [], [], [], []
            for text in texts_of(batch):
                shingles = shingle_set(text, words)
                least = minima(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                keys.append(None if least is None else band_keys(least).view("i8"))
                bits.append(None if least is None else np.packbits(least >> np.uint64(40) & np.uint64(1) == 1).view("i8"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "content", "keys", "bits"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_shingles long, content binary, keys array<long>, bits array<long>")


def suspects(nodes: DataFrame) -> DataFrame:
    """``a, b``: links that hold together all ``nodes`` (``node, keys, bits``) that may be similar."""
    held = nodes.select("node", *[F.col("bits")[i].alias(f"bits{i}") for i in range(3)], F.explode("keys").alias("key"))
    sizes = held.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("least")).where("n > 1")
    met = store(held.join(sizes, "key"), "similar-met")
    few = met.where(F.col("n") <= FULL)
    other = few.select("key", F.col("node").alias("b"), *[F.col(f"bits{i}").alias(f"other{i}") for i in range(3)])
    apart = sum(F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"other{i}"))) for i in range(3))
    close = few.join(other, "key").where((F.col("node") < F.col("b")) & (apart <= MAX_BITS)).select(F.col("node").alias("a"), "b")
    return close.union(met.where((F.col("n") > FULL) & (F.col("node") > F.col("least"))).select("least", "node")).distinct()


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets whose common part is at least ``percent`` of their union.

    Goes from set to set, each time to all that are similar and not yet reached. An index of the shingles
    counts what a set shares with all others at once; it is made anew when half of its sets are reached.
    """
    sizes = np.array([len(s) for s in sets], "i8")
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(shingle, np.cumsum(sizes)[:-1])
    new, indexed, links = np.ones(len(sets), bool), len(sets) * 2 + 1, []
    for first in range(len(sets)):
        reached = [first] if new[first] else []
        new[first] = False
        while reached and (left := np.count_nonzero(new)):
            if left * 2 < indexed:
                indexed, rest = left, np.repeat(new, sizes)
                owner, key = np.repeat(np.arange(len(sets)), sizes)[rest], shingle[rest]
                owner = owner[np.argsort(key, kind="stable")]
                ends = np.cumsum(np.bincount(key, minlength=shingle.max() + 1))
                starts = np.r_[0, ends[:-1]]
            at = reached.pop()
            start, n = starts[own[at]], (ends - starts)[own[at]]
            shared = np.bincount(owner[np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))
            near = np.flatnonzero(new & (100 * shared >= percent * (sizes[at] + sizes - shared))).tolist()
            new[near] = False
            reached += near
            links += [(at, i) for i in near]
    return links


def confirm(docs: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: links between the documents ``node`` of each ``place``, by their full sets."""

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        links = np.array(link_sets([shingle_set(t, words) for t in texts_of(table.combine_chunks())], percent), "i8").reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    texts = docs.select("doc_id", "text").join(placed.hint("shuffle_hash"), F.col("doc_id") == F.col("node"))
    return texts.select("place", "doc_id", "text").groupBy("place").applyInArrow(link, "a long, b long")


def with_roots(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``root``, the smallest node that each ``node`` reaches over ``links``."""
    found = components(links).select(F.col("node").alias("of"), "root")
    return members.join(found, F.col("node") == F.col("of"), "left").withColumn("root", F.coalesce("root", "node")).drop("of")


def confirm_large(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """The same for groups of suspects (``suspected``) with ``total`` shingles, more than one task should hold."""
    parts = F.ceil(F.col("total") / LARGEST).cast("int")
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    place = lambda *which: F.concat_ws("/", "suspected", *which).alias("place")
    common = members.where("node = suspected").select("node", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "suspected")
    around = members.where("node <> suspected").select("node", part.alias("part"), "suspected").union(common)
    first = store(confirm(docs, around.select("node", place("part")), words, percent), "similar-links")
    # The smallest node is the common one, so its group has the suspects' own number as root.
    rest = with_roots(members, first).withColumn("apart", F.col("root") != F.col("suspected"))
    sizes = rest.where("apart").groupBy("suspected").agg(F.ceil(F.sum("n_shingles") / LARGEST).cast("int").alias("rest_parts"))
    rest = store(rest.join(sizes, "suspected").withColumn(
        "part", F.when(F.col("apart"), F.pmod(F.xxhash64("node"), F.col("rest_parts"))).otherwise(F.col("rest_parts") + part).cast("int"))
        .withColumn("parts", F.col("rest_parts") + parts), "similar-rest")
    meets = F.sequence(F.lit(0), F.when(F.col("apart"), F.col("parts")).otherwise(F.col("rest_parts")) - 1)
    pairs = rest.withColumn("other", F.explode(meets)).select("node", place(F.least("part", "other"), F.greatest("part", "other")))
    return first.union(confirm(docs, pairs, words, percent))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """Group similar documents: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id, text``. A text is the set of its distinct shingles of ``words`` words, with A-Z in lower
    case; with fewer words it is one shingle. Documents are linked if the common part of their sets is at least
    ``percent`` (85 or more) of the union, and ``component_id`` is the smallest id reachable over links. ``kept`` marks
    the document with that id. Null texts and texts without words have an empty set and are linked with nothing.
    Rows with a null id are kept and in no group. Repeated rows stay, each marked like the others. Other columns are
    ignored; an empty table gives an empty one.
    """
    if percent < 85:
        raise ValueError("the bands are laid out for a similarity of 85 percent or more")
    rows = store(sketches(docs, words), "similar-sketches")
    named = rows.where("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = store(named.groupBy("content").agg(F.min(F.struct("doc_id", "n_shingles", "keys", "bits")).alias("least")).select(
        "content", F.col("least.doc_id").alias("node"), "least.n_shingles", "least.keys", "least.bits"), "similar-nodes")
    members = with_roots(nodes.select("node", "n_shingles"), suspects(nodes)).withColumnRenamed("root", "suspected")
    totals = members.groupBy("suspected").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("n")).where("n > 1")
    members = store(members.join(totals, "suspected"), "similar-members")
    sizes = members.agg(F.sum(F.when(F.col("total") <= LARGEST, F.col("n_shingles"))), F.max("total")).first()
    places = (sizes[0] or 0) // USUAL + 1
    small = members.where(F.col("total") <= LARGEST).select("node", F.pmod(F.xxhash64("suspected"), F.lit(places)).alias("place"))
    links = confirm(docs, small, words, percent)
    if (sizes[1] or 0) > LARGEST:
        links = links.union(confirm_large(docs, members.where(F.col("total") > LARGEST), words, percent))
    groups = with_roots(nodes.select("content", "node"), links).select("content", F.col("root").alias("component_id"))
    empty = F.col("n_shingles") == 0
    return rows.join(groups, "content", "left").select(
        "doc_id", "n_shingles", F.when(empty | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
