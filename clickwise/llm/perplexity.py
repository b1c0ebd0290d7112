"""Score texts by a modified Kneser-Ney model of trusted text and keep those that read like it.

The model predicts each word from the one before it. Words are numbered by a hash of ``BITS`` bits, so what is
known of single words (how often one leads a pair, how many words it follows) has a fixed greatest size, and every
worker holds it. Pairs of words have no such bound. Their counts stay in shards by a hash of the pair. To score
texts, their pairs are sent to the shards and joined to the counts there. What a shard finds goes on packed, by a hash of
the text, to where each text's parts are added up. No pair is frequent enough to crowd a shard, since a text sends each
of its pairs once.

A text that says the same again and again can be as likely as any other, so runs of ``PHRASE`` words that
a text repeats add to its score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import lgamma
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.tables import store

#: Bits of a word's number.
BITS = 21
WORDS = 1 << BITS
#: Words of a phrase whose repeats count.
PHRASE = 3
#: Words looked at together, unless a single text has more.
CHUNK = 1 << 20
#: Marks of document ids in the map that tells which texts can be trusted ones: 8 MB.
ID_MARKS = 1 << 26
#: Quantiles of trusted perplexities among which thresholds are chosen.
QUANTILES = (0.9, 0.93, 0.95, 0.96, 0.97, 0.98, 0.985, 0.99, 0.995, 0.999)


def numbered(text: bytes) -> np.ndarray:
    """The numbers of a text's words, after that of a line end."""
    return np.array([xxhash.xxh3_64_intdigest(w) & (WORDS - 1) for w in (b"\n", *text.split())], "i8")


def pairs(words: np.ndarray) -> np.ndarray:
    """Each word with the one before it, as one number."""
    return words[:-1] << BITS | words[1:]


def swap(table: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Pairs with each word's number replaced by that in ``table``."""
    return table[pair >> BITS] << BITS | table[pair & (WORDS - 1)]


def repetition(words: np.ndarray) -> float:
    """How much less likely a text's phrases are for being repeated, as a log-probability for each word.

    Of ``n`` equal phrases in a text, each can stand in the place of the others: n! orders give the same text.
    """
    if len(words) <= PHRASE:
        return 0.0
    phrases = pairs(words)[1:-1] * 0x9E3779B97F4A7C1 + words[PHRASE:]
    counts = np.unique(phrases, return_counts=True)[1]
    return sum(lgamma(n + 1) for n in counts[counts > 1]) / (len(words) - 1)


def texts_of(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (t.as_py() or b"" for t in batch.column("text").cast(pa.binary()))


def pack(*columns: np.ndarray) -> bytes:
    """Compress columns of one length, the first of them sorted; equal bytes of neighbours lie together."""
    columns = (np.diff(columns[0], prepend=0), *columns[1:])
    return zstandard.compress(b"".join(np.ascontiguousarray(c).view("u1").reshape(-1, c.itemsize).T.tobytes() for c in columns))


def unpack(body: bytes, *kinds: str) -> list[np.ndarray]:
    """The columns of ``pack``, given their types."""
    data, sizes = np.frombuffer(zstandard.decompress(body), "u1"), [np.dtype(k).itemsize for k in kinds]
    parts = np.split(data, np.cumsum(sizes)[:-1] * (len(data) // sum(sizes)))
    columns = [np.ascontiguousarray(p.reshape(size, -1).T).view(kind).ravel() for p, size, kind in zip(parts, sizes, kinds)]
    return [np.cumsum(columns[0]), *columns[1:]]


def by_shard(shards: int, key: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each shard with what belongs to its keys in ``columns``, in the order of the first of them."""
    shard = ((key.astype("u8") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(shards)
    order = np.lexsort((columns[0], shard))
    for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []:
        yield int(shard[own[0]]), pack(*(c[own] for c in columns))


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Numbered words of about ``CHUNK`` words of texts, with the hashes that name the texts."""
    names, held, size = [], [], 0
    for batch in batches:
        for name, text in zip(batch.column("same").to_pylist(), texts_of(batch)):
            names.append(name)
            held.append(numbered(text))
            size += len(held[-1])
            if size >= CHUNK:
                yield names, held
                names, held, size = [], [], 0
    if held:
        yield names, held


def count_pairs(texts: DataFrame, shards: int) -> DataFrame:
    """``shard, body, seen``: packed pairs with their counts, and how many pairs were seen 1, 2, 3 and 4 times."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in chunks(batches):
            pair, n = np.unique(np.concatenate([pairs(w) for w in held]), return_counts=True)
            rows = list(by_shard(shards, pair, pair, n.astype("u4")))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["shard", "body"])

    def add(table: pa.Table) -> pa.Table:
        parts = [unpack(body, "i8", "u4") for body in table.column("body").to_pylist()]
        pair, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
        n = np.bincount(at, np.concatenate([n for _, n in parts])).astype("u4")
        return pa.table({"shard": table.column("shard")[:1], "body": pa.array([pack(pair, n)], pa.binary()),
                         "seen": pa.array([np.bincount(np.minimum(n, 5), minlength=6)[1:5]], pa.list_(pa.int64()))})

    counted = texts.select("text", F.xxhash64("text").alias("same")).mapInArrow(count, "shard int, body binary")
    return store(counted.groupBy("shard").applyInArrow(add, "shard int, body binary, seen array<long>"), "pair-counts")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, without a shuffle of their texts.

    All workers get a map with one bit for each hash of an id. The few ids that it lets through wrongly are found from the
    column of ids alone and taken out. If there are too many of these to broadcast, Spark shuffles the texts.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(ID_MARKS)) + 1
    marked = ids.select(mark.alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("marks"))
    place = F.bitmap_bit_position("mark")
    byte = F.conv(F.hex(F.substring("marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")

    def let_through(rows: DataFrame) -> DataFrame:
        found = rows.where("doc_id IS NOT NULL").withColumn("mark", mark).join(
            F.broadcast(marked), F.bitmap_bucket_number("mark") == F.col("bucket"))
        return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)

    wrong = store(let_through(docs.select("doc_id")).join(ids, "doc_id", "left_anti").distinct(), "perplexity-other-ids")
    return let_through(docs).join(wrong, "doc_id", "left_anti")


def discounts(seen: Iterable[int]) -> np.ndarray:
    """What modified Kneser-Ney takes from a count of 0, 1, 2 and more, by how many counts are 1, 2, 3 and 4."""
    n = [max(1, x or 0) for x in seen]
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(i, max(0.1, i - (i + 1) * share * n[i] / n[i - 1])) for i in (1, 2, 3))])


@dataclass(frozen=True)
class Words:
    """What is known of every word: three arrays by its number, and the discounts of pairs."""

    leads: np.ndarray  # pairs that begin with it
    backoff: np.ndarray  # share of these that is left to words not seen after it; 1 if it leads none
    alone: np.ndarray  # its probability whatever comes before
    taken: np.ndarray

    @cached_property
    def by_use(self) -> np.ndarray:
        """Word numbers from the most used word on; pairs of places in this list pack better than pairs of hashes."""
        return np.argsort(-self.leads, kind="stable")

    def unseen(self, pair: np.ndarray) -> np.ndarray:
        """Probability of the second word after the first if they were never seen together."""
        return self.backoff[pair >> BITS].astype("f8") * self.alone[pair & (WORDS - 1)]

    def seen(self, pair: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Probability of the second word after the first if they were seen together ``n`` times."""
        return (n - self.taken[np.minimum(n, 3)]) / np.maximum(1, self.leads[pair >> BITS]) + self.unseen(pair)


def word_tables(counts: DataFrame) -> Words:
    """Sum up the counts of pairs for each word; the result has ``WORDS`` entries however much text there is."""
    taken = discounts(counts.agg(*[F.sum(F.col("seen")[i]) for i in range(4)]).first())

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, WORDS))
        for batch in batches:
            for body in batch.column("body").to_pylist():
                pair, n = unpack(body, "i8", "u4")
                for row, word, weight in ((0, pair >> BITS, n), (1, pair >> BITS, taken[np.minimum(n, 3)]), (2, pair & (WORDS - 1), None)):
                    sums[row] += np.bincount(word, weight, WORDS)
        word = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(word.astype("i4")), *map(pa.array, sums[:, word].astype("f4"))], ["word", "leads", "taken", "follows"])

    summed = counts.select("body").mapInArrow(total, "word int, leads float, taken float, follows float").groupBy("word").agg(
        *[F.sum(c).cast("float").alias(c) for c in ("leads", "taken", "follows")]).toArrow()
    leads, left, follows = np.zeros((3, WORDS), "f4")
    for table, name in ((leads, "leads"), (left, "taken"), (follows, "follows")):
        table[summed.column("word").to_numpy()] = summed.column(name).to_numpy()
    often = np.minimum(follows, 5).astype("i8")
    less = discounts(np.bincount(often, minlength=6)[1:5])[np.minimum(often, 3)]
    everything = max(1.0, follows.sum(dtype="f8"))
    alone = (follows - less) / everything + (less.sum() / everything if follows.any() else 1.0) / WORDS
    return Words(leads, np.where(leads > 0, left / np.maximum(1, leads), 1).astype("f4"), alone.astype("f4"), taken)


def gains(texts: DataFrame, counts: DataFrame, words, shards: int) -> DataFrame:
    """``of, gain``: what pairs that the model has seen add to the log-probability of each text, named by its hash."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words.value
        rank = np.argsort(known.by_use)
        for names, held in chunks(batches):
            found = [np.unique(pairs(w), return_counts=True) for w in held]
            owner = np.repeat(np.arange(len(held), dtype="u4"), [len(p) for p, _ in found])
            pair, times = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            # A pair can only have been seen if its first word led one and its second word followed one.
            maybe = (known.leads[pair >> BITS] > 0) & (known.alone[pair & (WORDS - 1)] > known.alone.min())
            names = np.array(names, "i8")
            for shard, body in by_shard(shards, pair[maybe], swap(rank, pair[maybe]), owner[maybe], times[maybe].astype("u4")):
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([body], pa.binary()), pa.array([names.tobytes()], pa.binary())], ["shard", "body", "names"])

    def join(dealt: pa.Table, counted: pa.Table) -> pa.Table:
        names, sums = [np.zeros(0, "i8")], [np.zeros(0)]
        if counted.num_rows:
            pair, n = unpack(counted.column("body")[0].as_py(), "i8", "u4")
            by_use = words.value.by_use
            for body, held in zip(dealt.column("body"), dealt.column("names")):
                own, owner, times = unpack(body.as_py(), "i8", "u4", "u4")
                own = swap(by_use, own)
                at = np.minimum(np.searchsorted(pair, own), len(pair) - 1)
                hit = np.flatnonzero(pair[at] == own)
                gain = np.log(words.value.seen(own[hit], n[at[hit]]) / words.value.unseen(own[hit])) * times[hit]
                gain = np.bincount(owner[hit], gain, len(held.as_py()) // 8)
                names.append(np.frombuffer(held.as_py(), "i8")[gain != 0])
                sums.append(gain[gain != 0])
        name, first = np.unique(np.concatenate(names), return_index=True)  # equal texts gain the same
        rows = list(by_shard(shards, name, name, np.concatenate(sums)[first].astype("f4")))
        return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "body": pa.array([r[1] for r in rows], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        name, gain = (np.concatenate(c) for c in zip(*[unpack(body, "i8", "f4") for body in table.column("body").to_pylist()]))
        order = np.lexsort((gain, name))  # rows come in any order, and sums of floats depend on it
        name, gain = name[order], gain[order]
        first = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
        return pa.table({"of": name[first], "gain": np.add.reduceat(gain.astype("f8"), first)})

    dealt = texts.select("text", F.xxhash64("text").alias("same")).mapInArrow(deal, "shard int, body binary, names binary")
    joined = dealt.groupBy("shard").cogroup(counts.select("shard", "body").groupBy("shard")).applyInArrow(join, "part int, body binary")
    return joined.groupBy("part").applyInArrow(add, "of long, gain double")


def score(docs: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """``doc_id, lang, n_words, perplexity`` for every row; null for texts without words."""
    words = docs.sparkSession.sparkContext.broadcast(word_tables(counts))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums = [], []
            for text in texts_of(batch):
                own = numbered(text)
                sizes.append(len(own) - 1)
                sums.append(np.log(words.value.unseen(pairs(own))).sum() - repetition(own) * sizes[-1])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "lang", "same")), pa.array(sizes, pa.int64()), pa.array(sums, pa.float64())],
                                             ["doc_id", "lang", "same", "n_words", "logp"])

    plain = docs.select("doc_id", "lang", "text", F.xxhash64("text").alias("same")).mapInArrow(scan, "doc_id long, lang string, same long, n_words long, logp double")
    total = F.col("logp") + F.coalesce("gain", F.lit(0.0))
    return plain.join(gains(docs, counts, words, shards), F.col("same") == F.col("of"), "left").select(
        "doc_id", "lang", "n_words", F.when(F.col("n_words") > 0, F.exp(-total / F.col("n_words"))).alias("perplexity"))


def best_limits(good: DataFrame, bad: DataFrame, quantile: float) -> DataFrame:
    """``of, threshold`` for each language ``of`` in ``good``; both tables have ``of, perplexity``.

    Of the ``QUANTILES`` of the good texts' perplexities, the one with the smallest sum of two shares is taken: good
    texts above it and bad texts up to it. Without bad texts it is ``quantile`` of a log-normal curve through the
    median and the ninth decile, which few texts are enough for and a few odd ones don't move.
    """
    limits = good.groupBy("of").agg(F.percentile_approx("perplexity", [*QUANTILES, 0.5], 10_000).alias("limits"))
    middle, high = F.log(F.col("limits")[len(QUANTILES)]), F.log(F.col("limits")[QUANTILES.index(0.9)])
    steps = NormalDist().inv_cdf(quantile) / NormalDist().inv_cdf(0.9)
    passing = bad.withColumnRenamed("of", "bad_of").join(limits, F.col("bad_of").eqNullSafe(F.col("of"))).groupBy("of").agg(
        F.array(*[F.avg((F.col("perplexity") <= F.col("limits")[k]).cast("int")) for k in range(len(QUANTILES))]).alias("passing"))
    errors = F.array(*[F.struct((F.col("passing")[k] + (1 - q)).alias("error"), F.col("limits")[k].alias("limit")) for k, q in enumerate(QUANTILES)])
    passing = passing.withColumnRenamed("of", "bad_of")
    return limits.join(passing, F.col("of").eqNullSafe(F.col("bad_of")), "left").select(
        "of", F.when(F.col("passing").isNull(), F.exp(middle + steps * (high - middle))).otherwise(F.array_min(errors)["limit"]).alias("threshold"))


def classify(docs: DataFrame, trusted: DataFrame, rejected: DataFrame | None = None, quantile: float = 0.999, shards: int | None = None) -> DataFrame:
    """Keep texts no more surprising than trusted ones: ``doc_id, lang, n_words, perplexity, threshold, kept``.

    ``docs`` needs ``doc_id, text, lang``; ``trusted`` the ``doc_id`` of trusted documents among them, ``rejected`` that
    of documents known to be bad. Four fifths of the trusted ones, by a hash of the id, train the model. A language's
    threshold is the quantile of the others' perplexities that best tells them from the rejected ones, neither of which
    the model has seen, so a few odd trusted texts don't let everything pass. It is ``quantile`` where nothing is
    rejected. Languages without such trusted texts use the threshold over all. A null language is one of its
    own. Null and empty texts have no perplexity and are not kept. If nothing is trusted, all others are kept.
    Repeated rows stay, each with its own verdict. Counts of pairs are kept in ``shards``, as many as shuffle partitions
    unless stated; a task holds one of them with the pairs sent there.
    """
    trusted = trusted.select("doc_id").distinct()
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = count_pairs(with_ids(docs.select("doc_id", "text"), trusted.where(~unseen)), shards)
    scored = store(score(docs, counts, shards), "perplexity")
    known = scored.where("perplexity IS NOT NULL").select("doc_id", F.col("lang").alias("of"), "perplexity")
    good = store(known.join(trusted.where(unseen), "doc_id", "left_semi"), "perplexity-good")
    bad = store(known.join(rejected, "doc_id", "left_semi") if rejected is not None else known.limit(0), "perplexity-bad")
    overall = best_limits(*(t.withColumn("of", F.lit("all")) for t in (good, bad)), quantile).first()
    limits = store(best_limits(good, bad, quantile), "perplexity-limits")
    limited = scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").withColumn(
        "threshold", F.coalesce("threshold", F.lit(overall and overall["threshold"]).cast("double")))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return limited.select("doc_id", "lang", "n_words", "perplexity", "threshold", kept.alias("kept"))
