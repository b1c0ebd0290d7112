"""Rank documents for a set of search texts by BM25, in one pass over the documents.

The search is turned round: the items' terms make a small inverted index that every worker holds, and
documents stream through it. A worker keeps the best documents of each item so far; at the end these
short lists are merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.tables import store

#: Terms of the items that workers hold at once; more items are searched in several passes.
INDEX = 1 << 20
#: Pairs of a document and an item that are scored together.
TOGETHER = 1 << 20
#: Everything but ASCII digits, ASCII letters and bytes of other characters separates terms.
SEPARATED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in turn, A-Z in lower case."""
    return (text or b"").translate(SEPARATED).split()


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """Items with their term counts, as many at a time as hold about ``INDEX`` terms."""
    held, size = [], 0
    for row in items.select("item_id", F.encode("text", "utf-8").alias("text")).toLocalIterator():
        held.append((row["item_id"], Counter(terms_of(row["text"] and bytes(row["text"])))))
        size += len(held[-1][1])
        if size >= INDEX:
            yield held
            held, size = [], 0
    if held:
        yield held


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: the terms of each document in all, and how often those in ``numbers`` occur."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                found = terms_of(text.as_py())
                held, n = np.unique(np.fromiter((k for k in map(number, found) if k is not None), "i4"), return_counts=True)
                sizes.append(len(found))
                terms.append(held)
                counts.append(n)
            offsets = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([[], *c]).astype("i4"))) for c in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n long, terms array<int>, counts array<int>")


class Best:
    """The best ``k`` documents of each item so far, ties to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.zeros(items, "i8")
        self.item, self.doc, self.score = (np.zeros(0, "i8") for _ in range(3))

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        good = score >= np.maximum(self.least[item], 1)
        item, doc, score = (np.r_[old, new[good]] for old, new in ((self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.item, self.doc, self.score = (c[place < self.k] for c in (item, doc, score))
        last = place == self.k - 1
        self.least[item[last]] = score[last]


def weights(counted: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """The weight of each term, the documents that have terms, and the terms in all of them."""
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = [0] * terms
    for number, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[number] = n  # one row for each term of the index
    return np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in held], "i8"), documents, length


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` needs ``doc_id, text`` and ``items`` ``item_id, text``. Terms are runs of ASCII letters and digits and of
    other characters outside ASCII, with A-Z in lower case. Scores are BM25 with whole numbers (k1 = 1.2, b = 0.75 up to
    a common factor), so they are equal on any machine: rare terms weigh more, repeats ever less, and long documents
    need more of them. A term that an item repeats counts as often. Equal scores rank by the smaller ``doc_id``, null
    last; documents that score nothing are left out, so there may be fewer than ``k``. Null and empty texts have no terms
    and match nothing. Each row is a document, and each row of ``items`` should have its own ``item_id``. Other columns
    are ignored; if either table is empty, so is the result.
    """
    found = None
    for block in item_blocks(items):
        part = search_block(docs, block, k)
        found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found


def search_block(docs: DataFrame, block: list[tuple[int, Counter]], k: int) -> DataFrame:
    """The same for items that fit into one index."""
    numbers: dict[bytes, int] = {}
    for _, terms in block:
        for term in terms:
            numbers.setdefault(term, len(numbers))
    counted = store(count_terms(docs, numbers), "search-terms")
    weight, documents, length = weights(counted, len(numbers))
    # The inverted index: for each term the items that hold it, and how often.
    of = np.fromiter((numbers[t] for _, terms in block for t in terms), "i8")
    item = np.repeat(np.arange(len(block)), [len(terms) for _, terms in block])
    times = np.fromiter(chain.from_iterable(terms.values() for _, terms in block), "i8")
    order, sizes = np.argsort(of, kind="stable"), np.bincount(of, minlength=len(numbers))
    index = docs.sparkSession.sparkContext.broadcast((np.cumsum(sizes) - sizes, sizes, item[order], times[order], weight))

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, sizes, items, times, weight = index.value
        best, together = Best(len(block), k), max(1, TOGETHER // len(block))
        for batch in batches:
            for at in range(0, len(batch), together):
                part = batch.slice(at, together)
                ids = part.column("doc_id").fill_null(np.iinfo("i8").max).to_numpy()
                term, count = (part.column(c).flatten().to_numpy().astype("i8") for c in ("terms", "counts"))
                row = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy())
                m = 25 + 75 * part.column("n").to_numpy() * documents // max(length, 1)
                gain = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * m[row]))
                n = sizes[term]
                posting = np.repeat(starts[term] - np.cumsum(n) + n, n) + np.arange(n.sum())
                scores = np.zeros(len(part) * len(block), "i8")
                np.add.at(scores, np.repeat(row * len(block), n) + items[posting], np.repeat(gain, n) * times[posting])
                some = np.flatnonzero(scores)
                best.add(some % len(block), ids[some // len(block)], scores[some])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best.item, best.doc, best.score)], ["item", "doc_id", "score"])

    found = counted.mapInArrow(stream, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ids = F.array(*[F.lit(i).cast("long") for i, _ in block])
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.get(ids, F.col("item").cast("int")).alias("item_id"), "rank",
        F.when(F.col("doc_id") < np.iinfo("i8").max, F.col("doc_id")).alias("doc_id"), "score")
