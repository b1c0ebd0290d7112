"""Exact nearest vectors by inner product with the threshold algorithm.

Vectors are dealt into blocks. Each block holds, for every dimension, the list of its vectors in order
of that component. For a query the lists are read from the end that its own component favours, all to
the same depth, and each vector that turns up is scored in full. No vector further down can score more
than the sum of the components at this depth, so the search stops when that is below the k-th score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.tables import store

#: Vectors in a block, and queries that are sent to a block together.
BLOCK = 8192
QUERIES = 1024


class SortedLists:
    """A block of vectors with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.up = np.argsort(self.vectors, axis=0)
        self.down = self.up[::-1]

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than ``own``, ties to the smaller id."""
        rows, plus = len(self.ids), query > 0
        dims, seen = np.arange(len(query)), np.zeros(rows, bool)
        seen_at, scores, depth = np.zeros(0, "i8"), np.zeros(0, "i8"), 0
        while depth < rows:
            reach = min(rows, max(16, depth * 4))
            fresh = np.zeros(rows, bool)
            fresh[self.down[depth:reach, plus]] = True
            fresh[self.up[depth:reach, ~plus]] = True
            fresh = np.flatnonzero(fresh & ~seen & (self.ids != own))
            seen[fresh] = True
            seen_at = np.r_[seen_at, fresh]
            scores = np.r_[scores, (self.vectors[fresh] @ query).astype("i8")]
            depth = reach
            if len(scores) >= k:
                edge = np.where(plus, self.down[depth - 1], self.up[depth - 1])
                if self.vectors[edge, dims] @ query < np.partition(scores, -k)[-k]:
                    break
        best = np.lexsort((self.ids[seen_at], -scores))[:k]
        return self.ids[seen_at[best]], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best vectors for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of integers. Scores are exact while they fit into a long.
    A vector is no candidate for a query with its own id or of another length. Equal scores rank by the
    smaller id, and there are fewer rows if there are fewer candidates. Null ids, null and empty vectors and
    vectors with null components take no part.
    Repeated rows count once. If either table is empty, so is the result.
    """
    whole = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    queries, vectors = (t.where(whole).select("vec_id", F.col("vector").cast("array<long>").alias("vector"), F.size("vector").alias("length"))
                        .dropDuplicates(["vec_id"]) for t in (queries, vectors))

    def blocks(table: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
        table = store(table, f"nearest-{name}")
        count = table.count() // size + 1
        dealt = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
        rows = F.collect_list(F.struct("vec_id", "vector"))
        return table.groupBy("length", dealt.alias(f"{name}_block")).agg(rows.alias(name)), count

    asked, parts = blocks(queries, "queries", QUERIES)
    held, _ = blocks(vectors, "vectors", BLOCK)
    # Every block of vectors meets every block of queries of its length, one pair to a row.
    pairs = held.withColumn("queries_block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(asked, ["length", "queries_block"])

    def unpack(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        values = rows.values
        ids, vector = values.field("vec_id").to_numpy(), values.field("vector")
        return ids, vector.flatten().to_numpy().reshape(len(ids), -1)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vectors_row, queries_row in zip(batch.column("vectors"), batch.column("queries")):
                (ids, held), (owns, asked) = unpack(vectors_row), unpack(queries_row)
                # Doubles multiply faster and are exact for sums below 2**53.
                exact = float(np.abs(held).max()) * float(np.abs(asked).max()) * held.shape[1] < 1 << 53
                lists, found = SortedLists(ids, held.astype("f8" if exact else "i8")), []
                for own, query in zip(owns, asked.astype("f8" if exact else "i8")):
                    ids, scores = lists.search(own, query, k)
                    found.append((np.full(len(ids), own), ids, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.select("vectors", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(vectors: DataFrame, column: str = "embedding", factor: int = 256) -> DataFrame:
    """``vec_id, vector``: components times ``factor``, rounded down. Vectors with null or non-finite ones are left out."""
    double = F.transform(column, lambda x: x.cast("double"))
    finite = ~F.exists(double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & finite).select(
        "vec_id", F.transform(double, lambda x: F.floor(x * factor)).alias("vector"))
