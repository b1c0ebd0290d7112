"""Find stretches of words that repeat with a period, and collapse them to one period.

A run is a stretch whose words recur every ``period`` words, as long as it can be; it counts from ``TIMES``
periods and ``LEAST`` words on. Texts are searched through an index of all their suffixes:

1. Words are numbers, and sorting by 1, 2, 4... words puts all suffixes in order. The order by ``L`` words
   groups equal strings of that length, so each group is a range of the suffix array.
2. A run with a period from L to 2 L holds one of the blocks that start at multiples of L, and the same block
   again one period later. A wavelet tree over the suffix array finds the next places of a block within
   such a window.
3. Within a window the places of a block are evenly spaced. Where there are several, the block itself is
   periodic; the period of the larger run is then the distance between the ends of the two small runs.
4. Every candidate is extended as far as the words agree. Long enough ones are runs, with the least period.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The shortest run in words and in periods, and the shortest blocks: one lies in every such run, one period from its copy.
LEAST, TIMES, BLOCK = 24, 3, 8
#: Words of texts that are searched together; a longer text is searched alone.
PORTION = 1 << 17


class WaveletTree:
    """Numbers divided by their bits, from the highest down, to find the least one in a range from a bound on."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range((2 * len(values)).bit_length())):
            one = values >> bit & 1 == 1
            zeros = np.r_[0, np.cumsum(~one)]
            self.levels.append((bit, zeros, int(zeros[-1])))
            values = np.r_[values[~one], values[one]]

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray, none: int) -> np.ndarray:
        """For each query the least value at places ``low`` to ``high`` that is ``bound`` or more, else ``none``."""
        left, right, less = low, high, np.zeros_like(low)
        for bit, zeros, ones in self.levels:
            up, a, b = bound >> bit & 1 == 1, zeros[left], zeros[right]
            less = less + np.where(up, b - a, 0)
            left, right = np.where(up, ones + left - a, a), np.where(up, ones + right - b, b)
        missing = less >= high - low
        left, right, found, rank = low, np.where(missing, low, high), np.zeros_like(low), less
        for bit, zeros, ones in self.levels:
            a, b = zeros[left], zeros[right]
            up = rank >= b - a
            rank, found = np.where(up, rank - b + a, rank), found | up.astype("i8") << bit
            left, right = np.where(up, ones + left - a, a), np.where(up, ones + right - b, b)
        return np.where(missing, none, found)


class Suffixes:
    """All suffixes of a sequence of numbers in order. The last number occurs once."""

    def __init__(self, sequence: np.ndarray):
        self.size = n = len(sequence)
        #: For each power of two, the place of the first suffix that begins with the same so many numbers.
        self.ranks: list[np.ndarray] = []
        #: Blocks that occur again: their length, start, and range of the suffix array.
        blocks = [np.zeros((4, 0), "i8")]
        self.order, rank, group = np.arange(n), np.zeros(n, "i8"), np.full(n, n)
        open_places, keys, length = np.arange(n), sequence, 1
        while len(open_places):
            inner = np.argsort(keys, kind="stable")
            keys, members = keys[inner], self.order[open_places][inner]
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[first, len(keys)])
            self.order[open_places] = members
            rank[members] = np.repeat(open_places[first], sizes)
            group[open_places[first]] = sizes
            self.ranks.append(rank.copy())
            if length >= BLOCK:
                start = np.arange(0, n, length)
                again = start[group[rank[start]] > 1]
                low = rank[again]
                blocks.append(np.stack([np.full(len(again), length), again, low, low + group[low]]))
            open_places = open_places[np.repeat(sizes > 1, sizes)]
            members = self.order[open_places]
            keys = rank[members] * n + rank[np.minimum(members + length, n - 1)]
            length *= 2
        self.blocks = np.concatenate(blocks, axis=1)

    def agree(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many numbers before and from the places ``a`` and ``b`` on are equal."""
        before, after = np.zeros_like(a), np.zeros_like(a)
        for power, rank in reversed([*enumerate(self.ranks)]):
            length = 1 << power
            after += length * (rank[a + after] == rank[b + after])
            x, y = a - before - length, b - before - length
            before += length * ((x >= 0) & (y >= 0) & (rank[np.maximum(x, 0)] == rank[np.maximum(y, 0)]))
        return before, after


def candidates(suffixes: Suffixes) -> np.ndarray:
    """Places and possible periods of all runs, from blocks that occur again in a neighbouring window."""
    length, start, low, high = suffixes.blocks
    if not len(start):
        return np.zeros((2, 0), "i8")
    near = length == BLOCK  # the shortest blocks look for shorter periods too
    length, start, low, high = (np.r_[c, c[near]] for c in (length, start, low, high))
    shift = np.r_[np.full(len(near), 1), np.zeros(near.sum(), "i8")]
    since, until = start + np.maximum(shift * length, 1), start + (shift + 1) * length
    tree, none = WaveletTree(suffixes.order), 2 * suffixes.size
    first = tree.successor(low, high, since, none)
    found = first < until
    start, low, high, until, first = (c[found] for c in (start, low, high, until, first))
    second = tree.successor(low, high, first + 1, none)
    several = second < until
    at, one, two = start[several], first[several], second[several]
    apart = two - one
    before, after = suffixes.agree(at, at + apart)
    other_before, other_after = suffixes.agree(one, two)
    periods = [first - start, two - at, one - other_before - at + before, one + other_after - at - after]
    return np.stack([np.r_[start, at, at, at], np.concatenate(periods)])


def find_runs(sequence: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start and period. The last number of the sequence occurs once."""
    suffixes = Suffixes(sequence)
    at, period = candidates(suffixes)
    fits = (period > 0) & (at + period < len(sequence))
    at, period = np.unique(np.stack([at[fits], period[fits]]), axis=1)
    before, after = suffixes.agree(at, at + period)
    length = before + after + period
    enough = length >= np.maximum(LEAST, TIMES * period)
    found = np.stack([at - before, length, period])[:, enough]
    found = found[:, np.lexsort(found[[2, 1, 0]])]
    least = np.ones(found.shape[1], bool)
    least[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)  # multiples of a period give the same stretch
    found = found[:, least]
    return found[:, np.lexsort(found[[2, 0]])].T


def search_texts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text its runs and what is left of its words without their repeats."""
    words = [t.split() for t in texts]
    sizes = np.array([len(w) + 1 for w in words])
    ends = np.cumsum(sizes)
    numbers: dict[bytes | int, int] = defaultdict(count().__next__)
    # A number of its own ends each text, so that nothing reaches over it.
    sequence = np.fromiter(map(numbers.__getitem__, chain.from_iterable((*w, i) for i, w in enumerate(words))), "i8", ends[-1])
    runs = find_runs(sequence)
    parts = np.searchsorted(runs[:, 0], np.r_[0, ends])
    for own, start, low, high in zip(words, ends - sizes, parts, parts[1:]):
        found = runs[low:high] - [start, 0, 0]
        if len(found):
            change = np.zeros(len(own) + 1, "i8")
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            own = [w for w, over in zip(own, np.cumsum(change).tolist()) if not over]
        yield found, b" ".join(own)


def portions(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Texts in turn, as many at a time as have about ``PORTION`` words."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text) // 6 + 1
        if size >= PORTION:
            yield held
            held, size = [], 0
    if held:
        yield held


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text and the text without their repeats: ``doc_id, runs, collapsed``.

    ``docs`` needs ``doc_id, text``. Words are separated by ASCII white space and compared as they are. ``runs`` has
    ``start`` (a word's number from 0), ``length`` and ``period`` in words of every stretch of at least 24 words and three
    periods that repeats with this smallest period and can't be extended, by start and period. ``collapsed`` has the words
    outside runs and the first period of each, unless another run repeats them, joined by single spaces. Texts without
    words, null ones included, have no runs and collapse to an empty one. Every row is judged alone, so repeated rows and
    null ids make no difference. Other columns are ignored; an empty table gives an empty one. Texts are searched whole,
    in memory that grows with the longest one.
    """
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or b"" for t in batch.column("text").cast(pa.binary()))
            found = [one for part in portions(texts) for one in search_texts(part)]
            runs = np.concatenate([np.zeros((0, 3), "i8"), *(r for r, _ in found)])
            rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(r) for r, _ in found)]), pa.int32()), rows)
            rest = pa.array([c for _, c in found], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, rest], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """One row for each document: how many runs, the one repeated most often, and digests of all runs and of the rest.

    ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``. Of runs that repeat equally
    often the first counts, then the one with the smaller period; without runs the four columns about it are null.
    """
    # Quotients of word counts are exact enough as doubles to tell any two different ones apart.
    order = F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(docs).withColumn("most", F.array_max(order)["run"]).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
