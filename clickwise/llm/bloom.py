"""Two Bloom filters over hashes spread in a table: seen at least once, seen at least twice."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The filters are built in this many parts, each by the task that gets its hashes.
PARTS = 64
#: Bits set for each hash.
MARKS = 4


def key(hashes: np.ndarray) -> np.ndarray:
    """The 32 bits that stand for a hash within its part, which the first six bits name."""
    return (hashes >> np.uint64(26)).astype("u4")


def pack(hashes: np.ndarray) -> pa.RecordBatch:
    """Sort hashes (u8) by filter part into rows ``part, hashes``, four bytes each."""
    hashes = np.sort(hashes)
    ends = np.searchsorted(hashes, np.arange(1, PARTS, dtype="u8") << np.uint64(58))
    rows = [(i, key(h).tobytes()) for i, h in enumerate(np.split(hashes, ends)) if len(h)]
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in rows], pa.int32()), pa.array([h for _, h in rows], pa.binary())], ["part", "hashes"])


def marks(keys: np.ndarray, size: int) -> np.ndarray:
    """Positions of each key's bits in a part of ``size`` bits (a power of two)."""
    start = keys * np.uint64(0x9E3779B97F4A7C15)
    start ^= start >> np.uint64(32)
    step = (start >> np.uint64(29)) | np.uint64(1)
    return np.stack([(start + np.uint64(i) * step) & np.uint64(size - 1) for i in range(MARKS)])


class SeenTwice:
    """Tells which hashes may have been added twice or more; never misses one that was."""

    def __init__(self, parts: np.ndarray):
        self.parts = parts  # PARTS rows of packed bits

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        part, at = (hashes >> np.uint64(58)).astype("i8"), marks(key(hashes), self.parts.shape[1] * 8)
        found = np.ones(len(hashes), bool)
        for bit in at:
            found &= (self.parts[part, (bit >> np.uint64(3)).astype("i8")] >> (bit & np.uint64(7)).astype("u1")) & 1 == 1
        return found


def seen_twice(packed: DataFrame, megabytes: int) -> SeenTwice:
    """Build both filters from rows of ``pack`` and return the second, ``megabytes`` (a power of two) in all.

    The size is fixed, so that every worker can hold it. If there are too many hashes for it, more
    are taken for repeated; what uses the filter must confirm them.
    """
    size = megabytes * (1 << 23) // PARTS

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if part not in once:
                    once[part], twice[part] = np.zeros(size, bool), np.zeros(size, bool)
                keys, times = np.unique(np.frombuffer(data, "u4"), return_counts=True)
                at = marks(keys, size)
                again = once[part][at].all(axis=0) | (times > 1)
                twice[part][at[:, again]] = True
                once[part][at] = True
        for part, bits in twice.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], ["part", "bits"])

    parts = np.zeros((PARTS, size // 8), "u1")
    for row in packed.repartition(PARTS, "part").mapInArrow(build, "part int, bits binary").toLocalIterator():
        parts[row["part"]] = np.frombuffer(row["bits"], "u1")
    return SeenTwice(parts)
