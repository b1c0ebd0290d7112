"""Remove passages that an earlier document already holds, whatever lies around them.

All strings of ``SPAN`` bytes, one from every position of every text, are put in order by a radix sort
that looks at no more than these bytes. Strings that end in the same bucket are equal. The sort goes
from the most significant digit down:

1. The first digit of a string is its anchor: of the ``GRAM``-byte pieces in it, the one with the least
   hash. Neighbouring strings mostly share an anchor, so they travel as one run of about 17, which needs
   little more room than a single one. Anchors seen only once are left out by a Bloom filter before
   anything is shuffled, and runs that an earlier text beside them holds whole are settled on the spot.
2. Within a bucket of anchors, the strings are sorted by their own bytes, eight at a time. Only strings that
   are still equal to another go on to the next digit, so what is left after the last one is repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.bloom import pack, seen_twice

SPAN, GRAM = 50, 16
#: Strings looked at together; longer texts are cut into pieces that overlap by SPAN - 1 bytes.
CHUNK = 1 << 20
#: Bits of a position among the bytes looked at together.
POSITION = 24
#: Buckets of anchors for each shuffle partition; a task sorts one at a time.
BUCKETS = 8
#: Bytes of a digit of the sort within a bucket.
DIGIT = 8
BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_strings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from every position on, put together from blocks of 1, 2, 4... bytes."""
    block, size, found, done = data.astype("u8") + np.uint64(1), 1, np.zeros(len(data) + 1, "u8"), 0
    while True:
        shift = np.uint64(pow(BASE, size, 1 << 64))
        if width & size:
            found = found[:len(data) - done - size + 1] * shift + block[done:]
            done += size
        if done == width:
            return mixed(found)
        block = block[:-size] * shift + block[size:]
        size *= 2


def pieces(ids: list, texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Group texts to about ``CHUNK`` bytes: the bytes, and each piece's end, document index and offset in it."""
    held, size = [], 0

    def joined():
        ends = np.cumsum([len(b) for _, _, b in held])
        return np.frombuffer(b"".join(b for _, _, b in held), "u1"), ends, np.array([i for i, _, _ in held]), np.array([o for _, o, _ in held])

    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - SPAN + 1), CHUNK):
            part = text[at:at + CHUNK + SPAN - 1]
            if len(part) < SPAN:
                continue
            if held and size + len(part) > 2 * CHUNK:
                yield joined()
                held, size = [], 0
            held.append((i, at, part))
            size += len(part)
    if held:
        yield joined()


def runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: the anchor's hash, the first string, their number."""
    grams = hash_strings(data, GRAM)
    place = np.uint64((1 << POSITION) - 1)
    least, width, within = (grams & ~place) | np.arange(len(grams), dtype="u8"), 1, SPAN - GRAM + 1
    while width * 2 <= within:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchor = (np.minimum(least[:len(least) - within + width], least[within - width:]) & place).astype("i8")
    inside = np.ones(len(anchor) + 2, bool)  # one more at either end
    inside[0] = inside[-1] = False
    for end in ends:
        inside[end - SPAN + 2:end + 1] = False
    new = np.ones(len(anchor) + 1, bool)
    new[1:-1] = anchor[1:] != anchor[:-1]
    first = np.flatnonzero(inside[1:-1] & (new[:-1] | ~inside[:-2]))
    last = np.flatnonzero(inside[1:-1] & (new[1:] | ~inside[2:]))
    return mixed(grams[anchor[first]]), first, last - first + 1  # least hashes are small, so they are spread anew


def texts_of(batch: pa.RecordBatch) -> list[bytes]:
    return [t.as_py() or b"" for t in batch.column("text").cast(pa.binary())]


def group_min(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, the least value among the rows with its key."""
    order = np.argsort(keys)
    new = np.r_[True, keys[order][1:] != keys[order][:-1]][:len(keys)]
    least = np.empty_like(values)
    if len(keys):
        least[order] = np.minimum.reduceat(values[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return least


def equal_strings(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For the string of ``SPAN`` bytes at each place ``at``, the number of one that is equal to it, the same for all equal ones."""
    equal, order, new = np.arange(len(at)), np.arange(len(at)), np.arange(len(at)) == 0
    digits = np.ndarray(max(0, len(data) - DIGIT + 1), "u8", np.ascontiguousarray(data), strides=(1,))
    for depth in [*range(0, SPAN - DIGIT, DIGIT), SPAN - DIGIT]:
        if not len(order):
            break
        digit, group = digits[at[order] + depth], np.cumsum(new) - 1
        differs = np.flatnonzero((digit[1:] != digit[:-1]) & ~new[1:]) + 1
        split = np.zeros(group[-1] + 1, bool)
        split[group[differs]] = True
        own = np.flatnonzero(split[group])  # groups with one digit are in order
        inner = own[np.lexsort((digit[own], group[own]))]
        order[own], digit[own] = order[inner], digit[inner]
        new[1:] |= digit[1:] != digit[:-1]
        tied = ~(new & np.r_[new[1:], True])
        order, new = order[tied], new[tied]
    equal[order] = order[new][np.cumsum(new) - 1]
    return equal


def spread(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers ``first, first + 1, ...``, ``n`` of them, for each pair."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def parcels(bucket: np.ndarray, settled: bool, doc_id: np.ndarray, at: np.ndarray, n: np.ndarray, data: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket with the runs that go there, and with their bytes unless they are settled."""
    press, rows = zstandard.ZstdCompressor(), []
    order = np.argsort(bucket, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
        strings = b"" if settled else data[spread(first[own], n[own] + SPAN - 1)].tobytes()
        rows.append((bucket[own[0]], len(own), press.compress(doc_id[own].tobytes() + at[own].tobytes() + n[own].astype("u1").tobytes() + strings)))
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([settled] * len(rows), pa.bool_()),
         pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.binary())], ["bucket", "settled", "runs", "body"])


def open_parcels(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, offset and length of all runs in the rows of ``parcels``, and their bytes one after another."""
    press, parts = zstandard.ZstdDecompressor(), [(b"", b"", b"", b"")]
    for runs, packed in zip(table.column("runs").to_pylist(), table.column("body").to_pylist()):
        body = press.decompress(packed)
        parts.append((body[:8 * runs], body[8 * runs:16 * runs], body[16 * runs:17 * runs], body[17 * runs:]))
    return tuple(np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*parts), ("i8", "i8", "u1", "u1")))


def settle(table: pa.Table) -> pa.Table:
    """Runs of strings in one bucket that start in an earlier document too: ``doc_id, at, n``."""
    ids, at, n, _ = open_parcels(table.filter(table.column("settled")))
    open_ids, open_at, size, data = open_parcels(table.filter(pc.invert(table.column("settled"))))
    size = size.astype("i8")
    if len(size):
        run = np.repeat(np.arange(len(size)), size)
        start = np.cumsum(size + SPAN - 1) - size - SPAN + 1
        late = np.flatnonzero(open_ids[run] > group_min(equal_strings(data, spread(start, size)), open_ids[run]))
        new = np.flatnonzero(np.r_[True, (np.diff(late) > 1) | (np.diff(run[late]) > 0)][:len(late)])
        head = late[new]
        ids = np.r_[ids, open_ids[run[head]]]
        at = np.r_[at, spread(open_at, size)[head]]
        n = np.r_[n, np.diff(np.r_[new, len(late)])]
    return pa.table({"doc_id": ids, "at": at, "n": n.astype("i2")})


def repeated_runs(docs: DataFrame, megabytes: int) -> DataFrame:
    """``doc_id, at, n``: runs of ``n`` strings from byte ``at`` on that start in an earlier document too."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    buckets = np.uint64(BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, ends, _, _ in pieces([], texts_of(batch)):
                yield pack(runs(data, ends)[0])

    twice = spark.sparkContext.broadcast(seen_twice(texts.mapInArrow(anchors, "part int, hashes binary"), megabytes))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for data, ends, index, offset in pieces(ids, texts_of(batch)):
                anchor, first, n = runs(data, ends)
                again = twice.value(anchor)
                anchor, first, n = anchor[again], first[again], n[again]
                piece = np.searchsorted(ends, first, "right")
                at, doc_id = first - np.r_[0, ends[:-1]][piece] + offset[piece], ids[index[piece]]
                # Runs are shorter than a string, so the first and the last string cover them.
                whole = (equal_strings(data, first) * len(first) + equal_strings(data, first + n - 1)) * SPAN + n
                late = doc_id > group_min(whole, doc_id)
                # Settled runs go anywhere, so that a passage of many documents does not crowd its bucket.
                for bucket, settled, own in (anchor % buckets, False, ~late), (mixed(doc_id.astype("u8")) % buckets, True, late):
                    yield parcels(bucket[own].astype("i4"), settled, doc_id[own], at[own], n[own], data, first[own])

    dealt = texts.mapInArrow(deal, "bucket int, settled boolean, runs int, body binary")
    return dealt.groupBy("bucket").applyInArrow(settle, "doc_id long, at long, n short")


def cut(text: bytes, at: list[int], n: list[int]) -> tuple[bytes, int, int]:
    """Remove all strings of ``SPAN`` bytes in runs of ``n`` from ``at`` on: the rest, bytes and spans removed."""
    change = np.zeros(len(text) + 1, "i8")
    np.add.at(change, at, 1)
    np.add.at(change, np.add(at, n) + SPAN - 1, -1)
    gone = np.cumsum(change)[:-1] > 0
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
    return np.frombuffer(text, "u1")[~gone].tobytes(), int(gone.sum()), spans


def drop_repeated_passages(docs: DataFrame, megabytes: int = 32) -> DataFrame:
    """Remove repeated passages: ``doc_id, kept, n_bytes, n_removed, n_spans``.

    ``docs`` needs ``doc_id, text``. Texts are bytes in UTF-8, and so is ``kept``, as a passage can begin within
    a character. A byte goes if a string of ``SPAN`` bytes over it also starts in a document with a smaller
    id; overlaps count, and strings are judged on the input. ``n_spans`` counts unbroken removed runs.
    A null text is empty. Texts shorter than ``SPAN`` and rows with a null ``doc_id`` stay as they are, and rows
    that share a ``doc_id`` count as one document. Other columns are ignored; an empty table gives an empty one.
    Strings are compared byte by byte; hashes only choose their bucket. A task sorts an eighth of a shuffle partition
    at a time, so ``spark.sql.shuffle.partitions`` bounds its memory.
    """
    found = repeated_runs(docs, megabytes).groupBy("doc_id").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n")).hint("shuffle_hash")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch)
            rest = [cut(t, at, n) if at else (t, 0, 0) for t, at, n in zip(texts, batch.column("at").to_pylist(), batch.column("n").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r[0] for r in rest], pa.binary()), *[pa.array(x, pa.int64()) for x in (
                    [len(t) for t in texts], [r[1] for r in rest], [r[2] for r in rest])]],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.select("doc_id", "text").join(found, "doc_id", "left").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
