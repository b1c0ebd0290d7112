"""SentencePiece encoding with merge-dropout, and decoding.

Texts are cut where no piece of the vocabulary can reach across: before spaces and around characters
that stand alone. Within such a unit, neighbouring pieces are merged in order of their score, from an
agenda. Which merges are skipped is drawn anew for each unit of each text, by a hash of the seed, the
document, its copy and the unit's place. So a word is segmented in several ways across and within texts, and a
seed always gives the same ids, on any machine and after any failure.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain, count, islice, zip_longest
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.lookup import Lookup
from clickwise.llm.token_counts import tokenizer

SPACE = "▁"
#: Segmentations that a worker remembers.
REMEMBERED = 1 << 19
#: Units up to so many characters are segmented together, so many at a time.
SHORT, TOGETHER = 40, 1 << 11
#: Characters of texts encoded together.
PORTION = 1 << 20
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: A step that no unit gets to.
NEVER = 1 << 40


def mixed(keys: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit numbers."""
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


def passed(keys: np.ndarray, k: np.ndarray | int, dropout: float) -> np.ndarray:
    """Merges done between a unit's skipped ones ``k - 1`` and ``k``, if each is skipped with probability ``dropout``."""
    even = ((mixed(keys + np.asarray(k, "u8") * SPREAD) >> np.uint64(11)) + 0.5) / (1 << 53)
    with np.errstate(divide="ignore"):
        return np.minimum(np.log(even) / np.log1p(-float(dropout)), NEVER).astype("i8")


def skipped_steps(key: np.uint64, dropout: float) -> Iterator[int]:
    """The steps that one unit skips, in order and without end."""
    step = -1
    for k in count(0, 64):
        for gap in passed(key[None], np.arange(k, k + 64), dropout).tolist():
            step += gap + 1
            yield step


class Vocabulary:
    """Pieces of a byte-pair SentencePiece model that keeps texts as they are and falls back to bytes."""

    def __init__(self, model: bytes):
        known = tokenizer(model)
        self.bytes_of, self.byte_ids, self.ids = [], [0] * 256, {}
        for i in range(known.get_piece_size()):
            piece = known.id_to_piece(i)
            if known.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif known.is_control(i) or known.is_unknown(i) or known.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.ids[piece] = i
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        self.pieces = pa.array([*self.bytes_of, *(b[1:] for b in self.bytes_of)], pa.binary())
        self.costs = np.array([-known.get_score(i) for i in range(known.get_piece_size())])
        pairs = {self.ids[p[:k]] << 32 | self.ids[p[k:]]: i for p, i in self.ids.items() for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids}
        self.merges = Lookup.of(np.array(list(pairs)), np.array(list(pairs.values()), "f8"))
        joined = {c for p in self.ids if len(p) > 1 for c in p}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces of this model reach over spaces")
        alone = "".join(re.escape(c) for c in "\n\t\r" if c not in joined)
        self.units = re.compile(f"[{alone}]| *[^ {alone}]+| +" if alone else " *[^ ]+| +")

    def segment(self, unit: str, skipped: Iterable[int]) -> list[int]:
        """Ids of one unit's pieces, with a heap as agenda. ``skipped`` are the steps whose merge is left out, in order."""
        # A space bar character of the text itself is marked, so that it is written as bytes and not as a space.
        pieces: list[str | None] = [SPACE if c == " " else f"\0{c}" if c == SPACE else c for c in unit]
        after, before = list(range(1, len(pieces) + 1)), list(range(-1, len(pieces) - 1))
        skipped, step = iter(skipped), -1
        skip = next(skipped, NEVER)

        def candidate(i: int) -> tuple[float, int, str] | None:
            joined = pieces[i] + pieces[after[i]] if after[i] < len(pieces) else None
            return (self.costs[self.ids[joined]], i, joined) if joined in self.ids else None

        agenda = [c for i in range(len(pieces) - 1) if (c := candidate(i))]
        heapify(agenda)
        while agenda:
            _, i, joined = heappop(agenda)
            if pieces[i] is None or (j := after[i]) == len(pieces) or pieces[i] + pieces[j] != joined:
                continue  # one of the two has been merged meanwhile
            step += 1
            if step == skip:
                skip = next(skipped, NEVER)
                continue
            pieces[i], pieces[j], after[i] = joined, None, after[j]
            if after[j] < len(pieces):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and (c := candidate(k)):
                    heappush(agenda, c)
        known = [p for p in pieces if p is not None]
        return [i for p in known for i in ([self.ids[p]] if p in self.ids else self.spelled(p[-1]))]

    def spelled(self, character: str) -> list[int]:
        return [self.byte_ids[b] for b in character.encode()]

    def segment_many(self, units: list[str], skipped: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for many short units at once, one step of each at a time: all ids, how many each unit has, and its steps."""
        width, lengths = max(map(len, units)), np.array([len(u) for u in units])
        chars = np.frombuffer("".join([u.ljust(width, "\0") for u in units]).encode("utf-32-le"), "<u4").reshape(len(units), width)
        distinct, which = np.unique(chars, return_inverse=True)
        # Characters without a piece are numbers below -1, which no merge has.
        first = [self.ids.get(SPACE if c == 32 else chr(c), -2 - c) if c != ord(SPACE) else -2 - c for c in distinct.tolist()]
        pieces = np.array(first)[which].reshape(chars.shape)
        after, before = np.tile(np.arange(1, width + 1), (len(units), 1)), np.tile(np.arange(-1, width - 1), (len(units), 1))
        merged, cost = np.zeros(chars.shape, "i8"), np.full(chars.shape, np.inf)
        left_out = np.array([*zip_longest(*skipped, fillvalue=-1)], "i8").reshape(-1, len(units))
        steps = np.zeros(len(units), "i8")

        def consider(rows: np.ndarray, at: np.ndarray) -> None:
            """Put the pair that starts at a place on the agenda, if it makes a piece."""
            follows = after[rows, at]
            pair = follows < lengths[rows]
            cost[rows[~pair], at[~pair]] = np.inf
            rows, at, follows = rows[pair], at[pair], follows[pair]
            found = self.merges(pieces[rows, at] << 32 | pieces[rows, follows])
            none = np.isnan(found)
            merged[rows, at] = joined = np.where(none, 0, found).astype("i8")
            cost[rows, at] = np.where(none, np.inf, self.costs[joined])

        consider(*np.nonzero(np.arange(1, width + 1) < lengths[:, None]))
        rows = np.arange(len(units))
        for step in count():
            at = cost[rows].argmin(axis=1)
            going = cost[rows, at] < np.inf
            rows, at = rows[going], at[going]
            if not len(rows):
                break
            steps[rows] += 1
            taken = rows
            if len(left_out):
                skip = (left_out[:, rows] == step).any(axis=0)
                cost[rows[skip], at[skip]] = np.inf
                taken, at = rows[~skip], at[~skip]
            gone = after[taken, at]
            end = after[taken, gone]
            pieces[taken, at], pieces[taken, gone], cost[taken, gone] = merged[taken, at], -1, np.inf
            after[taken, at] = end
            inner = end < width
            before[taken[inner], end[inner]] = at[inner]
            consider(taken, at)
            previous = before[taken, at]
            consider(taken[previous >= 0], previous[previous >= 0])
        left = (pieces != -1) & (np.arange(width) < lengths[:, None])
        ids, sizes = pieces[left], left.sum(axis=1)
        if (ids < 0).any():
            spelled = {p: self.spelled(chr(-2 - p)) for p in np.unique(ids[ids < 0]).tolist()}
            parts = [spelled.get(p) or [p] for p in ids.tolist()]
            sizes = np.add.reduceat([len(p) for p in parts], np.cumsum(sizes) - sizes)
            ids = np.array([*chain.from_iterable(parts)])
        return ids.astype("i4"), sizes, steps

    def encoder(self, dropout: float) -> Callable[[list[str], np.ndarray], pa.Array]:
        """A function from texts and a key for each text's draws to lists of ids."""
        known = Segmentations(self)

        def encode(texts: list[str], keys: np.ndarray) -> pa.Array:
            split = [self.units.findall(f" {t}") if t else [] for t in texts]
            units, counts = [*chain.from_iterable(split)], np.array([len(u) for u in split], "i8")
            place = np.arange(len(units)) - np.repeat(np.cumsum(counts) - counts, counts)
            keys = mixed(np.repeat(keys.astype("u8"), counts) + (place + 1).astype("u8") * SPREAD)
            which = known.find(units, keys, dropout)
            long = np.flatnonzero(which < 0)
            apart = [self.segment(units[k], skipped_steps(keys[k], dropout)) for k in long.tolist()]
            which[long] = len(known.sizes) + np.arange(len(long))
            sizes = np.concatenate([known.sizes, np.array([len(a) for a in apart], "i8")])
            ids = np.concatenate([known.ids, np.array([*chain.from_iterable(apart)], "i4")])
            start, size = (np.cumsum(sizes) - sizes)[which], sizes[which]
            ends = np.cumsum(size)
            values = ids[np.arange(size.sum()) + np.repeat(start - ends + size, size)]
            offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
            if max(len(known.sizes), len(known.numbers)) > REMEMBERED:
                known.clear()
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

        return encode

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids, without the space that encoding puts in front."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode(errors="replace")

    def decode_many(self, ids: pa.ListArray) -> pa.Array:
        """The same for many sequences at once; a null one is an empty text."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(sizes)
        flat = ids.flatten().to_numpy().astype("i8")
        flat[(ends - sizes)[sizes > 0]] += len(self.bytes_of)  # first pieces lose the space in front
        joined = self.pieces.take(pa.array(flat))
        _, offsets, data = joined.buffers()
        bounds = np.frombuffer(offsets, "i4")[:len(joined) + 1][np.r_[0, ends]] if len(joined) else np.zeros(len(ids) + 1, "i4")
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds.tobytes()), data])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that no text gives
            return pa.array([self.decode(i or []) for i in ids.to_pylist()], pa.string())


class Segmentations:
    """Segmentations of short units, each found once for the steps that it skips."""

    def __init__(self, known: Vocabulary):
        self.vocabulary = known
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.whole = np.zeros(0, "i8")
        self.further: dict[int, int] = {}
        self.units: list[str] = []
        self.skipped: list[tuple[int, ...]] = []
        self.ids, self.sizes, self.steps = np.zeros(0, "i4"), np.zeros(0, "i8"), np.zeros(0, "i8")

    def add(self, units: list[str], skipped: list[tuple[int, ...]]) -> None:
        """Segment units, best ordered by length, and number the results in turn."""
        found = [self.vocabulary.segment_many(units[i:i + TOGETHER], skipped[i:i + TOGETHER]) for i in range(0, len(units), TOGETHER)]
        self.units += units
        self.skipped += skipped
        self.ids, self.sizes, self.steps = map(np.concatenate, zip((self.ids, self.sizes, self.steps), *found))

    def find(self, units: list[str], keys: np.ndarray, dropout: float) -> np.ndarray:
        """The number of each unit's segmentation with the steps that its key skips; -1 for long units."""
        number = np.fromiter(map(self.numbers.__getitem__, units), "i8", len(units))
        if len(self.numbers) > (met := len(self.whole)):
            fresh = [*islice(self.numbers, met, None)]
            sizes = np.fromiter(map(len, fresh), "i8", len(fresh))
            short = np.argsort(sizes, kind="stable")[:np.count_nonzero(sizes <= SHORT)]
            self.whole = np.concatenate([self.whole, np.full(len(fresh), -1)])
            self.whole[met + short] = len(self.units) + np.arange(len(short))
            if len(short):
                self.add([fresh[k] for k in short.tolist()], [()] * len(short))
        which = self.whole[number]
        going, step = np.flatnonzero(which >= 0), passed(keys, 0, dropout)
        for k in count(1):
            going = going[step[going] < self.steps[which[going]]]
            if not len(going):
                return which
            # A unit has fewer than 4 * SHORT steps: each merge brings at most two new pairs.
            paths, of = np.unique(which[going] << 8 | step[going], return_inverse=True)
            new = sorted((p for p in paths.tolist() if p not in self.further), key=lambda p: len(self.units[p >> 8]))
            if new:
                self.further.update(zip(new, range(len(self.units), len(self.units) + len(new))))
                self.add([self.units[p >> 8] for p in new], [(*self.skipped[p >> 8], p & 255) for p in new])
            which[going] = np.array([self.further[p] for p in paths.tolist()])[of]
            step[going] += 1 + passed(keys[going], k, dropout)


@cache
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in turn, as many at a time as hold about ``PORTION`` characters; at least one, empty list."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= PORTION:
            yield held
            held, size = [], 0
    yield held


def encode_texts(docs: DataFrame, model_path: str, seed: int = 1, dropout: float = 0.1, copy: str | None = None) -> DataFrame:
    """``row, ids``: the input row and the piece ids of its ``text``.

    ``docs`` needs ``doc_id, text``. ``model_path`` is a byte-pair SentencePiece model that the driver can read. Each
    merge is skipped with probability ``dropout``, drawn for every occurrence of a word; with 0 the ids are those of the
    SentencePiece library, but for a "▁" in the text, which the library can't tell from a space. Where documents are
    repeated, ``copy`` names the column that numbers the copies, and each is segmented in its own way; rows that are equal
    in ``doc_id``, ``text`` and copy get equal ids. Null and empty texts have no ids. Further columns of any name pass
    through in ``row``; an empty table gives an empty one.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoded = vocabulary(model).encoder(dropout)
        for texts, keys in columns:
            keys, done, parts = keys.to_numpy(zero_copy_only=False), 0, []
            for part in portions(texts):
                parts.append(encoded(part, keys[done:done + len(part)]))
                done += len(part)
            yield pa.concat_arrays(parts)

    text = F.col("row.text")
    key = F.xxhash64(F.lit(seed), "row.doc_id", text, *([F.col("row").getField(copy)] if copy else []))
    return docs.select(F.struct("*").alias("row")).select("row", encode(text, key).alias("ids"))


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``. It equals the encoded text whatever the dropout was."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary(model).decode_many(ids)

    return encoded.withColumn("decoded", decode("ids"))
