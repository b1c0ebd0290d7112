"""Line, passage and near-duplicate removal against plain versions that compare everything."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash

from clickwise.llm import bloom, near_dedup
from clickwise.llm import repeated_passages as rp
from clickwise.llm.line_dedup import drop_repeated_lines
from clickwise.llm.near_dedup import components, drop_near_duplicates, fingerprint, links, near_duplicates
from clickwise.llm.repeated_passages import SPAN, drop_repeated_passages, equal_strings


def lower(s):
    return re.sub("[A-Z]", lambda m: m[0].lower(), s)


def test_repeated_lines_stay_in_the_first_document_only(docs, rows):
    key = lambda line: lower(line.strip(" \t\n\r\x0b\x0c"))
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or i == min(holders[key(x)])]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = {r["row"]["doc_id"]: (r["kept_text"], r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(docs, megabytes=1).collect()}
    assert got == want
    assert any(n for _, _, n in want.values())


def test_repeated_passages_go_byte_by_byte(docs, rows):
    first = {}
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    for i, t in sorted(texts.items()):
        for p in range(len(t) - SPAN + 1):
            first.setdefault(t[p:p + SPAN], i)
    want = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for p in range(len(t) - SPAN + 1):
            if first[t[p:p + SPAN]] < i:
                gone[p:p + SPAN] = b"\1" * SPAN
        want[i] = (bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))))
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in drop_repeated_passages(docs, megabytes=1).collect()}
    assert got == want


def test_equal_strings_are_found_by_their_bytes():
    draw = np.random.default_rng(4)
    data = np.frombuffer(b"".join(draw.choice([b"ab" * 20, b"a" * 30, b"abc", b"b" * 9], 400)), "u1")
    at = draw.permutation(len(data) - SPAN + 1)
    strings = [data[p:p + SPAN].tobytes() for p in at]
    equal = equal_strings(data, at)
    assert [strings[e] for e in equal] == strings
    assert len(set(equal)) == len(set(strings)) < len(strings)
    assert len(equal_strings(data[:3], at[:0])) == 0


def test_strings_that_share_a_bucket_are_told_apart():
    texts = [hashlib.shake_128(bytes([i // 2])).hexdigest(60).encode() + bytes([65 + i]) * 60 for i in range(12)]
    (data, ends, index, offset), = rp.pieces([], texts)
    _, first, n = rp.runs(data, ends)
    doc_id = np.searchsorted(ends, first, "right")
    start = np.r_[0, ends][doc_id]
    one = rp.parcels(np.zeros(len(first), "i4"), False, doc_id, first - start, n, data, first)
    found = rp.settle(pa.Table.from_batches([one])).to_pylist()
    assert {(r["doc_id"], r["at"] + i) for r in found for i in range(r["n"])} == {(i, p) for i in range(1, 12, 2) for p in range(120 - SPAN + 1)}


def test_texts_longer_than_a_chunk_lose_their_repeats(spark, monkeypatch):
    passage = hashlib.shake_128(b"p").hexdigest(400)
    long = " ".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(20_000))
    at = rp.CHUNK - 300  # across the first cut
    docs = spark.createDataFrame([(1, passage), (2, long[:at] + passage + long[at:])], "doc_id long, text string")
    got = {r["doc_id"]: r for r in drop_repeated_passages(docs, megabytes=1).collect()}
    assert (got[2]["n_removed"], got[2]["n_spans"], bytes(got[2]["kept"]).decode()) == (800, 1, long)
    assert got[1]["n_removed"] == 0


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def closest(prints):
    """Smallest id reachable over links of two bits or fewer, comparing all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = {i: slow_fingerprint(t) for i, t, *_ in rows}
    root = closest(prints)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


def test_rows_without_an_id_stay_and_repeated_ids_stay_once(spark):
    rows = [(None, "one clean text of its own"), (None, "another that nobody else has"), (4, "a row that is there twice"), (4, "a row that is there twice"), (5, "the last of these few rows")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(set(rows), key=str)


def test_crowded_fingerprints_are_linked_by_single_bits(spark, monkeypatch):
    draw = np.random.default_rng(1)
    base = int(draw.integers(1 << 63))
    prints = {i: base ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 6), replace=False)) for i in range(250)}
    prints = {i: p for p, i in {p: i for i, p in prints.items()}.items()}
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    nodes = spark.createDataFrame(signed, "node long, bits long")
    for full in (64, 4):
        monkeypatch.setattr(near_dedup, "FULL", full)
        found = {r["node"]: r["root"] for r in components(links(nodes)).collect()}
        assert {i: found.get(i, i) for i in prints} == closest(prints)


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).selectExpr("(id * 7) % 301 AS a", "((id + 1) * 7) % 301 AS b")
    assert {r["root"] for r in components(edges).collect()} == {0}


def test_fingerprint_counts_whole_long_texts():
    text = " ".join(str(i % 701) for i in range(70_000))
    assert fingerprint(text.encode()) == slow_fingerprint(text)


def test_filter_finds_every_hash_added_twice(spark):
    hashes = np.random.default_rng(2).integers(0, 1 << 63, 60_000, dtype="u8") * np.uint64(2)
    twice = hashes[:2000]
    batches = [bloom.pack(h) for h in (hashes, twice)]
    packed = spark.createDataFrame([tuple(r.values()) for b in batches for r in b.to_pylist()], "part int, hashes binary")
    seen = bloom.seen_twice(packed, 1)
    assert seen(twice).all()
    assert seen(hashes[2000:]).mean() < 0.01


def test_empty_tables(no_docs):
    assert drop_repeated_lines(no_docs, 1).count() == 0
    assert drop_repeated_passages(no_docs, 1).count() == 0
    assert near_duplicates(no_docs).count() == 0
