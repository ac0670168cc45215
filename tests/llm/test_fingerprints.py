"""Fingerprint groups against a comparison of all pairs; all texts are made up."""

import re

import numpy as np
import pytest
import xxhash

from sharesync.llm import fingerprints
from sharesync.llm.graph import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values):
    root = {v: v for v in values}
    while True:
        new = {a: min(root[b] for b in values if (a ^ b).bit_count() <= 2) for a in values}
        if new == root:
            return root
        root = new


def test_fingerprints(monkeypatch):
    text = " ".join(f"Word{i * i % 17}" for i in range(300))
    for t in (None, "", " \n", "One", "one two", "one two three four", "Né é x y", text):
        assert fingerprints.fingerprint(t and t.encode()) == plain_fingerprint(t)
    monkeypatch.setattr(fingerprints, "COUNTED", 7)
    assert fingerprints.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("meeting", [4096, 3])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, meeting):
    monkeypatch.setattr(fingerprints, "MEETING", meeting)
    random = np.random.default_rng(3)
    values = set()
    for _ in range(12):
        centre = int(random.integers(0, 1 << 64, dtype=np.uint64))
        for _ in range(14):
            values.add(centre)
            for bit in random.integers(0, 64, random.integers(1, 4)):
                centre ^= 1 << int(bit)
    rows = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = fingerprints.near_fingerprints(spark.createDataFrame(rows, "fingerprint long"))
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() for r in links.collect())
    found = {r.node % 2**64: r.root % 2**64 for r in connected_components(links).collect()}
    expected = plain_components(values)
    same = lambda parts: sorted(sorted(v for v in values if parts.get(v, v) == r) for r in {parts.get(v, v) for v in values})
    assert same(found) == same(expected)


def test_components_of_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base), (9, base.upper()), (None, base), (4, base + " x"), (1, None), (2, ""), (7, "alone here"), (3, base)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, members string, component_id int")
    found = [(r.doc_id, r.component_id) for r in fingerprints.fingerprint_components(docs).collect()]
    near = (plain_fingerprint(base) ^ plain_fingerprint(base + " x")).bit_count() <= 2
    assert sorted(found, key=str) == sorted([(5, 3), (3, 3), (9, 3), (None, 3), (4, 3 if near else 4), (1, 1), (2, 1), (7, 7), (3, 3)], key=str)
    assert fingerprints.fingerprint_components(docs.limit(0)).collect() == []
