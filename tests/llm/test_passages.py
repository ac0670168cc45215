"""Benchmark passages in documents, compared with a plain search of every window."""

import random
import re

import pytest

from sharesync.llm.contamination import contamination

ITEMS = "item_id string, text string"


def words(text):
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def plain_hits(text, items, size):
    have, hit, found = words(text), set(), set()
    for item, passage in items:
        want = words(passage)
        for k in range(max(1, len(want) - size + 1)) if want else ():
            window = want[k:k + size]
            for at in range(len(have) - len(window) + 1):
                if have[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
    return len(have), len(hit), len(found)


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_passages_equal_a_plain_search(spark, broadcast_rows):
    rnd = random.Random(3)
    text = lambda n: " ".join(rnd.choice("the a of Mill river Éa éa corn 7".split()) for _ in range(n))
    items = [("a", text(9)), ("b", text(5)), ("c", "river"), ("d", None), ("e", "..."), ("f", "the the the the"), ("g", "absent words only here")]
    rows = [(i, text(rnd.randrange(60))) for i in range(30)] + [(90, None), (91, ""), (92, "the " * 400), (93, f"x, {items[0][1]}! y"), (93, "other"), (None, items[1][1])]
    rows += [rows[5], rows[-1]]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, at int, passage string")
    got = contamination(docs, spark.createDataFrame(items, ITEMS), 4, broadcast_rows).collect()
    assert sorted(((r.doc_id or -1), r.n_words, r.n_hit, r.n_items) for r in got) == sorted((i or -1, *plain_hits(t, items, 4)) for i, t in rows)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("a", "a b")], ITEMS)
    assert contamination(docs.limit(0), items).collect() == []
    assert [r.contaminated for r in contamination(docs, items.limit(0)).collect()] == [False]
