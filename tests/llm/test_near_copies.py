"""Groups of near copies against a comparison of all pairs; the texts are made up for the test."""

from itertools import combinations

import numpy as np
import pytest

from sharesync.llm import near_duplicates

SCHEMA = "doc_id long, text string"


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def components(rows, width, percent):
    """The smallest id that links between any two texts reach."""
    root = {i: i for i, _ in rows}
    sets = {i: shingles(t, width) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("percent", [80, 50])
def test_groups_equal_those_of_all_pairs(spark, percent):
    draw = np.random.default_rng(percent)
    vocabulary = [f"w{k}" for k in range(40)]
    rows = []
    for size in (4, 5, 6, 7, 9, 12, 20, 50, 90, 300) * 3:
        base = list(draw.choice(vocabulary, size))
        for _ in range(12):
            text = list(base)
            for at in draw.integers(0, size, draw.integers(0, 2 + size // 12)):
                text[at] = draw.choice(vocabulary)
            rows.append((len(rows), " ".join(text[draw.integers(0, 2) :])))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), width=2, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in got} == components(rows, 2, percent)


def test_union_sketch_counts_the_lowest_values_only():
    draw, k = np.random.default_rng(3), 8
    sets = [(np.unique(draw.integers(0, 60, 30)), np.unique(draw.integers(0, 60, 30))) for _ in range(50)]
    got = near_duplicates.shared_in_union(np.array([a[:k] for a, _ in sets]), np.array([b[:k] for _, b in sets]))
    assert got.tolist() == [len(set(np.union1d(a, b)[:k]) & set(a) & set(b)) for a, b in sets]


def test_a_large_group_gets_one_link_for_each_class():
    left, right = np.arange(0, 40, 4), np.arange(100)
    hit = np.ones((10, 100), bool) & (left[:, None] != right)
    a, b = near_duplicates._spanning(hit, left, right, right)
    assert set(a.tolist()) == {0} and set(b.tolist()) == set(range(1, 100)) and len(set(zip(a.tolist(), b.tolist(), strict=True))) == 99
    chain = np.array([[1, 0, 0], [1, 1, 0], [0, 1, 1]], bool)  # connects all six over several steps
    a, b = near_duplicates._spanning(chain, np.array([7, 5, 3]), np.array([8, 6, 4]), np.array([8, 6, 4]))
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == [(3, k) for k in range(4, 9)]


def test_a_near_copy_without_id_goes(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(7, text), (None, text + " more"), (None, "something else that stands alone here"), (None, None)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.component_id or 0, r.kept) for r in got) == [(0, True), (0, True), (7, False), (7, True)]


def test_no_documents(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
