import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sharesync.operators import graph
from sharesync.operators.graph import walk
from sharesync.operators.persons import mirror_chain_depths, resolve_canonical_persons, sync_person_field, person_value_convergence
from sharesync.contract import SCHEMAS
from sharesync.session import cut_lineage


def _catalog(spark, persons, links):
    fp = spark.createDataFrame(
        [(p, f"owner-{p}", name, "", None, None, None, False, False) for p, name in persons], SCHEMAS["face_person"])
    pl = spark.createDataFrame(
        [(f"l{i}", s, t, f"owner-{s}", f"owner-{t}") for i, (s, t) in enumerate(links)], SCHEMAS["person_link"])
    return {"face_person": fp, "person_link": pl}


def test_cycle_stops_at_first_repeat(spark):
    cat = _catalog(spark, [("1", "a"), ("2", "b"), ("3", "c")], [("2", "1"), ("3", "2"), ("2", "3")])
    got = {r["person_id"]: r["canonical_id"] for r in resolve_canonical_persons(cat).collect()}
    assert got == {"1": "2", "2": "2", "3": "3"}
    depths = {r["person_id"]: (r["depth"], r["cyclic"], r["last_id"]) for r in mirror_chain_depths(cat).collect()}
    assert depths["1"] == (2, True, "3")


def test_missing_final_person_is_null(spark):
    cat = _catalog(spark, [("1", "a")], [("9", "1")])
    got = {r["person_id"]: (r["canonical_id"], r["canonical_owner"]) for r in resolve_canonical_persons(cat).collect()}
    assert got["1"] == (None, None)


def _walk(origin, start):
    seen = [start]
    cur = start
    while cur in origin:
        nxt = origin[cur]
        if nxt in seen:
            return nxt
        seen.append(nxt)
        cur = nxt
    return cur


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_resolution_matches_simple_walk(spark, seed):
    rnd = random.Random(seed)
    nodes = [str(i) for i in range(8)]
    links = {(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(10)}
    links = {(s, t) for s, t in links if s != t}
    cat = _catalog(spark, [(n, n) for n in nodes], sorted(links))
    origin = {}
    for s, t in links:
        origin[t] = min(origin.get(t, s), s)
    got = {r["person_id"]: r["canonical_id"] for r in resolve_canonical_persons(cat).collect()}
    for n in nodes:
        assert got[n] == _walk(origin, n)


def test_mutual_mirrors_converge_to_lowest(spark):
    cat = _catalog(spark, [("1", "low"), ("2", "high")], [("1", "2"), ("2", "1")])
    changes = {r["person_id"]: r["new"] for r in sync_person_field(cat, "name").collect()}
    assert changes == {"2": "low"}
    settled = {r["person_id"]: r["name"] for r in person_value_convergence(cat).collect()}
    assert settled == {"1": "low", "2": "low"}


def _plain_walk(nxt, start):
    seen = [start]
    while seen[-1] in nxt and nxt[seen[-1]] not in seen:
        seen.append(nxt[seen[-1]])
    repeat = nxt.get(seen[-1])
    return (start, seen[-1], len(seen) - 1, repeat, min(seen[seen.index(repeat):]) if repeat else None)


def test_walks_equal_link_by_link_ones(spark):
    rnd = random.Random(4)
    nxt = {f"r{i}": f"r{rnd.randrange(60)}" for i in range(50)}  # tails, cycles, loops and ends
    nxt |= {f"c{i}": f"c{(i + 1) % 7}" for i in range(7)}
    nxt |= {f"t{i}": f"t{i + 1}" for i in range(9)} | {"t9": "c3"}
    starts = sorted({*nxt, *nxt.values(), "alone"})
    got = walk(spark.createDataFrame([(s,) for s in starts], "start string"), spark.createDataFrame(list(nxt.items()), "node string, next string"))
    assert sorted(tuple(r) for r in got.collect()) == [_plain_walk(nxt, s) for s in starts]


def test_long_chains_take_few_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df: stored.append(1) or cut_lineage(df))
    chain = spark.range(5000).select(F.format_string("n%05d", "id").alias("node"), F.format_string("n%05d", F.col("id") + 1).alias("next"))
    got = {r.start: (r.last, r.depth) for r in walk(chain.select(F.col("node").alias("start")), chain).collect()}
    assert got["n00000"] == ("n05000", 5000) and got["n04999"] == ("n05000", 1)
    assert len(stored) <= 16


def _reached(links, start):
    found, rest = set(), [start]
    while rest:
        new = {t for s, t in links if s == rest[-1]} - found
        rest = [*rest[:-1], *new]
        found |= new
    return found


def _settled(people, links):
    """The person whose values each linked person ends up with, found by following links one by one."""
    known = {(s, t) for s, t in links if s in people and t in people}
    follows = {}
    for person in {t for _, t in known}:
        ring = {p for p in _reached(known, person) if person in _reached(known, p)}
        if not ring or person != min(ring):
            follows[person] = min(s for s, t in known if t == person)
    result = {}
    for person in people & {t for _, t in links}:
        seen = [person]
        while seen[-1] in follows and follows[seen[-1]] not in seen:
            seen.append(follows[seen[-1]])
        back = follows.get(seen[-1])
        result[person] = min(seen[seen.index(back):]) if back else seen[-1]
    return result


def test_settled_values_equal_plain_following(spark):
    rnd, people, links = random.Random(7), set(), set()
    for group in range(25):  # small graphs side by side, with cycles, crossing cycles, loops and people without a row
        nodes = [f"{group:02}{i}" for i in range(7)]
        people |= set(nodes[:6])
        links |= {(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(rnd.randrange(3, 11))}
    cat = _catalog(spark, [(p, f"name {p}") for p in sorted(people)], sorted(links))
    want = {p: f"name {end}" for p, end in _settled(people, links).items()}
    settled = {r.person_id: r.name for r in person_value_convergence(cat).collect()}
    assert settled == want
    after = _catalog(spark, [(p, settled.get(p, f"name {p}")) for p in sorted(people)], sorted(links))
    assert sync_person_field(after, "name").isEmpty()


def test_values_pass_down_long_chains_in_few_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df: stored.append(1) or cut_lineage(df))
    name = lambda k: F.format_string("p%05d", k)
    people = spark.range(3001).select(name("id").alias("id"), F.concat(F.lit("name "), F.col("id")).alias("name"), F.lit(False).alias("isHidden"))
    links = spark.range(3000).select(name("id").alias("source_person_id"), name(F.col("id") + 1).alias("target_person_id"))
    back = spark.createDataFrame([("q2", "q1"), ("q1", "q2"), ("p03000", "q2")], links.schema)  # a cycle that the chain leads to
    pair = spark.createDataFrame([("q1", "one", True), ("q2", "two", False)], people.schema)
    found = person_value_convergence({"face_person": people.union(pair), "person_link": links.union(back)})
    assert {(r.name, r["count"]) for r in found.groupBy("name").count().collect()} == {("name 0", 3001), ("one", 1)}
    assert len(stored) <= 50
