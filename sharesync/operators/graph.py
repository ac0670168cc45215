"""Iterative walks over link graphs (person mirror chains, asset share chains).

Each node has at most one "next" node (its origin).  All walks run at once by
pointer doubling: every round joins the jumps found so far with themselves, so a
chain of thousands of links takes about a dozen rounds.  Each round is stored in
the shared checkpoint folder, so the plan stays short and a lost executor only
costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .util import union_all


def first_next(edges: DataFrame, node: str, nxt: str, order: str) -> DataFrame:
    """(node, next): per node, the ``nxt`` of the edge with the lowest ``order``."""
    return edges.groupBy(F.col(node).alias("node")).agg(
        F.min(F.struct(F.col(order).alias("o"), F.col(nxt).alias("n"))).alias("__m")
    ).select("node", F.col("__m.n").alias("next"))


def _jumps(nxt: DataFrame) -> DataFrame:
    """(node, to, steps, done) for every node of ``nxt`` (node, to): where its chain ends, and how many links away.

    Each round joins the jumps with themselves, which doubles their length, so the
    number of rounds grows with the logarithm of the longest chain. Nodes whose
    chain runs into a cycle are never done; rounds stop when none ends any more.
    """
    ends = nxt.select("to").distinct().join(nxt.select(F.col("node").alias("to")), "to", "left_anti").withColumn("done", F.lit(True))
    jumps = nxt.join(ends, "to", "left").select("node", "to", F.lit(1).cast("long").alias("steps"), F.coalesce("done", F.lit(False)).alias("done"))
    jumps, before = cut_lineage(jumps), None
    while True:
        left = jumps.filter("not done").count()
        if left in (0, before):
            return jumps
        jumps, before = cut_lineage(jumps.filter("done").unionByName(_joined(jumps.filter("not done"), jumps))), left


def _joined(first: DataFrame, then: DataFrame) -> DataFrame:
    """Jumps of ``first``, each followed by the one of ``then`` from where it lands."""
    then = then.select(F.col("node").alias("to"), F.col("to").alias("further"), F.col("steps").alias("more"), "done")
    return first.drop("done").join(then, "to").select("node", F.col("further").alias("to"), (F.col("steps") + F.col("more")).alias("steps"), "done")


def _cycles(nxt: DataFrame, jumps: DataFrame) -> DataFrame:
    """(node, last, depth, repeat, lowest) for the nodes of ``jumps``, whose chains all run into cycles."""
    # Where all nodes land shrinks with longer jumps until only the nodes on cycles are left.
    landed = jumps.select("to").distinct().count()
    while True:
        jumps = cut_lineage(_joined(jumps, jumps))
        now = jumps.select("to").distinct().count()
        if now == landed:
            break
        landed = now
    ring = cut_lineage(nxt.join(jumps.select(F.col("to").alias("node")).distinct(), "node", "left_semi"))
    # The lowest node that a jump passes names its cycle once jumps go all the way round.
    lows, changed = cut_lineage(ring.select("node", "to", F.col("node").alias("low"))), 1
    while changed:
        then = lows.select(F.col("node").alias("to"), F.col("to").alias("further"), F.col("low").alias("other"))
        lows = cut_lineage(lows.join(then, "to").select(
            "node", F.col("further").alias("to"), F.least("low", "other").alias("low"), (F.col("other") < F.col("low")).alias("lower")))
        changed = lows.filter("lower").count()
        lows = lows.drop("lower")
    sizes = lows.groupBy("low").agg(F.count("*").alias("size"))
    entries = lows.join(sizes, "low").select(F.col("node").alias("repeat"), "size", "low").join(
        ring.select(F.col("node").alias("last"), F.col("to").alias("repeat")), "repeat")
    tails = nxt.join(jumps.select("node"), "node", "left_semi").join(ring.select("node"), "node", "left_anti")
    arrivals = _jumps(cut_lineage(tails)).select("node", F.col("to").alias("repeat"), "steps").unionByName(
        ring.select("node", F.col("node").alias("repeat"), F.lit(0).cast("long").alias("steps")))
    return arrivals.join(entries, "repeat").select("node", "last", (F.col("steps") + F.col("size") - 1).alias("depth"), "repeat", F.col("low").alias("lowest"))


def walk(starts: DataFrame, next_table: DataFrame) -> DataFrame:
    """Walk from every start along ``next`` until a node has no next or a node repeats.

    ``starts``: one column ``start``.  ``next_table``: (node, next), one row per node.
    Returns (start, last, depth, repeat, lowest): ``last`` is the last distinct node
    reached, ``depth`` the number of links followed to it, ``repeat`` the node
    the walk would visit a second time, and ``lowest`` the lowest node on that loop
    (both NULL when the walk ended at a node with no next).
    """
    nxt = cut_lineage(next_table.filter("node is not null and next is not null").select("node", F.col("next").alias("to")))
    jumps = _jumps(nxt)
    found = jumps.filter("done").select("node", F.col("to").alias("last"), F.col("steps").alias("depth"),
                                          F.lit(None).cast("string").alias("repeat"), F.lit(None).cast("string").alias("lowest"))
    endless = jumps.filter("not done")
    if not endless.isEmpty():
        found = found.unionByName(_cycles(nxt, endless))
    return starts.join(found.withColumnRenamed("node", "start"), "start", "left").select(
        "start", F.coalesce("last", "start").alias("last"), F.coalesce("depth", F.lit(0)).cast("int").alias("depth"), "repeat", "lowest")


def _without_trees(edges: DataFrame) -> DataFrame:
    """``edges`` (src, dst, distinct) without nodes that hang, link by link from a single source each, on a node without a source.

    None of them is on a cycle. They are found by one walk, so trees of any depth take few rounds.
    """
    single = cut_lineage(edges.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("n"), F.min("src").alias("next")).filter("n = 1").drop("n"))
    roots = edges.select(F.col("src").alias("last")).distinct().join(edges.select(F.col("dst").alias("last")), "last", "left_anti")
    hanging = walk(single.select(F.col("node").alias("start")), single).filter("repeat is null").join(roots, "last", "left_semi")
    gone = cut_lineage(hanging.select("start").union(roots))
    return cut_lineage(edges.join(gone.withColumnRenamed("start", "src"), "src", "left_anti").join(
        gone.withColumnRenamed("start", "dst"), "dst", "left_anti").select("src", "dst"))


def scc_min(edges: DataFrame) -> DataFrame:
    """For every node on a directed cycle: (node, scc_min), the lowest id of its strongly connected component.

    ``edges``: (src, dst).  Nodes on no cycle are trimmed first (whole trees at once,
    then repeatedly nodes without an incoming or outgoing edge); the rest is split by
    forward-backward colouring: propagate the minimum id forward to a fixpoint,
    then each colour's root collects, backwards within its colour, the nodes of
    its component.  Found components are removed and the process repeats.
    """
    e = _without_trees(cut_lineage(edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()))
    self_loops = edges.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("node")).distinct()
    # Trim nodes that cannot be on a cycle.
    while True:
        ins = e.select(F.col("dst").alias("n")).distinct()
        outs = e.select(F.col("src").alias("n")).distinct()
        both = ins.join(outs, "n")
        kept = cut_lineage(
            e.join(both.withColumnRenamed("n", "src"), "src", "left_semi")
            .join(both.withColumnRenamed("n", "dst"), "dst", "left_semi")
            .select("src", "dst")
        )
        if kept.count() == e.count():
            e = kept
            break
        e = kept
    found = []
    while not e.isEmpty():
        nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
        color = cut_lineage(nodes.withColumn("c", F.col("node")))
        while True:
            prop = e.join(color.select(F.col("node").alias("src"), F.col("c").alias("sc")), "src").groupBy(
                F.col("dst").alias("node")).agg(F.min("sc").alias("pc"))
            new = color.join(prop, "node", "left").select("node", F.least("c", F.coalesce("pc", "c")).alias("c"))
            new = cut_lineage(new)
            changed = new.join(color.withColumnRenamed("c", "old"), "node").filter(F.col("c") != F.col("old")).count()
            color = new
            if changed == 0:
                break
        mark = cut_lineage(color.filter(F.col("node") == F.col("c")))
        ce = (
            e.join(color.select(F.col("node").alias("src"), F.col("c").alias("sc")), "src")
            .join(color.select(F.col("node").alias("dst"), F.col("c").alias("dc")), "dst")
            .filter(F.col("sc") == F.col("dc"))
            .select("src", "dst")
        )
        while True:
            grow = ce.join(mark.select(F.col("node").alias("dst")), "dst", "left_semi").select(F.col("src").alias("node"))
            grow = grow.join(color, "node").select("node", "c")
            new = cut_lineage(mark.unionByName(grow).distinct())
            if new.count() == mark.count():
                mark = new
                break
            mark = new
        found.append(mark)
        e = cut_lineage(
            e.join(mark.select(F.col("node").alias("src")), "src", "left_anti")
            .join(mark.select(F.col("node").alias("dst")), "dst", "left_anti")
        )
    comp = union_all(found) if found else None
    sizes = None
    if comp is not None:
        sizes = comp.groupBy("c").agg(F.count(F.lit(1)).alias("k"))
        comp = comp.join(sizes, "c").filter(F.col("k") > 1).select("node", F.col("c").alias("scc_min"))
    loops = self_loops.select("node", F.col("node").alias("scc_min"))
    if comp is None:
        return loops
    return comp.unionByName(loops.join(comp.select("node"), "node", "left_anti"))
