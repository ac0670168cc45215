"""Near-duplicate documents by bottom-k sketches, inverted lists and exact Jaccard similarity.

One hash function orders all shingles; a document's sketch holds its k lowest
values. Where two sets of the wanted similarity share two values that are
neighbours in their union, these are neighbours in both sketches. The inverted
lists hold such pairs of neighbours: single values are common to far too many
texts that are otherwise different. Pairs of sets from the lists are filtered by
the similarity that the sketch of their union estimates, and confirmed on the full sets.

Equal sets are one class from the start. Lists with the same first class make one
neighbourhood. Its classes are first compared with a few pivots, whose number grows
with the logarithm of its size; then only those outside its largest component with
the others. Sketches and sets travel once for a block of classes, not once for each
pair, so that a large group of copies needs little room.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.util import bounded_broadcast
from ..session import cut_lineage
from .graph import connected_components
from .tokens import mixed, rows_of, shingle_set, utf8

SKETCH = 48
#: Chance that a pair of exactly the wanted similarity is missed by the lists, and again by the estimate.
MISS = 1e-9
#: Classes, and values of their sets, that one block of comparisons holds on each side.
BLOCK_ROWS, BLOCK_VALUES = 1000, 500_000


def least_overlap(k: int, percent: int, miss: float = MISS) -> int:
    """Values that two sketches of k share at least, but for the chance ``miss``, if percent of the union is shared."""
    p, total = percent / 100, 0.0
    for shared in range(k + 1):
        total += math.comb(k, shared) * p**shared * (1 - p) ** (k - shared)
        if total > miss:
            return shared
    return k


def retained_runs(k: int, percent: int, miss: float = MISS) -> tuple[int, int]:
    """(length, size): sets that share percent of their union share a run of ``length`` neighbours among the ``size`` lowest values.

    Sets that lie wholly among these share one for certain, others but for the chance ``miss``.
    """
    p = percent / 100
    for size in range(2, k + 1):
        unions = ((u, u * (100 - percent) // 100) for u in range(2, size + 1))
        if any(u - unshared <= unshared + 1 for u, unshared in unions if unshared):
            break  # the values that are not shared can keep all others apart
        none, one = 1.0, 0.0  # chances of no run so far, by whether the last value is shared
        for _ in range(size):
            none, one = (none + one) * (1 - p), none * p
        if none + one <= miss:
            return 2, size
    return 1, k


def _runs(length: int, size: int):
    """One row (value, cid, n) for each run of neighbours among the lowest values of a sketch."""

    def run(batches):
        for batch in batches:
            sketches = batch.column("sketch")
            values = sketches.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            lengths = sketches.value_lengths().to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            count = max(0, len(values) - length + 1)
            hashes = values[:count]
            for k in range(1, length):
                hashes = mixed(hashes + values[k : count + k])
            good = (place[:count] + length <= size) & (rows[:count] == rows[length - 1 :])
            at = pa.array(rows[:count][good])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[good].view(np.int64)), batch.column("cid").take(at), batch.column("n").take(at)], ["value", "cid", "n"])

    return run


def shared_in_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many of the k lowest values of each union both sets hold; ``left`` and ``right`` are sketches of k, one pair a row."""
    k, counts = left.shape[1], np.empty(len(left), np.int64)
    for start in range(0, len(left), 16384):
        part = slice(start, start + 16384)
        values = np.sort(np.concatenate([left[part], right[part]], 1), 1)
        again = values[:, 1:] == values[:, :-1]
        counts[part] = (again & (1 + np.cumsum(~again, 1) <= k)).sum(1)
    return counts


def _sketches(width: int, k: int):
    def run(batches):
        found = []

        def batch():
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))],
                ["doc_id", "text_hash", "n_shingles", "set_key", "sketch"])

        for doc_id, text_hash, text in rows_of(batches, "doc_id", "text_hash", "text"):
            values = shingle_set(text, width)
            key = xxhash.xxh3_128_digest(values.tobytes()) if len(values) else None
            found.append((doc_id, text_hash, len(values), key, values[:k].copy()))  # a view would keep the whole set
            if len(found) == 2000:
                yield batch()
                found.clear()
        yield batch()

    return run


def _sets(width: int):
    def run(batches):
        for doc_id, text in rows_of(batches, "doc_id", "text"):
            values = shingle_set(text, width)
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(values.tobytes())], pa.binary()), pa.array([values], pa.list_(pa.int64()))],
                ["set_key", "shingles"])

    return run


def _overlaps(left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """How many values each set on the left shares with each on the right; ``*_rows`` tell which set a value is of."""
    common = np.intersect1d(left, right)
    sides = []
    for values, rows in ((left, left_rows), (right, right_rows)):
        at = np.minimum(np.searchsorted(common, values), max(len(common) - 1, 0))
        held = common[at] == values if len(common) else np.zeros(len(values), bool)
        order = np.argsort(at[held], kind="stable")
        sides.append((at[held][order], rows[held][order]))
    counts = np.zeros(shape, np.int64)
    for start in range(0, len(common), 2048):
        width = min(2048, len(common) - start)
        parts = []
        for (at, rows), n in zip(sides, shape, strict=True):
            lo, hi = np.searchsorted(at, (start, start + width))
            part = np.zeros((n, width), np.float32)
            part[rows[lo:hi], at[lo:hi] - start] = 1
            parts.append(part)
        counts += (parts[0] @ parts[1].T).astype(np.int64)
    return counts


def _spanning(hit: np.ndarray, left: np.ndarray, right: np.ndarray, root: np.ndarray) -> list[np.ndarray]:
    """Links (a, b) that connect what ``hit`` does, at most one for each class; those of ``right`` with one ``root`` are connected already."""
    x, y = np.nonzero(hit)
    lowest, low = left.copy(), right.copy()
    while True:
        before = lowest.sum() + low.sum()
        np.minimum.at(low, y, lowest[x])
        np.minimum.at(lowest, x, low[y])
        if lowest.sum() + low.sum() == before:
            break
    x, y = np.unique(x), np.unique(y)
    y = y[np.unique(np.stack([low[y], root[y]]), axis=1, return_index=True)[1]]
    a, b = np.r_[lowest[x], low[y]], np.r_[left[x], right[y]]
    return [a[a < b], b[a < b]]


def _close(percent: int, sketch: int | None):
    """Compare the two sides of each block: of sketches, return the classes with a near partner, of whole sets the links.

    Links lead from the smallest class that is reached within the block, one to each other class or component.
    """

    def run(batches):
        for batch in batches:
            for i, key in enumerate(batch.column(0).to_pylist()):
                block = batch.column(1).slice(i, 1).flatten()
                on_left = np.array(block.field("on_left").to_pylist(), bool)
                if on_left.all() or not on_left.any():
                    continue
                cid, n, root = (block.field(f).to_numpy(zero_copy_only=False) for f in ("cid", "n", "root"))
                main = np.array(block.field("main").to_pylist(), bool)
                values = block.field("values").flatten().to_numpy(zero_copy_only=False)
                rows = np.repeat(np.arange(len(cid)), block.field("values").value_lengths().to_numpy(zero_copy_only=False))
                a, b = np.nonzero(on_left)[0], np.nonzero(~on_left)[0]
                place = np.empty(len(cid), np.int64)
                place[a], place[b] = np.arange(len(a)), np.arange(len(b))
                of_a = on_left[rows]
                both = _overlaps(values[of_a], place[rows[of_a]], values[~of_a], place[rows[~of_a]], (len(a), len(b)))
                na, nb = n[a][:, None], n[b][None, :]
                hit = 100 * both >= percent * (na + nb - both)
                if sketch is not None:
                    # Sketches that hold their whole sets give the similarity itself, the others an estimate.
                    whole, least = np.maximum(na, nb) <= sketch, least_overlap(sketch, percent)
                    like = 100 * np.minimum(na, nb) >= percent * np.maximum(na, nb)
                    hit = np.where(whole, hit, like & (both >= least))
                hit &= (root[a][:, None] != root[b][None, :]) & (main[b][None, :] | (cid[a][:, None] < cid[b][None, :]))
                if sketch is not None:
                    # Of the values that two sketches share, at most sketch - both lie beyond the lowest of the union.
                    x, y = np.nonzero(hit & ~whole & (2 * both - sketch < least))
                    lowest = np.full((len(cid), sketch), np.iinfo(np.int64).max)
                    lowest[rows, np.arange(len(rows)) - np.searchsorted(rows, rows)] = values
                    hit[x, y] = shared_in_union(lowest[a[x]], lowest[b[y]]) >= least
                if sketch is not None:
                    x, y = cid[a[hit.any(1)]], cid[b[hit.any(0)]]
                    out = [np.full(len(x) + len(y), key), np.concatenate([x, y]), np.arange(len(x) + len(y)) < len(x)]
                    names = ["key", "cid", "on_left"]
                else:
                    out, names = _spanning(hit, cid[a], cid[b], root[b]), ["a", "b"]
                if len(out[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(o) for o in out], names)

    return run


def _blocks(left: DataFrame, right: DataFrame, values: DataFrame) -> DataFrame:
    """Classes of ``left`` and ``right`` with the same key, dealt over a grid of blocks of bounded size where each pair meets once.

    Both sides hold key, cid, n and root; ``right`` also main, which is false for
    classes that stand on the left too.
    """

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("key").agg(F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n") / BLOCK_VALUES)).cast("long").alias(name))

    def dealt(side: DataFrame, on_left: bool) -> DataFrame:
        own, other = ("row", "column") if on_left else ("column", "row")
        one = F.struct(F.lit(on_left).alias("on_left"), "cid", "n", "root", "main", "values")
        return side.join(grid, "key").join(values, "cid").select(
            "key", F.pmod(F.xxhash64("cid"), F.col(f"{own}s")).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other), one.alias("one"))

    grid = parts(left, "rows").join(parts(right, "columns"), "key")
    both = dealt(left.withColumn("main", F.lit(False)), True).unionByName(dealt(right, False))
    return both.groupBy("key", "row", "column").agg(F.collect_list("one").alias("block")).select("key", "block")


def _links(left: DataFrame, right: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int, k: int) -> DataFrame:
    """Links (a, b) between classes of both sides that share a key and whose full shingle sets are similar enough."""
    sketches = classes.select("cid", F.col("sketch").alias("values"))
    near = _blocks(left, right, sketches).mapInArrow(_close(percent, k), "key long, cid long, on_left boolean")
    near = cut_lineage(near.distinct())
    wanted = cut_lineage(near.select("cid").distinct().join(classes.select("cid", "set_key", "first"), "cid"))
    first = bounded_broadcast(wanted.select(F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")), 2_000_000)
    texts = docs.join(first, (docs["text_hash"] == first["hash"]) & docs["doc_id"].eqNullSafe(first["id"]), "left_semi")
    sets = cut_lineage(
        texts.mapInArrow(_sets(width), "set_key binary, shingles array<long>")
        .join(wanted.select("cid", "set_key"), "set_key")
        .groupBy("cid").agg(F.first("shingles").alias("values"))  # an id can stand on several rows with one text
    )
    left = left.join(near.filter("on_left").select("key", "cid"), ["key", "cid"], "left_semi")
    right = right.join(near.filter("not on_left").select("key", "cid"), ["key", "cid"], "left_semi")
    return cut_lineage(_blocks(left, right, sets).mapInArrow(_close(percent, None), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, k: int = SKETCH) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns one
    row per input row: doc_id, text_hash, n_shingles, set_key (hash of the set, null without
    words), component_id (smallest doc_id that links reach) and kept (this is that
    document). Documents without words are linked with nothing and kept. A row
    without doc_id is kept only if no document with one is linked with it. Rows
    that repeat an id and its text get the same result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), utf8("text").alias("text"))
    sketched = cut_lineage(docs.mapInArrow(_sketches(width, k), "doc_id long, text_hash long, n_shingles long, set_key binary, sketch array<long>"))
    classes = cut_lineage(
        sketched.filter("set_key is not null").groupBy("set_key")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
        .withColumn("cid", F.monotonically_increasing_id())
    )

    # Only a set of this size or more can be similar to another one without being equal.
    linkable = classes.filter(F.col("n") >= math.ceil(percent / (100 - percent))) if percent < 100 else classes.limit(0)
    lists = cut_lineage(linkable.select("cid", "n", "sketch").mapInArrow(_runs(*retained_runs(k, percent)), "value long, cid long, n long"))

    first = lists.groupBy("value").agg(F.min("cid").alias("key"), F.count("*").alias("m")).filter("m > 1").select("value", "key")
    members = cut_lineage(lists.join(first, "value").select("key", "cid", "n").distinct())
    many = members.groupBy("key").agg(F.count("*").alias("m")).filter(F.col("m") >= 16)
    drawn = members.join(many, "key").filter(F.pmod(F.xxhash64("key", "cid"), F.col("m")) < F.log2("m")).select("key", "cid", "n")
    pivots = cut_lineage(members.filter("key = cid").unionByName(drawn).distinct().withColumn("root", F.col("cid")))
    links = _links(pivots, members.withColumn("root", F.col("cid")).withColumn("main", F.lit(True)), classes, docs, width, percent, k)
    found = connected_components(links)

    # Neighbourhoods that still hold several components: compare across them.
    rest = members.join(pivots, ["key", "cid"], "left_anti").join(found.withColumnRenamed("node", "cid"), "cid", "left").withColumn(
        "root", F.coalesce("root", "cid"))
    rest = cut_lineage(rest)
    largest = rest.groupBy("key", "root").agg(F.count("*").alias("m")).groupBy("key").agg(
        F.max(F.struct("m", "root")).alias("top"), F.count("*").alias("components")).filter("components > 1").select("key", "top.root")
    rest = cut_lineage(rest.join(largest.withColumnRenamed("root", "top"), "key").withColumn("main", F.col("root") == F.col("top")).drop("top"))
    found = connected_components(links.unionByName(_links(rest.filter("not main").drop("main"), rest, classes, docs, width, percent, k)))

    ids = classes.select(F.col("cid").alias("node"), "set_key", F.col("first.doc_id").alias("first_id")).join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = ids.groupBy("root").agg(F.min("first_id").alias("component_id"))
    result = sketched.select("doc_id", "text_hash", "n_shingles", "set_key").join(
        ids.join(smallest, "root").select("set_key", "component_id"), "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "text_hash", "n_shingles", "set_key", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_components(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table, on pairs of words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs, width=2).drop("set_key", "text_hash")
