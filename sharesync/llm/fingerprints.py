"""Near-duplicate documents by 64-bit fingerprints (SimHash) that differ in a few bits.

A fingerprint is cut into five segments, read as a ring. If two fingerprints differ
in at most ``bits`` bits, then from some segment on every chain of consecutive
segments stays within its share of them: one of two bits allows none in the first
two segments, one in the first three or four, and both only in all five. So
candidates meet where two neighbouring segments are equal; longer chains sort most
of them out before whole fingerprints are compared.

Where more fingerprints meet than a task should compare, the chain is taken further:
they must also agree in the next two segments but for one bit, which leaves few
fingerprints that can meet at all. Equal fingerprints are one from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .graph import connected_components
from .joins import with_group_values
from .tokens import lower_words, rows_of, utf8

SEED = 42
#: Most fingerprints with two equal segments that are compared with each other at once.
MEETING = 4096
#: Shingles whose bits are counted at once, to bound the memory for long texts.
COUNTED = 1 << 16
#: First bit and width of the segments; they go round the ring twice, so that chains need no modulo.
SEGMENTS = [(start, end - start) for start, end in zip((0, 13, 26, 39, 52), (13, 26, 39, 52, 64), strict=True)] * 2


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """Each bit is set if over half the runs of ``width`` words have it set in their hash; 0 without words."""
    words = lower_words(text)
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, joined, size = [0, *ends], b" ".join(words), min(width, len(words))
    n, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, n, COUNTED):
        runs = zip(starts[at : min(at + COUNTED, n)], ends[at + size - 1 :], strict=False)
        hashes = b"".join([xxhash.xxh64_digest(joined[a : b - 1], SEED) for a, b in runs])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _fingerprints(width: int):
    def run(batches):
        found = []

        def batch():
            ids, values = zip(*found, strict=True) if found else ((), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

        for doc_id, text in rows_of(batches, "doc_id", "text"):
            found.append((doc_id, fingerprint(text, width)))
            if len(found) == 10_000:
                yield batch()
                found.clear()
        yield batch()

    return run


def _mask(first: int, count: int) -> int:
    """The bits of ``count`` segments from ``first`` on."""
    return sum((1 << width) - 1 << start for start, width in SEGMENTS[first : first + count])


def _near(bits: int):
    """Compare the fingerprints of each group along their chain; each gets a link to the lowest one that it reaches."""

    def run(batches):
        for batch in batches:
            for chain, members in zip(batch.column("chain").to_pylist(), batch.column("members"), strict=True):
                values = np.unique(members.values.to_numpy()).view(np.uint64)
                a, b = [], []
                for start in range(0, len(values), 256):
                    one = values[start : start + 256]
                    x, y = np.nonzero(np.ones((len(one), len(values)), bool))
                    later = y > x + start
                    x, y = x[later], y[later]
                    for length in (3, 4, 5):
                        differing = np.bitwise_count((one[x] ^ values[y]) & np.uint64(_mask(chain, length)))
                        close = differing * 5 <= bits * length
                        x, y = x[close], y[close]
                    a.append(x + start)
                    b.append(y)
                a, b = np.concatenate(a), np.concatenate(b)
                lowest, before = np.arange(len(values)), None
                while before is None or (lowest != before).any():
                    before = lowest.copy()
                    np.minimum.at(lowest, a, before[b])
                    np.minimum.at(lowest, b, before[a])
                moved = np.nonzero(lowest != np.arange(len(values)))[0]
                if len(moved):
                    yield pa.RecordBatch.from_arrays([pa.array(values[i].view(np.int64)) for i in (moved, lowest[moved])], ["a", "b"])

    return run


def near_fingerprints(distinct: DataFrame, bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all values of ``fingerprint`` that differ in ``bits`` bits or fewer; one or two bits."""
    if bits not in (1, 2):
        raise ValueError("chains are laid out for one or two differing bits")
    chains = F.explode(F.array(*[F.struct(F.lit(i).alias("chain"), F.col("fingerprint").bitwiseAND(_signed(_mask(i, 2))).alias("head")) for i in range(5)]))
    meeting = distinct.select("fingerprint", chains.alias("c")).select("fingerprint", "c.*")
    sizes = cut_lineage(meeting.groupBy("chain", "head").agg(F.count("*").alias("members")).filter("members > 1"))
    few = meeting.join(sizes.filter(F.col("members") <= MEETING), ["chain", "head"]).select("chain", "head", "fingerprint")
    many = meeting.join(sizes.filter(F.col("members") > MEETING), ["chain", "head"], "left_semi")
    longer = None
    for i in range(5):
        further = [start + k for start, width in SEGMENTS[i + 2 : i + 4] for k in range(width)]
        heads = F.explode(F.array(*[F.struct(F.lit(bit).alias("but"), F.col("fingerprint").bitwiseAND(_signed(_mask(i, 4) & ~(1 << bit))).alias("head")) for bit in further]))
        part = many.filter(F.col("chain") == i).select("chain", heads.alias("c"), "fingerprint").select("chain", "c.*", "fingerprint")
        longer = part if longer is None else longer.unionByName(part)
    groups = few.withColumn("but", F.lit(-1)).unionByName(longer).groupBy("chain", "but", "head").agg(F.collect_list("fingerprint").alias("members"))
    return groups.filter(F.size("members") > 1).select("chain", "members").mapInArrow(_near(bits), "a long, b long")


def _signed(value: int) -> int:
    """A 64-bit pattern as the number that Spark's long holds for it."""
    return value - (1 << 64) if value >> 63 else value


def fingerprint_components(docs: DataFrame, width: int = 3, bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints over runs of ``width`` words differ in at most ``bits`` bits.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns one row
    per input row: doc_id, fingerprint (long) and component_id, the smallest doc_id that links
    reach. Texts that are null, empty or without words have fingerprint 0 and are
    linked like any other. Rows without doc_id take part; if no row of their group has one,
    component_id is null. Texts count whole, whatever their length, and repeated rows
    get the same result each time.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    found = cut_lineage(docs.mapInArrow(_fingerprints(width), "doc_id long, fingerprint long"))
    distinct = cut_lineage(found.groupBy("fingerprint").agg(F.count("*").alias("members"), F.min("doc_id").alias("first_id")))
    roots = connected_components(near_fingerprints(distinct.select("fingerprint"), bits))
    groups = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return with_group_values(found, cut_lineage(groups.join(smallest, "root").select("fingerprint", "members", "component_id")), "fingerprint")


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Fingerprint groups of the whole documents table."""
    found = fingerprint_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
