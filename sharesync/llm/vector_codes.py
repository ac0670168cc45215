"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so that every machine finds the same codes. Parts and
entries, filled up with zeros, go through a Walsh-Hadamard transform, which keeps
squared distances but for a factor and moves most of them into the first
coefficients. Differences are added up from the slowest wave to the fastest, and an
entry is dropped once its sum exceeds the whole distance of a likely one.

Codebooks are learned over all vectors: every task adds up the parts next to each
entry, and only these sums, whose number depends on the vectors' length alone, reach
the driver.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .joins import with_group_values

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096


def waves(width: int) -> np.ndarray:
    """Walsh functions as columns, by their number of sign changes; one row for each of ``width`` components."""
    signs = np.ones((1, 1), np.int64)
    while len(signs) < width:
        signs = np.block([[signs, signs], [signs, -signs]])
    changes = np.count_nonzero(np.diff(signs, axis=1), axis=1)
    return signs[np.argsort(changes)].T[:width]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lowest if several are, and its squared distance."""
    transform = waves(parts.shape[1])
    parts, entries = parts @ transform, entries @ transform
    likely = np.square(parts[:, None, :2] - entries[None, :, :2]).sum(2).argmin(1)
    limit = np.square(parts - entries[likely]).sum(1)
    part, entry = np.divmod(np.arange(len(parts) * len(entries)), len(entries))
    distance = np.zeros(len(part), np.int64)
    for wave in range(transform.shape[1]):
        distance += np.square(parts[part, wave] - entries[entry, wave])
        left = distance <= limit[part]
        part, entry, distance = part[left], entry[left], distance[left]
    best = np.lexsort((entry, distance, part))
    best = best[np.unique(part[best], return_index=True)[1]]
    return entry[best], distance[best] // transform.shape[1]


def _parts(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Vectors of a batch as (vector, part, component), with zeros after the end of short ones."""
    lists = batch.column("components")
    lengths = lists.value_lengths().to_numpy()
    whole = np.zeros((batch.num_rows, PARTS * width), np.int64)
    whole[np.arange(PARTS * width) < lengths[:, None]] = lists.flatten().to_numpy()
    return whole.reshape(-1, PARTS, width)


def _sums(codebooks: np.ndarray):
    """Per part and entry of a task's rows: how many parts are nearest to it, and their components' sums."""

    def run(batches):
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for batch in batches:
            vectors = _parts(batch, codebooks.shape[2])
            for i, entries in enumerate(codebooks):
                chosen = nearest(vectors[:, i], entries)[0]
                np.add.at(sums[i], chosen, np.column_stack([np.ones(len(chosen), np.int64), vectors[:, i]]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "value"])

    return run


def _codes(codebooks: np.ndarray):
    def run(batches):
        for batch in batches:
            vectors = _parts(batch, codebooks.shape[2])
            found = [nearest(vectors[:, i], entries) for i, entries in enumerate(codebooks)]
            chosen = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in chosen], pa.string()),
                 pa.array(np.sum([f[1] for f in found], axis=0))], ["vec_id", "label", "code", "error"])

    return run


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, components) with components as whole numbers, ``scale`` to 1; rows without a finite vector go."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return vectors.filter(F.col("embedding").isNotNull() & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("components"))


def first_codebooks(kept: DataFrame, width: int, entries: int = ENTRIES) -> np.ndarray:
    """(part, entry, component): the parts of the vectors with the lowest ids."""
    ids = [r.vec_id for r in kept.select("vec_id").distinct().orderBy(F.col("vec_id").asc_nulls_last()).limit(entries).collect()]
    wanted = reduce(lambda a, b: a | b, [F.col("vec_id").eqNullSafe(F.lit(i)) for i in ids])
    rows = kept.filter(wanted).groupBy("vec_id").agg(F.min("components").alias("components")).collect()
    rows.sort(key=lambda r: ids.index(r.vec_id))
    padded = [r.components + [0] * (PARTS * width - len(r.components)) for r in rows]
    return np.array(padded, np.int64).reshape(-1, PARTS, width).transpose(1, 0, 2)


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (part, entry, component) they refer to.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored. Returns
    vec_id, label, code (two hex digits for each part) and error (squared distance
    from what the code stands for). Vectors that are null or hold null or non-finite
    components have no row. Repeated rows are coded alike and count each time; an id on several
    vectors starts the codebooks with the smallest of them, and rows without an id
    start them last. Shorter vectors count as ending in zeros. Fewer vectors than entries make smaller
    codebooks. An empty table gives no rows and empty codebooks.
    Components too large for an exact sum of squares raise a ValueError.
    """
    kept = cut_lineage(whole_vectors(vectors))
    largest = F.array_max(F.transform("components", lambda x: F.greatest(x, -(x + 1))))
    length, most = kept.agg(F.max(F.size("components")), F.max(largest)).first()
    width = max(1, -(-(length or 0) // PARTS))
    if length is None:
        return kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, width), np.int64)
    if (2 * ((most or 0) + 1)) ** 2 * width * max(PARTS, waves(width).shape[1]) >= 2**63:
        raise ValueError("vector components are too large to add up their squares in 64 bits")
    codebooks = first_codebooks(kept, width)
    for _ in range(rounds):
        sums = kept.mapInArrow(_sums(codebooks), "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
        total = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
        for place, value in sums.filter("value != 0").collect():
            total.flat[place] = value
        used = total[..., 0] > 0
        codebooks = codebooks.copy()
        codebooks[used] = total[used, 1:] // total[used, :1]
    return kept.mapInArrow(_codes(codebooks), "vec_id long, label long, code string, error long"), codebooks


def embedding_codes(spark, sf_dir: str) -> DataFrame:
    """Codes of the whole embeddings table, with the error summed over each label and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    codes = cut_lineage(codes)
    labels = cut_lineage(codes.groupBy("label").agg(F.count("*").alias("members"), F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_group_values(codes, labels, "label").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
