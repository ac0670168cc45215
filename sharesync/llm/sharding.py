"""Cut a table into contiguous shards of nearly equal size in bytes.

Rows are put into order once. Each partition sums its own sizes; a running total
over those few sums gives every row its place in the whole, and equal targets
give the cuts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.util import bounded_broadcast
from ..session import cut_lineage


def _running(batches):
    """Add to each row the bytes and rows that stand before it in its partition."""
    size = count = 0
    for batch in batches:
        sizes = np.asarray(batch.column("size"))
        sums = size + np.cumsum(sizes)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(sums - sizes), pa.array(np.arange(count, count + len(sizes)))], [*batch.schema.names, "bytes_before", "rows_before"])
        size, count = (int(sums[-1]) if len(sums) else size), count + len(sizes)


def balanced_shards(rows: DataFrame, size: Column, order_by: list[str], shards: int) -> DataFrame:
    """``rows`` with their size, their shard (from 0 to ``shards`` - 1) and their slot in it (from 0, without gaps).

    Shards follow the order of the columns ``order_by``, nulls first; equal rows may
    come in any order. A shard's bytes differ from an equal part by less than the
    two rows at its cuts. With fewer rows than shards some stay empty. ``rows`` must
    not have columns size, part, bytes_before, rows_before, shard or slot.
    """
    names = rows.columns
    # The last key splits long runs of equal keys over partitions.
    keyed = rows.withColumn("size", size.cast("long")).withColumn("__tie", F.monotonically_increasing_id())
    ordered = keyed.repartitionByRange(*order_by, "__tie").sortWithinPartitions(*order_by, "__tie").drop("__tie")
    ordered = ordered.withColumn("part", F.spark_partition_id())
    schema = T.StructType([*ordered.schema.fields, T.StructField("bytes_before", T.LongType()), T.StructField("rows_before", T.LongType())])
    placed = cut_lineage(ordered.mapInArrow(_running, schema))

    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    totals = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("part_bytes"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_rows"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    middle = F.col("part_bytes") + F.col("bytes_before") + F.col("size") / 2
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / F.greatest("all_bytes", F.lit(1)))).cast("int")
    rank = F.col("part_rows") + F.col("rows_before")
    cut = placed.join(bounded_broadcast(cut_lineage(totals)), "part").select(*names, "size", shard.alias("shard"), rank.alias("rank"))
    first = cut.groupBy("shard").agg(F.min("rank").alias("first"))  # one row for each shard
    return cut.join(F.broadcast(first), "shard").select(*names, "size", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard's rows, in the order of their slots, to its own folder of ``path``."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark, sf_dir: str, shards: int = 24) -> DataFrame:
    """The whole documents table in 24 shards of near-equal bytes, by document id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    return balanced_shards(docs, size, ["doc_id"], shards).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
