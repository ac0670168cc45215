"""A sync cycle per micro-batch of asset changes, with restart and replay safety.

Catalog state lives in versioned snapshots (``sharesync.sources.snapshots``):
micro-batch ``n`` reads the latest committed version, upserts its asset rows,
runs one cycle and commits version ``n + 1``.  The commit marker is written
last, so a crash leaves the previous version in force; a replayed batch whose
version is already committed is skipped, and an unfinished one is rewritten.
"now" is the time at which the batch first arrived; it is stored, so a replay
computes the same rows.  Counters and the list of file operations of each batch
are written next to the snapshots.  New files are linked before the rows that name
them are published.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.files import apply_file_ops
from ..plans.cycle import sync_cycle
from ..session import temporary_stages
from ..sources.snapshots import committed_versions, read_snapshot, version_path, write_snapshot
from .source import table_stream


def upsert_assets(catalog: dict, rows: DataFrame) -> dict:
    """Catalog with ``rows`` replacing the asset rows of the same id, and new ids added."""
    out = dict(catalog)
    fresh = rows.dropDuplicates(["id"])
    kept = catalog["media_asset"].join(fresh.select("id"), "id", "left_anti")
    out["media_asset"] = kept.unionByName(fresh.select(*catalog["media_asset"].columns))
    return out


def arrival_time(spark: SparkSession, root: str, batch_id: int) -> datetime:
    """When the batch was first seen; the first call stores it."""
    path = f"{root}/_arrivals/batch={batch_id}"
    try:
        row = spark.read.schema("arrived timestamp").parquet(path).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    if row is None:
        spark.range(1).select(F.current_timestamp().alias("arrived")).write.mode("overwrite").parquet(path)
        row = spark.read.schema("arrived timestamp").parquet(path).first()
    return row["arrived"]


def run_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, media_root: str | None = None,
              merge: Callable[[dict, DataFrame], dict] = upsert_assets) -> bool:
    """Process one micro-batch; returns False when its version was already committed (a replay).

    ``merge`` adds the batch to the catalog. Files are linked under ``media_root``, if it is given. A batch whose cycle
    validation refuses still adds its rows.
    """
    version = batch_id + 1
    if version in committed_versions(spark, root):
        return False
    base = read_snapshot(spark, root, max(v for v in committed_versions(spark, root) if v < version))
    with temporary_stages(spark):
        result = sync_cycle(spark, merge(base, batch), arrival_time(spark, root, batch_id))
        for name in ("quarantine", "dropped_files"):
            result[name].write.mode("overwrite").parquet(f"{root}/_{name}/batch={batch_id}")
        result["manifest"].write.mode("overwrite").parquet(f"{root}/_files/batch={batch_id}")
        if media_root is not None:
            links = result["manifest"].filter(F.col("op") == "link")
            apply_file_ops(links, media_root).write.mode("overwrite").parquet(f"{root}/_linked/batch={batch_id}")
        result["stats"].write.mode("overwrite").parquet(f"{root}/_stats/batch={batch_id}")
        write_snapshot(result["catalog"], root, version, base)
    return True


def start_sync_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None,
                      available_now: bool = True, media_root: str | None = None):
    """Start the stream of asset change rows under ``source``; ``root`` must hold a committed version 0."""
    stream = table_stream(spark, "media_asset", source, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda b, i: run_batch(spark, b, i, root, media_root)).option(
        "checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def stream_stats(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, counter, value) of every committed micro-batch."""
    return spark.read.schema("counter string, value bigint, batch int").parquet(f"{root}/_stats").select(
        F.col("batch").alias("batch_id"), "counter", "value")


def snapshot_counts(spark: SparkSession, root: str, version: int) -> DataFrame:
    """(table_name, rows) of one committed version."""
    cat = read_snapshot(spark, root, version)
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in cat.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["start_sync_stream", "run_batch", "stream_stats", "snapshot_counts", "version_path"]
