"""Asset arrivals as a stream: each job's assets still to share, with their target paths.

Whether an asset is still to share depends only on that asset's own row and
static tables (jobs, job status, embeddings, mappings, skips), so every
micro-batch computes the backlog rows of its own assets and writes them, with a
list of the asset ids it saw, to folders keyed by batch id (overwrite, so a
replay changes nothing).  The result keeps, per asset, the rows of the latest
batch that carried it, so a changed asset replaces its earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import selection as SEL
from .source import table_stream

BACKLOG_COLUMNS = ("job_order", "job_name", "asset_id", "target_user_id", "target_path")


def start_asset_arrival_stream(spark: SparkSession, source: str, static_catalog: dict, jobs: DataFrame, state: str,
                               files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream over parquet asset rows under ``source``; returns the StreamingQuery."""
    stream = table_stream(spark, "media_asset", source, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        assets = batch.dropDuplicates(["id"])
        cat = dict(static_catalog)
        cat["media_asset"] = assets
        rows = SEL.unsynced_assets(cat, SEL.eligible_assets(cat, jobs)).select(*BACKLOG_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{state}/rows/batch={batch_id}")
        assets.select(F.col("id").alias("asset_id")).write.mode("overwrite").parquet(f"{state}/seen/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{state}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def asset_arrival_result(spark: SparkSession, state: str) -> DataFrame:
    """The backlog over everything the stream has processed, latest batch per asset."""
    rows = spark.read.schema(
        "job_order int, job_name string, asset_id string, target_user_id string, target_path string, batch int"
    ).parquet(f"{state}/rows")
    seen = spark.read.schema("asset_id string, batch int").parquet(f"{state}/seen")
    latest = seen.groupBy("asset_id").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["asset_id", "batch"], "left_semi").select(*BACKLOG_COLUMNS).distinct()


