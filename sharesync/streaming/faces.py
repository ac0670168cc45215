"""Face edits as a stream: per mapping, the live faces changed after its high-water mark.

The distinct faces of each mapping are kept in the stream's own keyed state, so a
micro-batch reads new rows only, repeated rows collapse, and late ones count
whenever they arrive: the state never expires. It is as large as the faces changed
since their mappings' marks, spread by mapping. Mappings whose count grew are
written to ``<state>/counts/batch=<id>`` with overwrite, so a replayed batch changes
nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .source import table_stream


def _changed_faces(faces: DataFrame, links: DataFrame) -> DataFrame:
    """(link_id, changed_faces) over all rows of the stream ``faces`` so far."""
    live = faces.filter(F.col("deletedAt").isNull()).select(
        F.col("assetId").alias("source_asset_id"), F.col("id").alias("face_id"), "updatedAt")
    changed = live.join(links, "source_asset_id").filter(F.col("updatedAt") > F.col("synced_at"))
    return changed.groupBy("link_id").agg(F.size(F.collect_set("face_id")).cast("bigint").alias("changed_faces"))


def start_face_change_stream(spark: SparkSession, source: str, asset_link: DataFrame, state: str,
                             files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream over parquet face rows under ``source``; returns the StreamingQuery."""
    links = asset_link.select(F.col("id").alias("link_id"), "source_asset_id", "synced_at")
    counts = _changed_faces(table_stream(spark, "media_face", source, files_per_batch), links)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/counts/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{state}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def face_change_result(spark: SparkSession, state: str) -> DataFrame:
    """(link_id, changed_faces) over everything the stream has processed."""
    schema = "link_id string, changed_faces long, batch int"
    try:
        counts = spark.read.schema(schema).parquet(f"{state}/counts")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        counts = spark.createDataFrame([], schema)
    # Faces are never taken back, so a mapping's highest count is its latest.
    return counts.groupBy("link_id").agg(F.max("changed_faces").alias("changed_faces"))
