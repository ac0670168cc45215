"""Reading a growing catalog table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..contract import SCHEMAS


def table_stream(spark: SparkSession, table: str, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of ``table`` from ``source``: one Parquet file, or a folder to which part files are added.

    Each micro-batch takes all files that are new, or ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a folder; a pattern that matches only ``source`` also finds a single file.
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")
