"""Following a catalog's change feed: inserts, updates and deletes of any table, in any order.

An event holds its place in the feed (``sequence``), the table, the operation and
the row as JSON; a delete needs only the key columns. For every row the event with the highest
sequence wins. The catalog remembers that sequence, also for deleted rows, so an older
event that arrives later, or one that comes twice, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import OPTIONAL_SCHEMAS, SCHEMAS
from ..operators.util import union_all
from ..operators.versions import WorkingCatalog, row_key
from ..session import cut_lineage, temporary_stages
from ..sources.snapshots import committed_versions, read_snapshot, write_snapshot
from .cycle import run_batch

EVENT_SCHEMA = "sequence long, table_name string, operation string, row string"
#: Time stamps keep their microseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def row_events(table: str, rows: DataFrame, operation: str, sequence) -> DataFrame:
    """``rows`` of a table as events of the feed; ``sequence`` is a column expression."""
    row = F.to_json(F.struct(*rows.columns), JSON_OPTIONS)
    return rows.select(sequence.cast("long").alias("sequence"), F.lit(table).alias("table_name"), F.lit(operation).alias("operation"), row.alias("row"))


def apply_events(catalog: dict, events: DataFrame) -> WorkingCatalog:
    """The catalog after ``events``. Operations are insert, update (both put the whole row) and delete.

    Raises a ValueError for events of tables that the catalog does not have.
    """
    cat = WorkingCatalog(catalog)
    events = cut_lineage(events.select("sequence", "table_name", "operation", "row"))
    names = sorted(r.table_name for r in events.select("table_name").distinct().collect())
    if unknown := [n for n in names if n not in cat]:
        raise ValueError(f"events of unknown tables: {unknown}")
    newest = []
    for name in names:
        schema = SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]
        rows = events.filter(F.col("table_name") == name).select("sequence", "operation", F.from_json("row", schema, JSON_OPTIONS).alias("row"))
        keyed = rows.select("sequence", "operation", "row", "row.*").withColumn("row_key", row_key(name))
        last = keyed.groupBy("row_key").agg(F.max("sequence").alias("sequence"), F.max_by(F.struct("operation", "row"), "sequence").alias("last"))
        known = cat["feed_position"].filter(F.col("table_name") == name).select("row_key", F.col("sequence").alias("reached"))
        last = cut_lineage(last.join(known, "row_key", "left").filter("reached is null or reached < sequence"))
        cat.write(name, last.filter("last.operation != 'delete'").select("last.row.*"))
        cat.remove(name, last.filter("last.operation = 'delete'").select("row_key"))
        newest.append(last.select(F.lit(name).alias("table_name"), "row_key", "sequence"))
    if newest:
        cat.write("feed_position", union_all(newest))
    return cat


def follow_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> bool:
    """Apply one micro-batch of events to the latest catalog version; False if it was committed before."""
    version = batch_id + 1
    if version in committed_versions(spark, root):
        return False
    base = read_snapshot(spark, root, max(v for v in committed_versions(spark, root) if v < version))
    with temporary_stages(spark):
        write_snapshot(apply_events(base, batch), root, version, base)
    return True


def start_feed_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None, share: bool = True,
                      available_now: bool = True, media_root: str | None = None):
    """Follow the Parquet events under ``source``; ``root`` must hold a committed version 0.

    Each micro-batch becomes one catalog version: with ``share`` a whole sync cycle runs on it, else only the events are applied.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def run(batch: DataFrame, batch_id: int) -> None:
        if share:
            run_batch(spark, batch, batch_id, root, media_root, apply_events)
        else:
            follow_batch(spark, batch, batch_id, root)

    writer = reader.parquet(source).writeStream.foreachBatch(run).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
