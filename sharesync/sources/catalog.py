"""Reading the catalog with its declared schemas, and versioned snapshots.

Tables live as ``<location>/<table>.parquet`` (a file or a folder of parts).
Every read uses the contract's schema, never inference.  Tracking tables that do
not exist yet start empty; a missing catalog table is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..contract import CATALOG_TABLES, OPTIONAL_SCHEMAS, SCHEMAS, TRACKING_TABLES

Catalog = dict  # table name -> DataFrame


class MissingTableError(RuntimeError):
    """A catalog table the sync needs is absent."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, location: str, name: str, required: bool = True) -> DataFrame:
    """One table with its declared schema; an absent tracking or optional table reads as empty, any table if not ``required``."""
    schema = SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]
    path = table_path(location, name)
    if not _fs_exists(spark, path):
        if not required or name in TRACKING_TABLES or name in OPTIONAL_SCHEMAS:
            return spark.createDataFrame([], schema)
        raise MissingTableError(f"catalog table {name} not found at {path}")
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:  # unreadable or empty folder
        if name in TRACKING_TABLES:
            return spark.createDataFrame([], schema)
        raise MissingTableError(f"catalog table {name} unreadable at {path}: {exc}") from exc


def read_catalog(spark: SparkSession, location: str, tables=CATALOG_TABLES, optional: bool = True,
                 required: bool = True) -> Catalog:
    """The named tables of the catalog at ``location`` as DataFrames, plus the optional host tables."""
    cat = {name: read_table(spark, location, name, required) for name in tables}
    if optional:
        for name in OPTIONAL_SCHEMAS:
            cat[name] = read_table(spark, location, name)
    return cat


def present_tables(spark: SparkSession, location: str) -> list[str]:
    """Names of the contracted tables that exist at ``location``."""
    return [n for n in CATALOG_TABLES if _fs_exists(spark, table_path(location, n))]


def read_columns(spark: SparkSession, location: str) -> DataFrame:
    """The actual (table_name, column_name) pairs stored at ``location``, read from file footers."""
    rows = []
    for name in present_tables(spark, location):
        for field in spark.read.parquet(table_path(location, name)).schema.fields:
            rows.append((name, field.name))
    return spark.createDataFrame(rows, "table_name string, column_name string")


def faces(catalog: Catalog) -> DataFrame:
    """``media_face`` with repeated rows taken once (rows sharing an id are copies)."""
    return catalog["media_face"].dropDuplicates(["id"])


def scan_report(catalog: Catalog) -> DataFrame:
    """Per table: rows stored and rows kept after identical rows are taken once.

    Both counts come from one aggregation per table: the distinct step is a
    partial (map-side) aggregate before its shuffle, so repeated rows are
    collapsed before they cross the network.
    """
    parts = []
    for name in [n for n in CATALOG_TABLES if n in catalog]:
        df = catalog[name]
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            counted.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows_read"),
                F.count(F.lit(1)).cast("bigint").alias("rows_kept"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_kept")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deduplicated(catalog: Catalog) -> Catalog:
    """The snapshot view of a catalog: identical rows kept once."""
    return {name: df.distinct() for name, df in catalog.items()}
