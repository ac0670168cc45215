"""Versioned catalog snapshots with completion markers.

A cycle writes the tables of its new catalog under ``<root>/v<version>/`` and
then a ``_COMMITTED`` marker folder.  Readers only use versions whose marker
exists, so a crash mid-write leaves the previous version in force, and a replayed
batch overwrites its own unfinished version.

Tables that did not change since an earlier version stay where they are: the marker
names the version whose folder holds them.  So a version is read with
``read_snapshot``, and an old one can go only when no marker names it any more.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from ..contract import CATALOG_TABLES, OPTIONAL_SCHEMAS
from .catalog import Catalog, read_table

MARKER = "_COMMITTED"
MARKER_SCHEMA = "version int, held map<string, int>"


class Snapshot(dict):
    """The tables of a committed version by name; ``held`` names the version whose folder holds each of them."""

    def __init__(self, tables: Catalog, held: dict[str, int]):
        super().__init__(tables)
        self.held = held


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose completion marker exists, ascending."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
            if fs.exists(marker):
                out.append(int(name[1:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version}"


def write_snapshot(catalog: Catalog, root: str, version: int, base: Snapshot | None = None) -> str:
    """Write the tables of ``catalog`` as version ``version`` and commit it last.

    ``base`` is an earlier version under the same ``root``; tables taken from it as they are get no new copy.
    """
    spark = next(iter(catalog.values())).sparkSession
    path = version_path(root, version)
    kept = {name: base.held[name] for name, table in catalog.items() if table is base.get(name)} if base else {}
    changed = [(name, table) for name, table in catalog.items() if name not in kept]
    with ThreadPoolExecutor(8) as pool:  # many tables are small
        list(pool.map(lambda table: table[1].write.mode("overwrite").parquet(f"{path}/{table[0]}.parquet"), changed))
    spark.createDataFrame([(version, kept)], MARKER_SCHEMA).write.mode("overwrite").json(f"{path}/{MARKER}")
    return path


def read_snapshot(spark: SparkSession, root: str, version: int | None = None) -> Snapshot:
    """The given committed version, or the latest one."""
    v = latest_version(spark, root) if version is None else version
    if v is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    marker = spark.read.schema(MARKER_SCHEMA).json(f"{version_path(root, v)}/{MARKER}").first()
    held = dict.fromkeys([*CATALOG_TABLES, *OPTIONAL_SCHEMAS], v) | (marker["held"] or {})
    return Snapshot({name: read_table(spark, version_path(root, at), name) for name, at in held.items()}, held)
