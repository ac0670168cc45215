"""Differences between catalog versions, and a catalog that collects them while a cycle runs.

Rows are matched by the key that the contract declares for their table. A cycle
changes few rows of large tables, so it keeps only what it wrote and removed and
leaves the stored tables alone; the next version is written once, when it ends.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..contract import ROW_KEYS
from ..session import cut_lineage

CHANGE_COLUMNS = ("operation", "row_key", "changed")


def row_key(table: str) -> Column:
    """The table's key as one value; parts of a composite key are joined with ``|``."""
    key = ROW_KEYS[table]
    return F.col(key[0]) if len(key) == 1 else F.concat_ws("|", *key)


def stored(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` written to the shared checkpoint folder, and its number of rows, counted while it was written."""
    seen = Observation()
    return cut_lineage(df.observe(seen, F.count(F.lit(1)).alias("rows"))), seen.get.get("rows") or 0


def table_changes(table: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns ``old`` into ``new``: one row for each key that only one of them has or whose row differs.

    Returns operation (insert, update, delete), row_key, changed (names of the columns whose values differ,
    nulls being equal; for inserts and deletes null) and the columns of the new row, all null for a delete.
    Repeated rows count once.
    """
    columns = new.columns
    before = old.dropDuplicates(list(ROW_KEYS[table])).select(row_key(table).alias("row_key"), F.struct(*columns).alias("old"))
    after = new.dropDuplicates(list(ROW_KEYS[table])).select(row_key(table).alias("row_key"), F.struct(*columns).alias("new"))
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    j = before.join(after, "row_key", "full").withColumn("changed", F.when(both, F.array_compact(F.array(*differing))))
    operation = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return j.filter(~both | (F.size("changed") > 0)).select(operation.alias("operation"), "row_key", "changed", *[F.col(f"new.{c}").alias(c) for c in columns])


def apply_changes(table: str, old: DataFrame, changes: DataFrame) -> DataFrame:
    """``old`` after ``table_changes``: changed and deleted rows go, inserted and changed ones come."""
    touched = changes.select(F.col("row_key").alias("__key"))
    return old.join(touched, row_key(table) == F.col("__key"), "left_anti").unionByName(
        changes.filter("operation != 'delete'").drop(*CHANGE_COLUMNS))


class WorkingCatalog(dict):
    """Tables by name, as they stand after the rows written and removed so far."""

    def __init__(self, catalog: dict):
        super().__init__(catalog)
        self.start = dict(catalog)
        self.written: dict[str, DataFrame] = {}
        self.touched: dict[str, DataFrame] = {}

    def write(self, table: str, rows: DataFrame) -> int:
        """Insert ``rows``, or put them in the place of those with the same keys; returns how many there are.

        Columns that ``rows`` lacks are null.
        """
        return self.write_all({table: rows})[table]

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """``write`` for several tables, whose jobs run side by side."""
        jobs = {}
        with ThreadPoolExecutor(len(tables)) as pool:
            for table, rows in tables.items():
                columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in self[table].schema]
                jobs[table] = pool.submit(copy_context().run, stored, rows.select(*columns))
        for table, job in jobs.items():
            rows, n = job.result()
            if n:
                self._touch(table, rows.select(row_key(table).alias("__key")), rows)
        return {table: job.result()[1] for table, job in jobs.items()}

    def remove(self, table: str, keys: DataFrame) -> int:
        """Delete the rows whose key is in the only column of ``keys``; returns how many keys there are."""
        keys, n = stored(keys.toDF("__key").distinct())
        if n:
            self._touch(table, keys, None)
        return n

    def _touch(self, table: str, keys: DataFrame, rows: DataFrame | None) -> None:
        if table in self.written:
            rest = self.written[table].join(keys, row_key(table) == F.col("__key"), "left_anti")
            rows = rest if rows is None else rest.unionByName(rows)
        if rows is not None:
            self.written[table] = rows
        self.touched[table] = self.touched[table].unionByName(keys) if table in self.touched else keys
        kept = self.start[table].join(self.touched[table], row_key(table) == F.col("__key"), "left_anti")
        self[table] = kept if rows is None else kept.unionByName(rows)

    def changes(self) -> dict[str, DataFrame]:
        """``table_changes`` since the start for each table that was written to, read from the touched rows alone."""
        out = {}
        for table, keys in self.touched.items():
            old = self.start[table].join(keys, row_key(table) == F.col("__key"), "left_semi")
            out[table] = table_changes(table, old, self.written.get(table, old.limit(0)))
        return out
