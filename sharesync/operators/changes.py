"""Applying change sets to keyed tables without a transactional table format.

Each function returns the whole new version of a table, with a flag column that
says which rows the change touched, so the same frame serves as the write and as
the report of what changed.  Writers then store it as a new snapshot version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_if_absent(existing: DataFrame, new_rows: DataFrame, key: list[str]) -> DataFrame:
    """Existing rows (identical rows once) plus new rows whose key is absent; ``inserted`` marks the latter.

    When several new rows share an absent key, the smallest row (by column order) wins,
    so the merge is deterministic and merging the same rows again changes nothing.
    """
    cols = existing.columns
    old = existing.distinct().withColumn("inserted", F.lit(False))
    rest = [c for c in cols if c not in key]
    fresh = (
        new_rows.select(*cols)
        .join(existing.select(*key), key, "left_anti")
        .groupBy(*key)
        .agg(F.min(F.struct(*rest)).alias("__r"))
        .select(*key, "__r.*")
        .select(*cols)
        .withColumn("inserted", F.lit(True))
    )
    return old.unionByName(fresh)


def update_if_changed(target: DataFrame, updates: dict[str, DataFrame], key: str) -> DataFrame:
    """Apply per-column updates, writing only real changes.

    ``updates`` maps a column name to a frame of (``key``, ``value``).  A row's
    ``updated`` flag is true when at least one column's value differs NULL-safely
    from the old one; rows without a change come back identical.
    """
    out = target.distinct()
    changed = F.lit(False)
    for col, upd in updates.items():
        u = upd.select(F.col(key).alias(f"__k_{col}"), F.col("value").alias(f"__v_{col}"), F.lit(True).alias(f"__m_{col}"))
        out = out.join(u, out[key] == u[f"__k_{col}"], "left")
        matched = F.col(f"__m_{col}").isNotNull()
        differs = matched & ~F.col(col).eqNullSafe(F.col(f"__v_{col}").cast(target.schema[col].dataType))
        out = out.withColumn(f"__d_{col}", differs)
        out = out.withColumn(col, F.when(matched, F.col(f"__v_{col}").cast(target.schema[col].dataType)).otherwise(F.col(col)))
        changed = changed | F.col(f"__d_{col}")
    out = out.withColumn("updated", changed)
    return out.select(*target.columns, "updated")


def delete_returning(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Every row of ``table`` with ``deleted`` true for those whose key is in ``keys``."""
    k = keys.select(F.col(key).alias("__del")).distinct().withColumn("__hit", F.lit(True))
    out = table.join(k, table[key] == k["__del"], "left")
    return out.select(*table.columns, F.coalesce(F.col("__hit"), F.lit(False)).alias("deleted"))
