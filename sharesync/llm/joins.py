"""Joins of many rows with one value for each of their groups, whatever the size of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this part of all rows is joined by broadcast; there are fewer such groups than this number.
HEAVY = 1000


def with_group_values(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which holds one row for each value of ``key`` and its number of rows, ``members``.

    Null is a key like any other. The few large groups are broadcast and the others
    shuffled, so that no task gets all rows of a large group. Rows whose key has no
    group go. ``rows`` and ``groups`` are read more than once, so they should be stored.
    """
    total = groups.agg(F.sum("members")).first()[0] or 0
    large = F.col("members") * HEAVY > F.lit(total)
    groups = groups.withColumnRenamed(key, "__key")
    same = F.col(key).eqNullSafe(F.col("__key"))
    heavy = F.broadcast(groups.filter(large))
    light = rows.join(heavy, same, "left_anti").join(groups.filter(~large), same)
    return rows.join(heavy, same).unionByName(light).drop("__key", "members")
