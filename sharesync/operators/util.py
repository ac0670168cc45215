"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for a side that is broadcast explicitly.  Above it the
# join stays a shuffle join (AQE may still convert it from runtime sizes).
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def union_all(frames) -> DataFrame:
    frames = list(frames)
    return reduce(lambda a, b: a.unionByName(b), frames)


def box_equal(left_prefix: str, right_prefix: str):
    from ..contract import BOX

    cond = None
    for b in BOX:
        c = F.col(left_prefix + b) == F.col(right_prefix + b)
        cond = c if cond is None else cond & c
    return cond


def prefixed(df: DataFrame, prefix: str, cols=None) -> DataFrame:
    """Select ``cols`` (default all) renamed with ``prefix`` so both sides of a self-join stay distinct."""
    cols = cols or df.columns
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])
