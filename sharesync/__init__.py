"""Set-at-a-time replication and reconciliation of multi-tenant media catalogs on Spark.

A catalog is a mapping of table name to DataFrame.  Operators are functions from
DataFrames to DataFrames; the ones that change the catalog return change sets that
``sharesync.operators.changes`` applies as new table versions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
