"""Deterministic ids for every row the sync creates.

An id is the MD5 digest of its parts joined by ``|`` (UTF-8), written as 32
lower-case hex digits grouped 8-4-4-4-12.  Recomputing a cycle or replaying a
micro-batch therefore yields the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..contract import BOX


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def derived_id(*parts) -> Column:
    """Id of the given non-NULL parts; literal strings are passed with ``F.lit``."""
    h = F.md5(F.concat_ws("|", *[_c(p).cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def replica_id(source_asset, target_user) -> Column:
    return derived_id(F.lit("asset"), source_asset, target_user)


def mirror_person_id(canonical_person, target_user) -> Column:
    return derived_id(F.lit("person"), canonical_person, target_user)


def face_copy_id(replica, box_prefix: str = "") -> Column:
    return derived_id(F.lit("face"), replica, *[F.col(box_prefix + b) for b in BOX])


def file_copy_id(source_file, replica) -> Column:
    return derived_id(F.lit("file"), source_file, replica)
