"""Propagating deletions: stale mappings, deleted sources, cascades and orphaned mirrors.

Deletes are computed as anti and semi joins, reported as change rows
(table_name, row_key, action), and applied by building the next catalog
version.  File unlinks are emitted as a manifest that is applied only after the
row deletions are published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import CASCADES
from ..session import cut_lineage
from .util import union_all
from .versions import WorkingCatalog, row_key


def prune_stale_mappings(cat: dict) -> DataFrame:
    """Mappings whose replica row is gone (a trashed replica is not stale)."""
    ids = cat["media_asset"].select(F.col("id").alias("target_asset_id"))
    return cat["asset_link"].join(ids, "target_asset_id", "left_anti").select(
        F.col("id").alias("link_id"), "source_asset_id", "target_asset_id", "target_user_id"
    )


def deleted_source_replicas(cat: dict) -> DataFrame:
    """Replicas (of mappings whose target exists) whose source is missing or trashed."""
    assets = cat["media_asset"].select("id", "deletedAt")
    links = cat["asset_link"].join(assets.select(F.col("id").alias("target_asset_id")), "target_asset_id", "left_semi")
    j = links.join(assets.select(F.col("id").alias("source_asset_id"), F.col("deletedAt").alias("src_deleted"),
                                 F.lit(True).alias("src_exists")), "source_asset_id", "left")
    state = F.when(F.col("src_exists").isNull(), F.lit("missing")).when(F.col("src_deleted").isNotNull(), F.lit("trashed"))
    return j.select(F.col("id").alias("link_id"), "target_asset_id", state.alias("source_state")).filter(
        F.col("source_state").isNotNull()
    )


def cascade(cat: dict, table: str, ids: DataFrame) -> DataFrame:
    """Every row that goes, or loses a reference, when the rows of ``table`` with the keys in ``ids`` (column ``id``) are deleted.

    Follows the contract's ``CASCADES`` any number of levels down. Returns
    (table_name, row_key, action) with action delete or set_null.
    """
    keys = ids.select(F.col("id").alias("__k")).distinct()
    # Each level is stored, so that the next ones neither derive it again nor take it for large.
    gone = {table: cut_lineage(cat[table].join(keys, row_key(table) == F.col("__k"), "left_semi").select(row_key(table).alias("__k")).distinct())}
    edges = [e for e in CASCADES if e[0] in cat]
    below = {table}
    while not below >= (more := {child for child, _, parent, action in edges if parent in below and action == "delete"}):
        below |= more
    while waiting := below - gone.keys():
        # A table's turn comes when all tables whose deletes reach it are done.
        ready = [t for t in sorted(waiting) if not any(c == t and p in waiting and a == "delete" for c, _, p, a in edges)]
        if not ready:
            raise ValueError(f"cascades lead back to where they start: {sorted(waiting)}")
        for child in ready:
            parts = [_referring(cat, child, column, gone[parent]) for c, column, parent, action in edges
                     if c == child and parent in gone and action == "delete"]
            gone[child] = cut_lineage(union_all(parts).distinct())
    parts = [keys.select(F.lit(name).alias("table_name"), F.col("__k").alias("row_key"), F.lit("delete").alias("action")) for name, keys in gone.items()]
    for child, column, parent, action in edges:
        if action == "set_null" and parent in gone:
            left = _referring(cat, child, column, gone[parent]).distinct()
            left = left.join(gone[child], "__k", "left_anti") if child in gone else left
            parts.append(left.select(F.lit(child).alias("table_name"), F.col("__k").alias("row_key"), F.lit("set_null").alias("action")))
    return union_all(parts)


def _referring(cat: dict, table: str, column: str, keys: DataFrame) -> DataFrame:
    """Keys of the rows of ``table`` whose ``column`` names one of ``keys``."""
    named = keys.select(F.col("__k").alias("__named"))
    return cat[table].join(named, F.col(column) == F.col("__named"), "left_semi").select(row_key(table).alias("__k"))


def cascade_delete_assets(cat: dict, asset_ids: DataFrame) -> DataFrame:
    """Every row removed or changed by hard-deleting ``asset_ids`` (column ``id``), plus file unlinks.

    Returns (table_name, row_key, action).  A file path is unlinked only when no
    surviving file row or person thumbnail names it.
    """
    ids = asset_ids.select(F.col("id").alias("__a")).distinct()
    surviving = (
        cat["media_file"].join(ids, F.col("assetId") == F.col("__a"), "left_anti").select("path")
        .union(cat["face_person"].select(F.col("thumbnailPath").alias("path")))
        .filter(F.col("path").isNotNull())
        .distinct()
    )
    files = cat["media_file"].join(ids, F.col("assetId") == F.col("__a"), "left_semi")
    unlink = files.select("path").distinct().join(surviving, "path", "left_anti")
    return cascade(cat, "media_asset", asset_ids).unionByName(
        unlink.select(F.lit("file").alias("table_name"), F.col("path").alias("row_key"), F.lit("unlink").alias("action")))


def _deleted(changes: DataFrame, table: str) -> DataFrame:
    return changes.filter((F.col("table_name") == table) & (F.col("action") == "delete")).select(F.col("row_key").alias("__k"))


def apply_cascade(cat: dict, changes: DataFrame) -> dict:
    """The catalog after the deletes and lost references of a cascade change set."""
    out = dict(cat)
    for table in {"media_asset", "face_person", *[c for c, *_ in CASCADES]} & cat.keys():
        out[table] = cat[table].join(_deleted(changes, table), row_key(table) == F.col("__k"), "left_anti")
    for child, column, parent, action in CASCADES:
        if action == "set_null" and child in cat:
            rows = out[child].join(_deleted(changes, parent).withColumn("__gone", F.lit(True)), F.col(column) == F.col("__k"), "left")
            out[child] = rows.withColumn(column, F.when(F.col("__gone").isNull(), F.col(column))).select(*cat[child].columns)
    return out


def carry_out(cat: WorkingCatalog, changes: DataFrame) -> dict[str, int]:
    """Apply a stored cascade change set to a working catalog; returns the number of rows deleted from each table."""
    found = {(r.table_name, r.action): r["count"] for r in changes.groupBy("table_name", "action").count().collect()}
    for child, column, parent, action in CASCADES:
        if action == "set_null" and (child, action) in found:
            rows = cat[child].join(_deleted(changes, parent), F.col(column) == F.col("__k"), "left_semi")
            cat.write(child, rows.withColumn(column, F.lit(None)))
    for table, action in found:
        if action == "delete":
            cat.remove(table, _deleted(changes, table))
    return {table: n for (table, action), n in found.items() if action == "delete"}


def unused_thumbnails(cat: dict, persons: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Thumbnails of ``persons`` (column person_id) that no other person and no file row outside ``removed`` names.

    ``removed`` is a cascade change set. Rows are (table_name, row_key, action), as in one.
    """
    mine = persons.select(F.col("person_id").alias("id")).distinct()
    files = cat["media_file"].select("id", "path")
    if removed is not None:
        files = files.join(removed.filter((F.col("table_name") == "media_file") & (F.col("action") == "delete"))
                           .select(F.col("row_key").alias("id")), "id", "left_anti")
    thumbs = cat["face_person"].select("id", F.col("thumbnailPath").alias("path")).filter(F.coalesce("path", F.lit("")) != "")
    used = files.select("path").union(thumbs.join(mine, "id", "left_anti").select("path")).distinct()
    return thumbs.join(mine, "id", "left_semi").select("path").distinct().join(used, "path", "left_anti").select(
        F.lit("file").alias("table_name"), F.col("path").alias("row_key"), F.lit("unlink").alias("action"))


def adopted_persons(cat: dict) -> DataFrame:
    """(person_id) of people that a tenant had itself and that stand in for a mirror."""
    links = cat["person_link"].select(F.col("id").alias("link_id"), F.col("target_person_id").alias("person_id"))
    if "adopted_link" not in cat:
        return links.select("person_id").limit(0)
    return links.join(cat["adopted_link"], "link_id", "left_semi").select("person_id").distinct()


def delete_orphan_persons(cat: dict) -> DataFrame:
    """Mirrors whose origin is gone and that have no live face, with the number of mappings to them.

    People that the tenant had itself, and that a mapping adopted, are no mirrors and stay.
    """
    persons = cat["face_person"].select(F.col("id").alias("person_id")).distinct()
    pl = cat["person_link"]
    orphan_links = pl.join(persons.withColumnRenamed("person_id", "source_person_id"), "source_person_id", "left_anti")
    cand = orphan_links.select(F.col("target_person_id").alias("person_id")).distinct().join(persons, "person_id", "left_semi")
    live_faces = cat["media_face"].filter(F.col("deletedAt").isNull() & F.col("personId").isNotNull()).select(
        F.col("personId").alias("person_id")).distinct()
    gone = cand.join(live_faces, "person_id", "left_anti").join(adopted_persons(cat), "person_id", "left_anti")
    counts = pl.groupBy(F.col("target_person_id").alias("person_id")).agg(F.count(F.lit(1)).alias("mappings_removed"))
    return gone.join(counts, "person_id", "left").select(
        "person_id", F.coalesce(F.col("mappings_removed"), F.lit(0)).cast("bigint").alias("mappings_removed"))


def prune_person_mappings(cat: dict, orphans: DataFrame | None = None) -> DataFrame:
    """Person mappings whose origin no longer exists, other than those removed with an orphan mirror."""
    o = delete_orphan_persons(cat) if orphans is None else orphans
    persons = cat["face_person"].select(F.col("id").alias("source_person_id")).distinct()
    pl = cat["person_link"].join(persons, "source_person_id", "left_anti")
    pl = pl.join(o.select(F.col("person_id").alias("target_person_id")), "target_person_id", "left_anti")
    return pl.select(F.col("id").alias("link_id"), "source_person_id", "target_person_id")


# Reference SQL (DuckDB) for prune_stale_mappings: mappings whose replica row is gone.
PRUNE_STALE_MAPPINGS_SQL = r"""
SELECT l.id AS link_id, l.source_asset_id, l.target_asset_id, l.target_user_id
FROM asset_link l WHERE NOT EXISTS (SELECT 1 FROM media_asset a WHERE a.id = l.target_asset_id)
"""

# Reference SQL (DuckDB) for deleted_source_replicas: kept mappings whose source is missing or trashed.
DELETED_SOURCE_REPLICAS_SQL = r"""
SELECT l.id AS link_id, l.target_asset_id,
       CASE WHEN s.id IS NULL THEN 'missing' ELSE 'trashed' END AS source_state
FROM asset_link l LEFT JOIN media_asset s ON s.id = l.source_asset_id
WHERE EXISTS (SELECT 1 FROM media_asset t WHERE t.id = l.target_asset_id)
  AND (s.id IS NULL OR s.deletedAt IS NOT NULL)
"""

# Reference SQL (DuckDB) for delete_orphan_persons: mirrors whose origin is gone and with no live face.
DELETE_ORPHAN_PERSONS_SQL = r"""
SELECT p.id AS person_id, (SELECT count(*) FROM person_link x WHERE x.target_person_id = p.id) AS mappings_removed
FROM (SELECT DISTINCT id FROM face_person) p
WHERE EXISTS (SELECT 1 FROM person_link l WHERE l.target_person_id = p.id
              AND NOT EXISTS (SELECT 1 FROM face_person s WHERE s.id = l.source_person_id))
  AND NOT EXISTS (SELECT 1 FROM media_face f WHERE f.personId = p.id AND f.deletedAt IS NULL)
"""

# Reference SQL (DuckDB) for prune_person_mappings: links whose origin is gone, minus orphan-mirror links.
PRUNE_PERSON_MAPPINGS_SQL = r"""
WITH orphans AS ({orphans})
SELECT l.id AS link_id, l.source_person_id, l.target_person_id
FROM person_link l
WHERE NOT EXISTS (SELECT 1 FROM face_person p WHERE p.id = l.source_person_id)
  AND l.target_person_id NOT IN (SELECT person_id FROM orphans)
""".replace("{orphans}", DELETE_ORPHAN_PERSONS_SQL)
