"""Duplicate audits of replicas and bulk removal: duplicates, one tenant, or everything.

The audits are self-joins of a tenant's assets keyed on (owner, stem, capture
key).  The capture key (date or local second) is always part of the equi-join,
so heavily repeated stems like ``IMG_0001`` do not collapse into one hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import REASON_DUPLICATE_FILENAME
from ..functions.keys import capture_date, local_second, stem, with_zone_resolved
from ..session import cut_lineage
from .changes import insert_if_absent
from .cleanup import adopted_persons, apply_cascade, cascade_delete_assets, unused_thumbnails
from .jobs import norm_id
from .util import union_all

AUDIT_COLUMNS = ("target_user_id", "source_asset_id", "replica_id", "replica_name", "replica_path", "capture_at",
                 "original_id", "original_name", "original_path")


def _live_keyed(cat: dict, by: str) -> DataFrame:
    exif = cat["media_exif"].select(F.col("assetId").alias("id"), F.col("dateTimeOriginal").alias("capture_at"), "timeZone")
    a = cat["media_asset"].filter(F.col("deletedAt").isNull()).select(
        "id", "ownerId", "libraryId", "originalFileName", "originalPath")
    j = a.join(exif, "id", "left").withColumn("stem", stem("originalFileName"))
    if by == "date":
        return j.withColumn("k", capture_date("capture_at"))
    j = with_zone_resolved(j, "timeZone")
    return j.withColumn("k", local_second("capture_at", "zone_id")).drop("zone_id")


def audit_duplicates(cat: dict, by: str = "date") -> DataFrame:
    """Each live replica paired with the same tenant's other live assets of equal stem and capture key.

    ``by`` is ``date`` (UTC capture date) or ``second`` (local wall-clock second in
    each asset's own zone).  Libraries must differ NULL-safely.
    """
    keyed = _live_keyed(cat, by).filter(F.col("k").isNotNull())
    rep = keyed.filter(F.col("capture_at").isNotNull()).select(
        F.col("id").alias("replica_id"), F.col("libraryId").alias("r_library"), F.col("originalFileName").alias("replica_name"),
        F.col("originalPath").alias("replica_path"), "capture_at", F.col("stem").alias("r_stem"), F.col("k").alias("r_k"))
    links = cat["asset_link"].select("target_user_id", "source_asset_id", F.col("target_asset_id").alias("replica_id"))
    r = links.join(rep, "replica_id")
    orig = keyed.select(
        F.col("id").alias("original_id"), F.col("ownerId").alias("target_user_id"), F.col("libraryId").alias("o_library"),
        F.col("originalFileName").alias("original_name"), F.col("originalPath").alias("original_path"),
        F.col("stem").alias("r_stem"), F.col("k").alias("r_k"))
    j = r.join(orig, ["target_user_id", "r_stem", "r_k"]).filter(
        (F.col("original_id") != F.col("replica_id")) & ~F.col("o_library").eqNullSafe(F.col("r_library")))
    return j.select(*AUDIT_COLUMNS).orderBy("capture_at", "replica_id", "original_id")


def remove_synced_duplicates(cat: dict, now, audit: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Replicas to remove, with the skip row in force for each, and the cascade change set.

    A replica goes when one of its originals is not a replica, or is a replica
    with a lower id; so of two replicas matching only each other, one stays.
    """
    a = audit_duplicates(cat, "date") if audit is None else audit
    replicas = cat["asset_link"].select(F.col("target_asset_id").alias("original_id"), F.lit(True).alias("orig_is_replica"))
    j = a.select("replica_id", "source_asset_id", "target_user_id", "original_id").join(replicas, "original_id", "left")
    flag = F.col("orig_is_replica").isNull() | (F.col("original_id") < F.col("replica_id"))
    removed = j.filter(flag).select("replica_id", "source_asset_id", "target_user_id").distinct()
    existing = cat["skip_list"].select("source_asset_id", "target_user_id", F.col("reason").alias("x_reason"),
                                       F.col("skipped_at").alias("x_at")).dropDuplicates(["source_asset_id", "target_user_id"])
    out = removed.join(existing, ["source_asset_id", "target_user_id"], "left").select(
        "replica_id", "source_asset_id", "target_user_id",
        F.coalesce(F.col("x_reason"), F.lit(REASON_DUPLICATE_FILENAME)).alias("reason"),
        F.coalesce(F.col("x_at"), F.lit(now).cast("timestamp")).alias("skipped_at"),
    )
    changes = cascade_delete_assets(cat, removed.select(F.col("replica_id").alias("id")))
    return out, changes


def tenant_ids(account: DataFrame, email_prefix: str) -> DataFrame:
    """Ids of accounts whose trimmed, lower-cased email starts with ``email_prefix``."""
    return account.filter(F.lower(F.trim(F.col("email"))).startswith(email_prefix.lower())).select(
        norm_id("id").alias("tenant"))


def purge_tenant(cat: dict, tenant: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows removed when undoing everything the sync created for the tenants in ``tenant`` (column ``tenant``).

    Returns (report of kind/row_id, cascade change set of the replicas).
    """
    t = tenant.select(F.col("tenant").alias("target_user_id")).distinct()
    links = cat["asset_link"].join(t, "target_user_id", "left_semi")
    plinks = cat["person_link"].join(t, "target_user_id", "left_semi")
    return _remove(cat, links, plinks, None)


def reset_replicas(cat: dict) -> tuple[DataFrame, DataFrame]:
    """Rows removed when undoing all sharing for every tenant, tracking tables emptied."""
    skips = cat["skip_list"].select(
        F.concat_ws("|", "source_asset_id", "target_user_id").alias("row_id")).distinct()
    return _remove(cat, cat["asset_link"], cat["person_link"], skips)


def _remove(cat: dict, links: DataFrame, plinks: DataFrame, skips: DataFrame | None):
    # Stored first, as their sizes then let Spark leave the large tables in place where few rows go.
    links, plinks = cut_lineage(links), cut_lineage(plinks)
    assets = cat["media_asset"].select(F.col("id").alias("row_id"))
    replicas = cut_lineage(assets.join(links.select(F.col("target_asset_id").alias("row_id")), "row_id", "left_semi").distinct())
    persons = cat["face_person"].select(F.col("id").alias("row_id"))
    own = adopted_persons(cat).select(F.col("person_id").alias("row_id"))
    mirrors = persons.join(plinks.select(F.col("target_person_id").alias("row_id")), "row_id", "left_semi").distinct()
    mirrors = cut_lineage(mirrors.join(own, "row_id", "left_anti"))
    cleared = cat["media_face"].join(mirrors, F.col("personId") == F.col("row_id"), "left_semi").select(
        F.col("id").alias("row_id")).distinct()
    parts = [
        replicas.select(F.lit("asset").alias("kind"), "row_id"),
        mirrors.select(F.lit("person").alias("kind"), "row_id"),
        links.select(F.lit("asset_link").alias("kind"), F.col("id").alias("row_id")).distinct(),
        plinks.select(F.lit("person_link").alias("kind"), F.col("id").alias("row_id")).distinct(),
    ]
    if skips is None:
        parts.append(cleared.select(F.lit("face_cleared").alias("kind"), "row_id"))
    else:
        parts.append(skips.select(F.lit("skip_list").alias("kind"), "row_id"))
    report = union_all(parts)
    # Mappings from a removed replica to another tenant stay: the next cycle finds that tenant's copies by them.
    changes = cascade_delete_assets(cat, replicas.select(F.col("row_id").alias("id"))).filter("table_name != 'asset_link'")
    thumbs = unused_thumbnails(cat, mirrors.select(F.col("row_id").alias("person_id")), changes)
    return report, changes.unionByName(thumbs).distinct()


def apply_removal(cat: dict, report: DataFrame, changes: DataFrame) -> dict:
    """The catalog after ``purge_tenant`` or ``reset_replicas``, from the two frames that they return.

    Faces of deleted people stay, without a person.
    """
    out = apply_cascade(cat, changes)

    def gone(kind: str) -> DataFrame:
        return report.filter(F.col("kind") == kind).select(F.col("row_id").alias("__k"))

    for table, kind in (("face_person", "person"), ("asset_link", "asset_link"), ("person_link", "person_link")):
        out[table] = out[table].join(gone(kind), F.col("id") == F.col("__k"), "left_anti")
    if "adopted_link" in cat:
        out["adopted_link"] = cat["adopted_link"].join(gone("person_link"), F.col("link_id") == F.col("__k"), "left_anti")
    skip_key = F.concat_ws("|", "source_asset_id", "target_user_id")
    out["skip_list"] = cat["skip_list"].join(gone("skip_list"), skip_key == F.col("__k"), "left_anti")
    faces = out["media_face"].join(gone("person").withColumn("__gone", F.lit(True)), F.col("personId") == F.col("__k"), "left")
    out["media_face"] = faces.withColumn("personId", F.when(F.col("__gone").isNull(), F.col("personId"))).select(
        *cat["media_face"].columns)
    return out


def apply_duplicate_removal(cat: dict, removed: DataFrame, changes: DataFrame) -> dict:
    """The catalog after ``remove_synced_duplicates``: replicas gone, and a skip row for each so that none comes back."""
    out = apply_cascade(cat, changes)
    rows = removed.select(*cat["skip_list"].columns)
    out["skip_list"] = insert_if_absent(cat["skip_list"], rows, ["source_asset_id", "target_user_id"]).drop("inserted")
    return out


# Reference SQL (DuckDB) for audit_duplicates_by_date: replica/original pairs by stem and UTC capture date.
AUDIT_DUPLICATES_BY_DATE_SQL = r"""
WITH k AS (
  SELECT a.id, a.ownerId, a.libraryId, a.originalFileName, a.originalPath, x.dateTimeOriginal AS capture_at,
         regexp_replace(a.originalFileName, '\.[^.]+$', '') AS stem, CAST(x.dateTimeOriginal AS DATE) AS d
  FROM media_asset a LEFT JOIN media_exif x ON x.assetId = a.id WHERE a.deletedAt IS NULL
)
SELECT l.target_user_id, l.source_asset_id, r.id AS replica_id, r.originalFileName AS replica_name,
       r.originalPath AS replica_path, r.capture_at, o.id AS original_id, o.originalFileName AS original_name,
       o.originalPath AS original_path
FROM asset_link l JOIN k r ON r.id = l.target_asset_id
JOIN k o ON o.ownerId = l.target_user_id AND o.stem = r.stem AND o.d = r.d
WHERE r.capture_at IS NOT NULL AND o.id <> r.id AND o.libraryId IS DISTINCT FROM r.libraryId
ORDER BY r.capture_at
"""
