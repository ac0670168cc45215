"""Faces of replicas: copying new boxes, cover repair, incremental refresh and reassignment.

Faces have no mapping table: a source face and its copy are matched by the
asset mapping plus an exactly equal bounding box.  Every join below is keyed by
asset (and box), never by tenant or person alone, so hot tenants and people do
not skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..contract import BOX
from ..functions.ids import face_copy_id
from ..session import cut_lineage
from .persons import _live_link_faces, face_box_matches, mirror_persons


def copy_faces(cat: dict, faces: DataFrame, links: DataFrame | None = None,
               decisions: DataFrame | None = None) -> DataFrame:
    """New replica faces: live source boxes the replica lacks (live or soft-deleted), one per box.

    ``links`` restricts the pass to some mappings (link_id, source_asset_id,
    target_asset_id, target_user_id); by default all mappings whose assets exist.
    Each copy points at the target tenant's version of the source face's person; without
    ``decisions`` of ``mirror_persons``, these are made for the people on missing boxes only.
    """
    all_links, live = _live_link_faces(cat, faces)
    links = all_links if links is None else links.join(all_links.select("link_id"), "link_id", "left_semi")
    src = live.select(
        F.col("assetId").alias("source_asset_id"), F.col("id").alias("source_face_id"),
        F.col("personId").alias("source_person_id"), "imageWidth", "imageHeight", *BOX, "sourceType", "isVisible",
    )
    on_target = faces.select(F.col("assetId").alias("target_asset_id"), *BOX).distinct()
    j = links.select("link_id", "source_asset_id", "target_asset_id", "target_user_id").join(src, "source_asset_id")
    j = j.join(on_target, ["target_asset_id", *BOX], "left_anti")
    rest = ["source_face_id", "source_person_id", "imageWidth", "imageHeight", "sourceType", "isVisible", "link_id",
            "target_user_id"]
    one = j.groupBy("target_asset_id", *BOX).agg(F.min(F.struct(*rest)).alias("s")).select("target_asset_id", *BOX, "s.*")
    if decisions is None:
        one = cut_lineage(one)
        people = one.filter("source_person_id is not null").select("source_person_id", "target_user_id").distinct()
        decisions, _ = mirror_persons(cat, faces, pairs=people)
    d = decisions.select("source_person_id", "target_user_id", F.col("target_person_id").alias("mapped_person"))
    one = one.join(d, ["source_person_id", "target_user_id"], "left")
    return one.select(
        face_copy_id(F.col("target_asset_id")).alias("id"), F.col("target_asset_id").alias("assetId"),
        F.when(F.col("source_person_id").isNotNull(), F.col("mapped_person")).alias("personId"),
        "imageWidth", "imageHeight", *BOX, "sourceType", "isVisible", "source_face_id", "link_id",
    )


def copy_face_embeddings(cat: dict, new_faces: DataFrame) -> DataFrame:
    """Face vectors of copied faces whose source face has one."""
    fs = cat["face_search"].select(F.col("faceId").alias("source_face_id"), "embedding")
    return new_faces.select("id", "source_face_id").join(fs, "source_face_id").select(
        F.col("id").alias("faceId"), "embedding"
    )


def repair_cover_faces(cat: dict, new_faces: DataFrame, created: DataFrame) -> DataFrame:
    """Persons gaining a copied face whose cover is NULL or names no face get the lowest copied face id."""
    gained = new_faces.filter(F.col("personId").isNotNull()).groupBy(F.col("personId").alias("person_id")).agg(
        F.min("id").alias("new_face_id")
    )
    persons = (
        cat["face_person"].select(F.col("id").alias("person_id"), F.col("faceAssetId").alias("old_face_id"))
        .unionByName(created.select(F.col("id").alias("person_id"), F.col("faceAssetId").alias("old_face_id")))
        .dropDuplicates(["person_id"])
    )
    face_ids = cat["media_face"].select(F.col("id").alias("old_face_id")).distinct()
    j = gained.join(persons, "person_id")
    named_missing = j.join(face_ids, "old_face_id", "left_anti")
    return named_missing.select("person_id", "old_face_id", "new_face_id")


def changed_face_pairs(cat: dict, faces: DataFrame) -> DataFrame:
    """Mappings with live source faces updated strictly after the mapping's high-water mark."""
    links = cat["asset_link"].select(F.col("id").alias("link_id"), "source_asset_id", "target_asset_id", "target_user_id",
                                     "synced_at")
    live = faces.filter(F.col("deletedAt").isNull()).select(
        F.col("assetId").alias("source_asset_id"), F.col("id").alias("face_id"), "updatedAt"
    )
    j = links.join(live, "source_asset_id").filter(F.col("updatedAt") > F.col("synced_at"))
    return j.groupBy("link_id", "source_asset_id", "target_asset_id", "target_user_id", "synced_at").agg(
        F.countDistinct("face_id").alias("changed_faces")
    )


def face_refresh(cat: dict, faces: DataFrame, now, decisions: DataFrame | None = None,
                 changed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Incremental face pass over changed mappings whose replica exists.

    Returns (per-mapping result with faces_added and the new synced_at, copied faces).
    """
    changed = changed_face_pairs(cat, faces) if changed is None else changed
    targets = cat["media_asset"].select(F.col("id").alias("target_asset_id"))
    changed = changed.join(targets, "target_asset_id", "left_semi")
    added = copy_faces(cat, faces, changed.select("link_id", "source_asset_id", "target_asset_id", "target_user_id"),
                       decisions)
    counts = added.groupBy("link_id").agg(F.count(F.lit(1)).alias("faces_added"))
    r = changed.join(counts, "link_id", "left").select(
        "link_id", F.coalesce(F.col("faces_added"), F.lit(0)).cast("bigint").alias("faces_added"),
        F.col("synced_at").alias("old_synced_at"),
    )
    r = r.withColumn(
        "synced_at", F.when(F.col("faces_added") > 0, F.lit(now).cast("timestamp")).otherwise(F.col("old_synced_at"))
    )
    return r, added


def reassign_faces(cat: dict, faces: DataFrame, decisions: DataFrame | None = None,
                   matches: DataFrame | None = None) -> DataFrame:
    """Replica faces whose person differs NULL-safely from the target tenant's version of the source person."""
    m = face_box_matches(cat, faces) if matches is None else matches
    if decisions is None:
        decisions, _ = mirror_persons(cat, faces, m)
    first_src = m.groupBy("link_id", *BOX).agg(F.min("source_face_id").alias("source_face_id"))
    m = m.join(first_src, ["link_id", *BOX, "source_face_id"], "left_semi")
    w = Window.partitionBy("target_face_id").orderBy("link_id")
    m = m.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
    d = decisions.select("source_person_id", "target_user_id", F.col("target_person_id").alias("mapped"))
    m = m.join(d, ["source_person_id", "target_user_id"], "left")
    expected = F.when(F.col("source_person_id").isNotNull(), F.col("mapped"))
    m = m.withColumn("expected", expected)
    return m.filter(~F.col("target_person_id").eqNullSafe(F.col("expected"))).select(
        "target_face_id", F.col("target_person_id").alias("old_person_id"), F.col("expected").alias("new_person_id")
    )


# Reference SQL (DuckDB) for changed_face_pairs: live source faces updated after the watermark.
CHANGED_FACE_PAIRS_SQL = r"""
SELECT l.id AS link_id, l.source_asset_id, l.target_asset_id, l.target_user_id, count(DISTINCT f.id) AS changed_faces
FROM asset_link l JOIN media_face f ON f.assetId = l.source_asset_id
WHERE f.deletedAt IS NULL AND f.updatedAt > l.synced_at
GROUP BY 1, 2, 3, 4
"""
