"""Per-asset matching keys and path reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import UPLOAD_ROOT
from ..functions.keys import capture_date, local_second, stem, with_zone_resolved
from ..functions.paths import (
    components_changed, inside_root, normalize_path, person_thumbnail_path, remap_components,
)


def capture_match_keys(cat: dict) -> DataFrame:
    """Stem, capture instant, UTC capture date and local wall-clock second of every asset."""
    exif = cat["media_exif"].select(
        F.col("assetId").alias("asset_id"), F.col("dateTimeOriginal").alias("capture_at"), "timeZone"
    )
    a = cat["media_asset"].select(F.col("id").alias("asset_id"), "originalFileName")
    j = a.join(exif, "asset_id", "left")
    j = with_zone_resolved(j, "timeZone")
    return j.select(
        "asset_id",
        stem("originalFileName").alias("stem"),
        "capture_at",
        capture_date("capture_at").alias("capture_date"),
        local_second("capture_at", "zone_id").alias("local_second"),
    )


def remap_file_paths(cat: dict) -> DataFrame:
    """Each derived file of a mapped source asset, re-keyed to the replica's owner and id."""
    links = cat["asset_link"].select(
        F.col("id").alias("link_id"), "source_asset_id", "target_asset_id", "target_user_id"
    )
    owners = cat["media_asset"].select(F.col("id").alias("source_asset_id"), F.col("ownerId").alias("source_owner"))
    files = cat["media_file"].select(F.col("id").alias("file_id"), F.col("assetId").alias("source_asset_id"), "path")
    j = files.join(links, "source_asset_id").join(owners, "source_asset_id", "left")
    changed = F.coalesce(components_changed("path", "source_owner", "source_asset_id"), F.lit(False))
    new_path = remap_components("path", "source_owner", "target_user_id", "source_asset_id", "target_asset_id")
    return j.select(
        "file_id", "link_id", F.when(changed, new_path).alias("new_path"), changed.alias("changed")
    )


def person_thumbnail_paths(cat: dict, root: str = UPLOAD_ROOT) -> DataFrame:
    """The thumbnail path each person link's mirror would get from its origin's thumbnail."""
    p = cat["face_person"]
    src = p.select(F.col("id").alias("source_person_id"), F.col("thumbnailPath").alias("source_path"))
    tgt = p.select(F.col("id").alias("target_person_id"))
    links = cat["person_link"].select(F.col("id").alias("link_id"), "source_person_id", "target_person_id",
                                      "target_user_id")
    j = links.join(src, "source_person_id").join(tgt, "target_person_id", "left_semi")
    return j.select("link_id", person_thumbnail_path("source_path", "target_user_id", "target_person_id", root)
                    .alias("new_path"))


def path_containment(cat: dict, root: str = UPLOAD_ROOT) -> DataFrame:
    """Every distinct non-empty file and thumbnail path, normalised, with whether it lies under ``root``."""
    paths = (
        cat["media_file"].select(F.col("path"))
        .unionByName(cat["face_person"].select(F.col("thumbnailPath").alias("path")))
        .filter(F.col("path").isNotNull() & (F.col("path") != ""))
        .distinct()
    )
    return paths.select("path", normalize_path("path").alias("normalised"), inside_root("path", root).alias("inside"))
