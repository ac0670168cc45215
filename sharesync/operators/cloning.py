"""Cloning planned assets and their children under new keys.

Everything is copied once, as a join of the plan's clone rows (source asset ->
replica) to each child table on the source asset id.  Child tables are keyed by
asset, so these joins are one-to-one or one-to-few and never skew on a tenant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import (
    CLONE_COPIED, CLONE_FORCED, EXIF_COPY_COLUMNS, REASON_DUPLICATE_CHECKSUM, REASON_DUPLICATE_FILENAME,
    SCHEMAS, STREAM_TABLES, UPLOAD_ROOT,
)
from ..functions.ids import derived_id, file_copy_id
from ..functions.paths import components_changed, inside_root, remap_components


def clone_pairs(plan: DataFrame) -> DataFrame:
    """(source asset, replica, target user, library, path) for every planned clone."""
    return plan.filter(F.col("outcome") == "clone").select(
        F.col("asset_id").alias("source_asset_id"), F.col("target_asset_id").alias("replica_id"),
        "target_user_id", "source_user_id", "target_library_id", "target_path", "job_order", "job_name", "album_id",
    )


def clone_assets(cat: dict, plan: DataFrame) -> DataFrame:
    """The replica asset rows, in the asset table's schema."""
    return clones_with_sources(cat, plan).drop("source_asset_id", "source_user_id")


def clones_with_sources(cat: dict, plan: DataFrame) -> DataFrame:
    """The replica asset rows with the source asset and its owner, for copying what belongs to it."""
    pairs = clone_pairs(plan)
    src = cat["media_asset"].select(F.col("id").alias("source_asset_id"), *CLONE_COPIED)
    j = pairs.join(src, "source_asset_id")
    schema = {f.name: f.dataType for f in SCHEMAS["media_asset"].fields}
    new = {
        "id": F.col("replica_id"),
        "ownerId": F.col("target_user_id"),
        "libraryId": F.col("target_library_id"),
        "originalPath": F.col("target_path"),
    }
    cols = []
    for name, dtype in schema.items():
        if name in new:
            cols.append(new[name].alias(name))
        elif name in CLONE_FORCED:
            cols.append(F.lit(CLONE_FORCED[name]).cast(dtype).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return j.select(*cols, "source_asset_id", "source_user_id")


def copy_exif(cat: dict, clones: DataFrame) -> DataFrame:
    """Each replica's metadata row: allowlisted columns copied, others NULL; no source row, no copy."""
    exif = cat["media_exif"]
    j = clones.select(F.col("id").alias("replica_id"), F.col("source_asset_id")).join(
        exif.withColumnRenamed("assetId", "source_asset_id"), "source_asset_id"
    )
    cols = [F.col("replica_id").alias("assetId")]
    for f in exif.schema.fields:
        if f.name == "assetId":
            continue
        cols.append((F.col(f.name) if f.name in EXIF_COPY_COLUMNS else F.lit(None).cast(f.dataType)).alias(f.name))
    return j.select(*cols)


def copy_asset_files(cat: dict, clones: DataFrame, root: str = UPLOAD_ROOT) -> tuple[DataFrame, DataFrame]:
    """Re-keyed derived-file rows of each replica, and the files dropped with a reason.

    A file is dropped when its path lies outside ``root`` (outside_root), names neither the
    source owner nor the source asset (no_id), or would lead outside (target_outside_root).
    """
    files = cat["media_file"].withColumnRenamed("assetId", "source_asset_id")
    j = clones.select(
        F.col("id").alias("replica_id"), "source_asset_id", F.col("ownerId").alias("target_user_id"), F.col("source_user_id").alias("source_owner")
    ).join(files, "source_asset_id")
    changed = F.coalesce(components_changed("path", "source_owner", "source_asset_id"), F.lit(False))
    new_path = remap_components("path", "source_owner", "target_user_id", "source_asset_id", "replica_id")
    j = j.withColumn("changed", changed).withColumn("new_path", new_path)
    reason = (
        F.when(~inside_root("path", root), F.lit("outside_root"))
        .when(~F.col("changed"), F.lit("no_id"))
        .when(~inside_root("new_path", root), F.lit("target_outside_root"))
    )
    j = j.withColumn("drop_reason", reason)
    kept = j.filter(F.col("drop_reason").isNull()).select(
        file_copy_id(F.col("id"), F.col("replica_id")).alias("id"), F.col("replica_id").alias("assetId"),
        "type", F.col("new_path").alias("path"), "isEdited", "isProgressive", F.col("path").alias("source_path"),
    )
    dropped = j.filter(F.col("drop_reason").isNotNull()).select(
        F.col("id").alias("file_id"), F.col("replica_id"), F.col("path"), F.col("drop_reason").alias("reason")
    )
    return kept, dropped


def link_manifest(files: DataFrame) -> DataFrame:
    """Hardlink operations for copied files: (op, source_path, target_path)."""
    return files.select(F.lit("link").alias("op"), "source_path", F.col("path").alias("target_path"))


def stamp_job_status(cat: dict, clones: DataFrame, now) -> DataFrame:
    """Processing stamps of each replica: face, metadata and duplicate runs at ``now``, OCR inherited."""
    st = cat["media_job_status"].withColumnRenamed("assetId", "source_asset_id")
    j = clones.select(F.col("id").alias("replica_id"), "source_asset_id").join(st, "source_asset_id")
    ts = F.lit(now).cast("timestamp")
    return j.select(
        F.col("replica_id").alias("assetId"), ts.alias("facesRecognizedAt"), ts.alias("metadataExtractedAt"),
        ts.alias("duplicatesDetectedAt"), "ocrAt",
    )


def copy_embeddings(cat: dict, clones: DataFrame) -> DataFrame:
    """Each replica's image embedding, copied unchanged."""
    sv = cat["smart_vector"].withColumnRenamed("assetId", "source_asset_id")
    j = clones.select(F.col("id").alias("replica_id"), "source_asset_id").join(sv, "source_asset_id")
    return j.select(F.col("replica_id").alias("assetId"), "embedding")


def copy_child_rows(child: DataFrame, pairs: DataFrame, key: str = "assetId", new_id: str | None = None,
                    label: str = "child") -> DataFrame:
    """Generic child copy: rows of ``child`` for each (source_asset_id, replica_id) pair, re-keyed.

    When ``new_id`` names a surrogate key column it is re-derived from the source
    row's key and the replica, so copies are deterministic.
    """
    j = pairs.select("source_asset_id", "replica_id").join(
        child.withColumnRenamed(key, "source_asset_id"), "source_asset_id"
    )
    cols = []
    for c in child.columns:
        if c == key:
            cols.append(F.col("replica_id").alias(key))
        elif c == new_id:
            cols.append(derived_id(F.lit(label), F.col(c), F.col("replica_id")).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def _replica_pairs(clones: DataFrame) -> DataFrame:
    return clones.select("source_asset_id", F.col("id").alias("replica_id"))


def copy_ocr(cat: dict, clones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Text boxes and search text of each replica."""
    pairs = _replica_pairs(clones)
    boxes = copy_child_rows(cat["asset_ocr"], pairs, new_id="id", label="ocr")
    search = copy_child_rows(cat["ocr_search"], pairs)
    return boxes, search


def copy_stream_metadata(cat: dict, clones: DataFrame) -> dict:
    """Video, audio and keyframe rows of each cloned video."""
    videos = clones.filter(F.col("type") == "VIDEO")
    pairs = _replica_pairs(videos)
    return {name: copy_child_rows(cat[name], pairs) for name in STREAM_TABLES}


def copy_edits(cat: dict, clones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edit history of each replica, and each replica's edited flag (true exactly when it has edits)."""
    pairs = _replica_pairs(clones)
    edits = copy_child_rows(cat["asset_edit"], pairs)
    edited = edits.select(F.col("assetId").alias("id")).distinct().withColumn("has_edit", F.lit(True))
    flags = clones.select("id").join(edited, "id", "left").select(
        "id", F.coalesce(F.col("has_edit"), F.lit(False)).alias("isEdited")
    )
    return edits, flags


def record_mappings(plan: DataFrame, now) -> DataFrame:
    """Lineage rows for every cloned and recovered asset, stamped with the first watermark."""
    rows = plan.filter(F.col("outcome").isin("clone", "recovered"))
    return rows.select(
        derived_id(F.lit("link"), F.col("asset_id"), F.col("target_user_id")).alias("id"),
        F.col("asset_id").alias("source_asset_id"), "target_asset_id", "source_user_id", "target_user_id",
        F.lit(now).cast("timestamp").alias("synced_at"),
    )


def skip_rows(plan: DataFrame, now) -> DataFrame:
    """Never-retry rows for duplicate and checksum-conflict outcomes (before merging)."""
    reason = F.when(F.col("outcome") == "duplicate", F.lit(REASON_DUPLICATE_FILENAME)).when(
        F.col("outcome") == "checksum_conflict", F.lit(REASON_DUPLICATE_CHECKSUM)
    )
    return plan.filter(F.col("outcome").isin("duplicate", "checksum_conflict")).select(
        F.col("asset_id").alias("source_asset_id"), "target_user_id", reason.alias("reason"),
        F.lit(now).cast("timestamp").alias("skipped_at"),
    )
