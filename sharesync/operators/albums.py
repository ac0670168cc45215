"""Album membership of replicas: new replicas, backfill of existing ones, and album touch times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .util import bounded_broadcast


def album_add_new(plan: DataFrame, memberships: DataFrame | None = None) -> DataFrame:
    """(albumId, assetId) for each cloned or recovered replica of a job that names an album.

    Pairs already in ``memberships`` are not listed again.
    """
    rows = plan.filter(F.col("outcome").isin("clone", "recovered") & F.col("album_id").isNotNull()).select(
        F.col("album_id").alias("albumId"), F.col("target_asset_id").alias("assetId")).distinct()
    if memberships is not None:
        rows = rows.join(memberships.select("albumId", "assetId"), ["albumId", "assetId"], "left_anti")
    return rows


def album_backfill(cat: dict, jobs: DataFrame, memberships: DataFrame | None = None) -> DataFrame:
    """Every existing replica of each album job's target tenant that the album lacks, trashed ones included."""
    album_jobs = bounded_broadcast(jobs.filter(F.col("album_id").isNotNull()).select(
        F.col("album_id").alias("albumId"), "target_user_id").distinct())
    ids = cat["media_asset"].select(F.col("id").alias("assetId"))
    replicas = cat["asset_link"].select("target_user_id", F.col("target_asset_id").alias("assetId")).join(
        ids, "assetId", "left_semi")
    rows = replicas.join(album_jobs, "target_user_id").select("albumId", "assetId").distinct()
    if memberships is not None:
        rows = rows.join(memberships.select("albumId", "assetId"), ["albumId", "assetId"], "left_anti")
    return rows


def touch_albums(added: DataFrame, now) -> DataFrame:
    """(albumId, updatedAt) for albums that gained at least one membership."""
    return added.select("albumId").distinct().withColumn("updatedAt", F.lit(now).cast("timestamp"))
