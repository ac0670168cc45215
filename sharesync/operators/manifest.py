"""The file operations of a cycle: which files to link for new rows, and which to remove with old ones.

Links and removals come from several tables, and the same path can be named by
more than one of them. All paths are normalised before they are compared, so
that ``/data//a`` and ``/data/a`` count as the one file that they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import inside_root, normalize_path, person_thumbnail_path
from ..session import cut_lineage
from .util import union_all


def settle_file_ops(links: DataFrame, unlinks: DataFrame, in_use: DataFrame) -> DataFrame:
    """One (op, source_path, path) for each file to link or remove.

    ``links`` holds source_path and path; of several sources for a path the lowest stays. ``unlinks`` and ``in_use`` hold
    path: a file is removed only if it lies under the upload root, no remaining row names it and no link reads or makes it.
    """
    links = links.select(normalize_path("source_path").alias("source_path"), normalize_path("path").alias("path"))
    links = cut_lineage(links.groupBy("path").agg(F.min("source_path").alias("source_path")))
    needed = in_use.filter("path is not null").select(normalize_path("path").alias("path")).union(
        links.select("path")).union(links.select(F.col("source_path").alias("path")))
    gone = cut_lineage(unlinks.filter(inside_root("path")).select(normalize_path("path").alias("path")).distinct())
    # All paths in use are many; only those that were to go matter.
    gone = gone.join(cut_lineage(needed.join(gone, "path", "left_semi").distinct()), "path", "left_anti")
    return links.select(F.lit("link").alias("op"), "source_path", "path").unionByName(
        gone.select(F.lit("unlink").alias("op"), F.lit(None).cast("string").alias("source_path"), "path"))


def mirror_thumbnails(cat: dict, created: DataFrame) -> DataFrame:
    """(source_path, path) of the thumbnail that each new mirror in ``created`` takes over from its canonical person."""
    sources = cat["face_person"].dropDuplicates(["id"]).select(F.col("id").alias("source_person_id"), F.col("thumbnailPath").alias("source_path"))
    made = created.select("source_person_id", "ownerId", "id").join(sources, "source_person_id")
    return made.select("source_path", person_thumbnail_path("source_path", "ownerId", "id").alias("path")).filter("path != ''")


def paths_in_use(cat: dict, assets: DataFrame | None = None, persons: DataFrame | None = None) -> DataFrame:
    """Paths that files and people name, without those of deleted ``assets`` (column id) and ``persons`` (column id)."""
    files, people = cat["media_file"].select(F.col("assetId").alias("id"), "path"), cat["face_person"].select("id", F.col("thumbnailPath").alias("path"))
    kept = [df if gone is None else df.join(gone, "id", "left_anti") for df, gone in ((files, assets), (people, persons))]
    return union_all(df.select("path") for df in kept)


def paths_of(cat: dict, assets: DataFrame, persons: DataFrame) -> DataFrame:
    """Paths of the files of ``assets`` (column id) and of the thumbnails of ``persons`` (column id)."""
    files = cat["media_file"].join(assets, F.col("assetId") == assets["id"], "left_semi").select("path")
    thumbs = cat["face_person"].join(persons, "id", "left_semi").select(F.col("thumbnailPath").alias("path")).filter("path != ''")
    return files.union(thumbs)
