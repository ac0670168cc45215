"""The sync cycle: validate, share new assets with their faces and people, albums,
refresh faces, propagate person metadata, clean up, and report counters.

Each phase sees the previous phase's writes.  These are kept beside the stored
tables in a ``WorkingCatalog``: only rows that were written or removed are stored
on the way, in the shared checkpoint folder, and counted while they are written.
The caller writes the new catalog once, and gets the changes that lead to it.
Phase one runs job waves in order so that later jobs see the replicas of earlier
ones, as sequential execution would.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import albums as AL
from ..operators import changes as CH
from ..operators import checks as CK
from ..operators import cleanup as CL
from ..operators import cloning as CLN
from ..operators import faces as FA
from ..operators import jobs as J
from ..operators import manifest as MF
from ..operators import persons as PE
from ..operators import selection as SEL
from ..operators.util import union_all
from ..operators.versions import WorkingCatalog, stored
from ..session import cut_lineage
from ..sources.catalog import faces as dedup_faces

COUNTERS = (
    "assets_synced", "assets_skipped_duplicate", "faces_synced", "persons_updated", "assets_cleaned",
    "faces_reassigned", "persons_cleaned", "album_assets_added", "stale_mappings_pruned",
)
PATHS = "source_path string, path string"
MANIFEST_SCHEMA = "op string, source_path string, target_path string"
QUARANTINE_SCHEMA = "asset_id string, target_user_id string, job_order int, job_name string, reason string"
DROPPED_SCHEMA = "file_id string, replica_id string, path string, reason string"


def _use_mirrors(cat: WorkingCatalog, decisions: DataFrame, created: DataFrame, used: DataFrame) -> DataFrame:
    """Write the mirrors of ``created`` that ``used`` (column id) names and the mappings they need, and repoint adopted mappings.

    Returns (source_path, path) of the thumbnails that the new mirrors take over.
    """
    needed, n = stored(created.join(used.distinct(), "id", "left_semi"))
    links = cat["person_link"]
    adopted = decisions.filter("action = 'adopted'").select(
        F.col("canonical_id").alias("source_person_id"), "target_user_id", F.col("target_person_id").alias("survivor")).distinct()
    repointed, m = stored(links.join(adopted, ["source_person_id", "target_user_id"]).withColumn("target_person_id", F.col("survivor")).select(*links.columns))
    if m:
        cat.write("person_link", repointed)
        cat.write("adopted_link", repointed.select(F.col("id").alias("link_id")))
    if n == 0:
        return needed.sparkSession.createDataFrame([], PATHS)
    new = cut_lineage(PE.mirror_links(cat, needed))
    replaced = cat["person_link"].join(new.select("source_person_id", "target_user_id"), ["source_person_id", "target_user_id"], "left_semi")
    cat.remove("person_link", replaced.select("id"))
    cat.write("person_link", new)
    thumbnails = MF.mirror_thumbnails(cat, needed)
    cat.write("face_person", needed.join(cat["face_person"].select("id"), "id", "left_anti"))
    return thumbnails


def copy_faces(cat: WorkingCatalog, links: DataFrame, now) -> tuple[DataFrame, int, DataFrame]:
    """Copy the faces that the replicas of ``links`` lack, with their people, vectors and covers.

    Returns the copies, their number and the thumbnails to link.
    """
    faces = dedup_faces(cat)
    decisions, created = PE.mirror_persons(cat, faces, pairs=PE.needed_person_pairs(cat, faces, links.select("source_asset_id", "target_user_id")))
    new, n = stored(FA.copy_faces(cat, faces, links, decisions).withColumn("updatedAt", F.lit(now).cast("timestamp")))
    if n == 0:
        return new, 0, new.sparkSession.createDataFrame([], PATHS)
    thumbnails = _use_mirrors(cat, decisions, created, new.select(F.col("personId").alias("id")))
    covers = FA.repair_cover_faces(cat, new, created.limit(0))
    people = cat["face_person"].join(covers.select(F.col("person_id").alias("id"), "new_face_id"), "id")
    cat.write_all({"media_face": new, "face_search": FA.copy_face_embeddings(cat, new),
                   "face_person": people.withColumn("faceAssetId", F.col("new_face_id"))})
    return new, n, thumbnails


def share_wave(cat: WorkingCatalog, jobs: DataFrame, now) -> dict:
    """Phase one for one wave of jobs: plan, clone with children, map, skip, then copy faces."""
    unsynced = SEL.unsynced_assets(cat, SEL.eligible_assets(cat, jobs))
    plan = SEL.share_plan(cat, SEL.share_plan_parts(cat, unsynced))
    outcomes = Counter({r.outcome: r["count"] for r in plan.groupBy("outcome").count().collect()})
    out = {"plan": plan, "outcomes": outcomes, "faces": 0, "skips": 0, "links": [], "dropped": []}
    if outcomes["duplicate"] + outcomes["checksum_conflict"]:
        merged = CH.insert_if_absent(cat["skip_list"], CLN.skip_rows(plan, now), ["source_asset_id", "target_user_id"])
        out["skips"] = cat.write("skip_list", merged.filter("inserted").drop("inserted"))
    if outcomes["clone"]:
        clones = cut_lineage(CLN.clones_with_sources(cat, plan))
        files, dropped = CLN.copy_asset_files(cat, clones)
        files = cut_lineage(files)
        boxes, search = CLN.copy_ocr(cat, clones)
        edits, flags = CLN.copy_edits(cat, clones)
        children = {
            "media_exif": CLN.copy_exif(cat, clones), "media_job_status": CLN.stamp_job_status(cat, clones, now),
            "smart_vector": CLN.copy_embeddings(cat, clones), "asset_ocr": boxes, "ocr_search": search, "asset_edit": edits,
            "media_file": files, "media_asset": clones.drop("isEdited").join(flags, "id"), **CLN.copy_stream_metadata(cat, clones),
        }
        cat.write_all(children)
        out["links"].append(files.select("source_path", "path"))
        out["dropped"].append(cut_lineage(dropped))
    if outcomes["clone"] + outcomes["recovered"]:
        mappings = cut_lineage(CLN.record_mappings(plan, now))
        cat.write("asset_link", mappings)
        links = mappings.select(F.col("id").alias("link_id"), "source_asset_id", "target_asset_id", "target_user_id")
        _, out["faces"], thumbnails = copy_faces(cat, links, now)
        out["links"].append(thumbnails)
    return out


def share_phase(cat: WorkingCatalog, jobs: DataFrame, now) -> list[dict]:
    """Phase one over all waves, in order."""
    waves = J.job_waves(jobs).select(F.col("job_name").alias("name"), "job_order", "wave")
    jobs = cut_lineage(jobs.join(waves, ["name", "job_order"]))
    numbers = sorted(r.wave for r in jobs.select("wave").distinct().collect())
    return [share_wave(cat, jobs.filter(F.col("wave") == n).drop("wave"), now) for n in numbers]


def album_phase(cat: WorkingCatalog, jobs: DataFrame, plans: list[DataFrame], now) -> int:
    """Add new and missing replicas to their jobs' albums; returns how many."""
    parts = [AL.album_backfill(cat, jobs, cat["album_asset"]), *[AL.album_add_new(p, cat["album_asset"]) for p in plans]]
    added, n = stored(union_all(parts).distinct())
    if n:
        cat.write("album_asset", added)
        touched = AL.touch_albums(added, now).select(F.col("albumId").alias("id"), "updatedAt")
        cat.write("album", cat["album"].drop("updatedAt").join(touched, "id"))
    return n


def face_phase(cat: WorkingCatalog, now) -> tuple[int, DataFrame]:
    """Phase two: copy faces edited since each mapping's watermark, then advance the watermarks of those that gained one."""
    changed, n = stored(FA.changed_face_pairs(cat, dedup_faces(cat)).select("link_id", "source_asset_id", "target_asset_id", "target_user_id"))
    if n == 0:
        return 0, changed.sparkSession.createDataFrame([], PATHS)
    faces, n, thumbnails = copy_faces(cat, changed, now)
    if n:
        rows = cat["asset_link"].join(faces.select(F.col("link_id").alias("id")).distinct(), "id", "left_semi")
        cat.write("asset_link", rows.withColumn("synced_at", F.lit(now).cast("timestamp")))
    return n, thumbnails


def person_phase(cat: WorkingCatalog) -> tuple[int, DataFrame]:
    """Phase three: names, hidden flags and missing thumbnails, one hop."""
    changes, n = stored(PE.person_metadata_changes(cat))
    thumbnails = cut_lineage(PE.backfill_person_thumbnails(cat).select("source_path", F.col("new_path").alias("path")))
    if n:
        new = changes.groupBy(F.col("person_id").alias("id")).agg(*[
            F.max(F.when(F.col("field") == c, F.struct("new_value"))).alias(f"new_{c}") for c in ("name", "isHidden", "thumbnailPath")])
        rows = cat["face_person"].join(new, "id")
        for c in ("name", "isHidden", "thumbnailPath"):
            rows = rows.withColumn(c, F.when(F.col(f"new_{c}").isNull(), F.col(c)).otherwise(F.col(f"new_{c}.new_value").cast(rows.schema[c].dataType)))
        cat.write("face_person", rows)
    return n, thumbnails


def repair_mappings(cat: WorkingCatalog) -> None:
    """Point mappings whose mirror is gone at the tenant's own person that took its place, or drop them if there is none."""
    people, n = stored(PE.broken_links(cat).select("source_person_id").distinct())
    if n == 0:
        return
    found = cut_lineage(PE.adopt_surviving_persons(cat, PE.face_box_matches(cat, dedup_faces(cat), people)))
    adopted = found.filter("action = 'adopt'").select(F.col("link_id").alias("id"), "new_target_person_id")
    rows = cat["person_link"].join(adopted, "id").withColumn("target_person_id", F.col("new_target_person_id"))
    cat.write_all({"person_link": rows, "adopted_link": adopted.select(F.col("id").alias("link_id"))})
    dropped = found.filter("action = 'delete'").select("link_id")
    cat.remove("person_link", dropped)
    cat.remove("adopted_link", dropped)


def deletion_phase(cat: WorkingCatalog) -> tuple[dict[str, int], DataFrame, DataFrame]:
    """Phase four: stale mappings, deleted sources with their cascade, face reassignment, orphan mirrors.

    Each step runs on the previous step's result.  Returns the counters, the paths
    of files that lost their row, and the thumbnails to link.
    """
    stale = cat.remove("asset_link", CL.prune_stale_mappings(cat).select("link_id"))
    before = dict(cat)
    gone, n = stored(CL.deleted_source_replicas(cat).select(F.col("target_asset_id").alias("id")))
    if n:
        n = CL.carry_out(cat, cut_lineage(CL.cascade(cat, "media_asset", gone)))["media_asset"]
    faces = cat["media_face"]  # copies of a row lead to the same decisions, and only rows that change are written, once
    matches = PE.face_box_matches(cat, faces)
    decisions, created = PE.mirror_persons(cat, faces, matches)
    reassigned, moved = stored(FA.reassign_faces(cat, faces, decisions, matches))
    thumbnails = gone.sparkSession.createDataFrame([], PATHS)
    if moved:
        thumbnails = _use_mirrors(cat, decisions, created, reassigned.select(F.col("new_person_id").alias("id")))
        rows = faces.join(reassigned.select(F.col("target_face_id").alias("id"), "new_person_id"), "id").dropDuplicates(["id"])
        cat.write("media_face", rows.withColumn("personId", F.col("new_person_id")))
    orphans, cleaned = stored(CL.delete_orphan_persons(cat).select(F.col("person_id").alias("id")))
    if cleaned:
        CL.carry_out(cat, cut_lineage(CL.cascade(cat, "face_person", orphans)))
    pruned = cut_lineage(CL.prune_person_mappings(cat, orphans.withColumnRenamed("id", "person_id")).select("link_id"))
    if cat.remove("person_link", pruned):
        cat.remove("adopted_link", cat["adopted_link"].join(pruned, "link_id", "left_semi"))
    counters = {"stale_mappings_pruned": stale, "assets_cleaned": n, "faces_reassigned": moved, "persons_cleaned": cleaned}
    return counters, MF.paths_of(before, gone, orphans), thumbnails


def _frame(spark: SparkSession, values: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(values.items()), "counter string, value bigint")


def sync_cycle(spark: SparkSession, catalog: dict, now, drift: DataFrame | None = None) -> dict:
    """Run one full cycle on ``catalog``.

    Returns catalog (the new tables), changes (for each changed table, what turns the old one into the
    new one), stats (the nine counters), skips (new skip rows), manifest (files to link and unlink), quarantine (assets
    that could not be shared) and dropped_files (derived files left out), both with a reason.

    The tables and jobs are validated first; ``drift`` is the ``schema_drift`` of the stored tables.
    If the cycle may not run, ``ran`` is False, the catalog stays as it is, and the counters
    are the violations that each check found.
    """
    cat = WorkingCatalog(catalog)
    checks = cut_lineage(CK.startup_validation(CK.catalog_drift(spark, cat) if drift is None else drift, CK.job_checks(cat)))
    out = {"quarantine": spark.createDataFrame([], QUARANTINE_SCHEMA), "dropped_files": spark.createDataFrame([], DROPPED_SCHEMA)}
    if not checks.first()["may_run"]:
        return out | {"catalog": dict(catalog), "changes": {}, "ran": False, "skips": 0, "manifest": spark.createDataFrame([], MANIFEST_SCHEMA),
                      "stats": checks.select(F.col("check_name").alias("counter"), F.col("violations").alias("value"))}
    jobs = cut_lineage(J.runnable_jobs(cat["share_job"], cat["account"]))
    waves = share_phase(cat, jobs, now)
    outcomes = sum((w["outcomes"] for w in waves), Counter())
    added = album_phase(cat, jobs, [w["plan"] for w in waves], now)
    refreshed, new_thumbnails = face_phase(cat, now)
    persons, backfilled = person_phase(cat)
    repair_mappings(cat)
    cleanup, unlinked, late_thumbnails = deletion_phase(cat)
    counters = dict.fromkeys(COUNTERS, 0) | cleanup | {
        "assets_synced": outcomes["clone"] + outcomes["recovered"], "assets_skipped_duplicate": outcomes["duplicate"],
        "faces_synced": refreshed + sum(w["faces"] for w in waves), "persons_updated": persons, "album_assets_added": added}
    links = union_all([new_thumbnails, backfilled, late_thumbnails, *[f for w in waves for f in w["links"]]])
    manifest = MF.settle_file_ops(links, unlinked, MF.paths_in_use(cat)).withColumnRenamed("path", "target_path")
    held = ("path_escape", "target_already_mapped")
    for w in waves:
        out["quarantine"] = out["quarantine"].unionByName(w["plan"].filter(F.col("outcome").isin(*held)).select(
            "asset_id", "target_user_id", "job_order", "job_name", F.col("outcome").alias("reason")))
        for dropped in w["dropped"]:
            out["dropped_files"] = out["dropped_files"].unionByName(dropped.select("file_id", "replica_id", "path", "reason"))
    return out | {"catalog": dict(cat), "changes": cat.changes(), "ran": True, "skips": sum(w["skips"] for w in waves),
                  "manifest": cut_lineage(manifest), "stats": _frame(spark, counters)}


def settle(cat: dict, before: dict | None = None) -> dict:
    """Materialise the tables of a catalog that changed since ``before`` (all when not given)."""
    return {k: (v if before is not None and before.get(k) is v else cut_lineage(v)) for k, v in cat.items()}


def cycle_changes(result: dict) -> int:
    """Total of the counters plus new skip rows: zero means the cycle changed nothing."""
    return int(result["stats"].agg(F.sum("value")).first()[0] or 0) + result["skips"]


def _fingerprint(cat: dict) -> tuple:
    """Equal for catalogs with equal rows, whatever their order."""
    scalars = {k: [F.col(f.name).cast("string") for f in v.schema] for k, v in cat.items()}
    return tuple(tuple(v.agg(F.count("*"), F.sum(F.xxhash64(*scalars[k]).cast("decimal(38,0)"))).first()) for k, v in sorted(cat.items()))


def run_until_converged(spark: SparkSession, catalog: dict, now) -> tuple[dict, int, bool]:
    """Run cycles until one changes nothing, an earlier state comes back, or validation refuses one.

    Returns (catalog, cycles run, converged).
    """
    cat, seen = settle(catalog), set()
    while True:
        result = sync_cycle(spark, cat, now)
        if not result["ran"]:
            return cat, len(seen), False
        cat = settle(result["catalog"], cat)
        if cycle_changes(result) == 0:
            return cat, len(seen) + 1, True
        state = _fingerprint(cat)
        if state in seen:
            return cat, len(seen) + 1, False
        seen.add(state)

