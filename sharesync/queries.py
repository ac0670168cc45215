"""Named jobs over a catalog folder: each takes ``(spark, location)`` and returns a DataFrame.

``location`` is a folder holding one ``<table>.parquet`` per catalog table.  These
are the entry points a scheduler or notebook calls; the operators they compose
live in ``sharesync.operators``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import albums as AL
from .operators import audit as AU
from .operators import changes as CH
from .operators import cleanup as CL
from .operators import cloning as CLN
from .operators import coverage as CO
from .operators import faces as FA
from .operators import persons as PE
from .operators import reports as RP
from .sources.catalog import faces as _faces, present_tables, read_columns
from .operators import jobs as J
from .operators import keys as K
from .operators import selection as SEL
from .session import configure, cut_lineage
from .sources.catalog import read_catalog, scan_report
from .functions.paths import path_escapes, remap_asset_path

# The fixed clock used when a job is run as a report: all rows written by one
# cycle carry the same "now", so recomputation gives the same rows.
REPORT_NOW = datetime(2027, 1, 1, 0, 0, 0, tzinfo=timezone.utc)


def _cat(spark: SparkSession, location: str) -> dict:
    configure(spark)
    return read_catalog(spark, location)


def scan_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Rows stored and rows kept (identical rows once) for each catalog table."""
    return scan_report(_cat(spark, location))


def validate_jobs(spark: SparkSession, location: str) -> DataFrame:
    """Each reason a configured share job may not run."""
    cat = _cat(spark, location)
    return J.job_violations(cat["share_job"], cat["account"])


def job_waves(spark: SparkSession, location: str) -> DataFrame:
    """Runnable jobs grouped into waves that keep job-order semantics."""
    cat = _cat(spark, location)
    return J.job_waves(J.runnable_jobs(cat["share_job"], cat["account"]))


def capture_match_keys(spark: SparkSession, location: str) -> DataFrame:
    """Stem, capture date and local second of every asset."""
    return K.capture_match_keys(_cat(spark, location))


def remap_file_paths(spark: SparkSession, location: str) -> DataFrame:
    """Derived-file paths re-keyed to each mapping's replica."""
    return K.remap_file_paths(_cat(spark, location))


def person_thumbnail_paths(spark: SparkSession, location: str) -> DataFrame:
    """Mirror thumbnail paths built from each person link's origin thumbnail."""
    return K.person_thumbnail_paths(_cat(spark, location))


def path_containment(spark: SparkSession, location: str) -> DataFrame:
    """File and thumbnail paths checked against the upload root."""
    return K.path_containment(_cat(spark, location))


def eligible_assets(spark: SparkSession, location: str) -> DataFrame:
    """Live, fully processed source assets under each runnable job's prefix."""
    e = SEL.eligible_assets(_cat(spark, location))
    return e.select("job_order", "job_name", "asset_id", "source_user_id", "target_user_id")


def unsynced_assets(spark: SparkSession, location: str) -> DataFrame:
    """Eligible assets each target tenant still lacks, claimed by the first job."""
    u = SEL.unsynced_assets(_cat(spark, location))
    return u.select("job_order", "job_name", "asset_id", "target_user_id")


def share_backlog_paths(spark: SparkSession, location: str) -> DataFrame:
    """Which assets each job still needs to share, and where each will go."""
    u = SEL.unsynced_assets(_cat(spark, location))
    return u.select("job_order", "job_name", "asset_id", "target_user_id", "target_path")


def remap_asset_paths(spark: SparkSession, location: str) -> DataFrame:
    """Target path of every eligible (job, asset) pair, flagging escapes."""
    e = SEL.eligible_assets(_cat(spark, location))
    return e.select(
        "job_order", "job_name", "asset_id",
        remap_asset_path("originalPath", "source_path_prefix", "target_path_prefix").alias("target_path"),
        path_escapes("originalPath", "source_path_prefix", "target_path_prefix").alias("escapes"),
    )


def ingest_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Candidates the target tenant already holds as its own photo."""
    return SEL.ingest_duplicates(_cat(spark, location))


def recover_mappings(spark: SparkSession, location: str) -> DataFrame:
    """Candidates whose replica already sits at the target path."""
    return SEL.recover_mappings(_cat(spark, location))


def checksum_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Candidates whose copy would repeat an (owner, library, checksum) triple."""
    return SEL.checksum_conflicts(_cat(spark, location))


def quarantine_assets(spark: SparkSession, location: str) -> DataFrame:
    """Candidates set aside with a reason and retried next cycle."""
    return SEL.quarantine_assets(_cat(spark, location))


def share_plan(spark: SparkSession, location: str) -> DataFrame:
    """One outcome per candidate asset of each job."""
    return SEL.share_plan(_cat(spark, location)).select(*SEL.PLAN_COLUMNS)


def _plan(cat: dict) -> DataFrame:
    return SEL.share_plan(cat)


def _clones(cat: dict) -> DataFrame:
    return CLN.clones_with_sources(cat, _plan(cat))


def derive_replica_ids(spark: SparkSession, location: str) -> DataFrame:
    """Deterministic replica id of every planned clone."""
    p = _plan(_cat(spark, location))
    return p.filter(F.col("outcome") == "clone").select("asset_id", "target_user_id", F.col("target_asset_id").alias("replica_id"))


def clone_assets(spark: SparkSession, location: str) -> DataFrame:
    """Replica asset rows for every planned clone."""
    cat = _cat(spark, location)
    return CLN.clone_assets(cat, _plan(cat))


def copy_exif(spark: SparkSession, location: str) -> DataFrame:
    """Metadata rows of the replicas."""
    cat = _cat(spark, location)
    return CLN.copy_exif(cat, _clones(cat))


def copy_asset_files(spark: SparkSession, location: str) -> DataFrame:
    """Re-keyed derived-file rows of the replicas, with the source path to link from."""
    cat = _cat(spark, location)
    kept, _ = CLN.copy_asset_files(cat, _clones(cat))
    return kept


def stamp_job_status(spark: SparkSession, location: str) -> DataFrame:
    """Processing stamps of the replicas."""
    cat = _cat(spark, location)
    return CLN.stamp_job_status(cat, _clones(cat), REPORT_NOW)


def copy_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Image embeddings of the replicas."""
    cat = _cat(spark, location)
    return CLN.copy_embeddings(cat, _clones(cat))


def record_mappings(spark: SparkSession, location: str) -> DataFrame:
    """Lineage rows of cloned and recovered assets."""
    return CLN.record_mappings(_plan(_cat(spark, location)), REPORT_NOW)


def record_skips(spark: SparkSession, location: str) -> DataFrame:
    """New never-retry rows for duplicates and checksum conflicts."""
    cat = _cat(spark, location)
    merged = CH.insert_if_absent(cat["skip_list"], CLN.skip_rows(_plan(cat), REPORT_NOW),
                                 ["source_asset_id", "target_user_id"])
    return merged.filter(F.col("inserted")).drop("inserted")


def insert_if_absent(spark: SparkSession, location: str) -> DataFrame:
    """The skip list merged with this cycle's skips; an existing row always wins."""
    cat = _cat(spark, location)
    return CH.insert_if_absent(cat["skip_list"], CLN.skip_rows(_plan(cat), REPORT_NOW),
                               ["source_asset_id", "target_user_id"])


def copy_ocr(spark: SparkSession, location: str) -> DataFrame:
    """Per replica: text boxes and search rows copied from its source."""
    cat = _cat(spark, location)
    clones = _clones(cat)
    boxes, search = CLN.copy_ocr(cat, clones)
    nb = boxes.groupBy(F.col("assetId").alias("id")).agg(F.count(F.lit(1)).alias("boxes"))
    ns = search.groupBy(F.col("assetId").alias("id")).agg(F.count(F.lit(1)).alias("search_rows"))
    return clones.select("id", "source_asset_id").join(nb, "id", "left").join(ns, "id", "left").select(
        F.col("id").alias("replica_id"), "source_asset_id",
        F.coalesce("boxes", F.lit(0)).cast("bigint").alias("boxes"),
        F.coalesce("search_rows", F.lit(0)).cast("bigint").alias("search_rows"))


def copy_stream_metadata(spark: SparkSession, location: str) -> DataFrame:
    """Per cloned video: video, audio and keyframe rows copied from its source."""
    cat = _cat(spark, location)
    clones = _clones(cat)
    copied = CLN.copy_stream_metadata(cat, clones)
    out = clones.filter(F.col("type") == "VIDEO").select(F.col("id"), "source_asset_id")
    for name, df in copied.items():
        out = out.join(df.groupBy(F.col("assetId").alias("id")).agg(F.count(F.lit(1)).alias(name)), "id", "left")
    return out.select(F.col("id").alias("replica_id"), "source_asset_id",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n + "_rows") for n in copied])


def copy_edits(spark: SparkSession, location: str) -> DataFrame:
    """Per replica: edit rows copied and the resulting edited flag."""
    cat = _cat(spark, location)
    clones = _clones(cat)
    edits, flags = CLN.copy_edits(cat, clones)
    n = edits.groupBy(F.col("assetId").alias("id")).agg(F.count(F.lit(1)).alias("edits"))
    return flags.join(n, "id", "left").select(F.col("id").alias("replica_id"),
                                              F.coalesce("edits", F.lit(0)).cast("bigint").alias("edits"), "isEdited")


# --- faces and persons -----------------------------------------------------

def face_box_matches(spark: SparkSession, location: str) -> DataFrame:
    """Live source and replica faces paired by identical box."""
    cat = _cat(spark, location)
    return PE.face_box_matches(cat, _faces(cat)).select(
        "link_id", "source_face_id", "target_face_id", "source_person_id", "target_person_id")


def resolve_canonical_persons(spark: SparkSession, location: str) -> DataFrame:
    """Every person's canonical origin across tenants."""
    return PE.resolve_canonical_persons(_cat(spark, location))


def mirror_chain_depths(spark: SparkSession, location: str) -> DataFrame:
    """Link count from each mirror to its origin, and whether its walk meets a cycle."""
    return PE.mirror_chain_depths(_cat(spark, location))


def adopt_surviving_persons(spark: SparkSession, location: str) -> DataFrame:
    """Person links whose mirror is gone: adopt the tenant's survivor or drop."""
    cat = _cat(spark, location)
    return PE.adopt_surviving_persons(cat, PE.face_box_matches(cat, _faces(cat)))


def mirror_persons(spark: SparkSession, location: str) -> DataFrame:
    """Each needed (person, tenant)'s own version of the person."""
    cat = _cat(spark, location)
    d, _ = PE.mirror_persons(cat, _faces(cat))
    return d


def copy_faces(spark: SparkSession, location: str) -> DataFrame:
    """Source boxes each replica lacks, copied with the tenant's version of the person."""
    cat = _cat(spark, location)
    return FA.copy_faces(cat, _faces(cat)).drop("link_id")


def copy_face_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Per copied face: whether a source face vector exists and was copied."""
    cat = _cat(spark, location)
    new = FA.copy_faces(cat, _faces(cat))
    emb = FA.copy_face_embeddings(cat, new).select(F.col("faceId").alias("id"), F.lit(True).alias("has"))
    return new.select("id", "source_face_id").join(emb, "id", "left").select(
        F.col("id").alias("face_id"), "source_face_id", F.coalesce("has", F.lit(False)).alias("embedding_copied"))


def repair_cover_faces(spark: SparkSession, location: str) -> DataFrame:
    """Persons that take a copied face as their cover."""
    cat = _cat(spark, location)
    f = _faces(cat)
    d, created = PE.mirror_persons(cat, f)
    return FA.repair_cover_faces(cat, FA.copy_faces(cat, f, decisions=d), created)


def changed_face_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Mappings whose source gained or changed a live face after the high-water mark."""
    cat = _cat(spark, location)
    return FA.changed_face_pairs(cat, _faces(cat)).select(
        "link_id", "source_asset_id", "target_asset_id", "target_user_id", "changed_faces")


def advance_watermarks(spark: SparkSession, location: str) -> DataFrame:
    """Mappings whose high-water mark moves to now because the face pass added a face."""
    cat = _cat(spark, location)
    r, _ = FA.face_refresh(cat, _faces(cat), REPORT_NOW)
    return r.filter(F.col("faces_added") > 0).select("link_id", "old_synced_at", "synced_at")


def face_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Phase two: faces added per changed mapping and its new watermark."""
    cat = _cat(spark, location)
    r, _ = FA.face_refresh(cat, _faces(cat), REPORT_NOW)
    return r.select("link_id", "faces_added", "synced_at")


def reassign_faces(spark: SparkSession, location: str) -> DataFrame:
    """Replica faces whose person no longer matches the tenant's version of the source person."""
    cat = _cat(spark, location)
    return FA.reassign_faces(cat, _faces(cat))


def sync_person_names(spark: SparkSession, location: str) -> DataFrame:
    """Mirrors whose name changes to their origin's, one hop."""
    return PE.sync_person_field(_cat(spark, location), "name").select(
        "person_id", F.col("old").alias("old_name"), F.col("new").alias("new_name"))


def sync_person_visibility(spark: SparkSession, location: str) -> DataFrame:
    """Mirrors whose hidden flag changes to their origin's, one hop."""
    return PE.sync_person_field(_cat(spark, location), "isHidden").select(
        "person_id", F.col("old").alias("old_hidden"), F.col("new").alias("new_hidden"))


def backfill_person_thumbnails(spark: SparkSession, location: str) -> DataFrame:
    """Mirrors without a thumbnail that get one from their origin."""
    return PE.backfill_person_thumbnails(_cat(spark, location)).select("person_id", "source_path", "new_path")


def person_metadata_sync(spark: SparkSession, location: str) -> DataFrame:
    """Phase three: every (person, field) change of names, hidden flags and thumbnails."""
    return PE.person_metadata_changes(_cat(spark, location))


def person_value_convergence(spark: SparkSession, location: str) -> DataFrame:
    """Settled name and hidden flag of every linked person after repeated propagation."""
    return PE.person_value_convergence(_cat(spark, location))


def update_if_changed(spark: SparkSession, location: str) -> DataFrame:
    """The person table after applying phase-three changes, flagging rows really changed."""
    cat = _cat(spark, location)
    ch = PE.person_metadata_changes(cat)
    updates = {
        "name": ch.filter(F.col("field") == "name").select(F.col("person_id").alias("id"), F.col("new_value").alias("value")),
        "isHidden": ch.filter(F.col("field") == "isHidden").select(
            F.col("person_id").alias("id"), F.col("new_value").cast("boolean").alias("value")),
        "thumbnailPath": ch.filter(F.col("field") == "thumbnailPath").select(
            F.col("person_id").alias("id"), F.col("new_value").alias("value")),
    }
    return CH.update_if_changed(cat["face_person"], updates, "id")


# --- lineage, albums, cleanup ----------------------------------------------

def asset_lineage_roots(spark: SparkSession, location: str) -> DataFrame:
    """The original upload each replica derives from, through chains of shares."""
    from .operators.graph import first_next, walk

    links = _cat(spark, location)["asset_link"]
    nxt = first_next(links, "target_asset_id", "source_asset_id", "id")
    starts = links.select(F.col("target_asset_id").alias("start")).distinct()
    w = walk(starts, nxt)
    return w.select(F.col("start").alias("asset_id"), F.col("last").alias("root_asset_id"), "depth")


def album_add_new(spark: SparkSession, location: str) -> DataFrame:
    """Album memberships for new replicas of jobs that name an album."""
    return AL.album_add_new(_plan(_cat(spark, location)))


def album_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Existing replicas missing from their job's album."""
    cat = _cat(spark, location)
    return AL.album_backfill(cat, J.runnable_jobs(cat["share_job"], cat["account"]), cat["album_asset"])


def touch_albums(spark: SparkSession, location: str) -> DataFrame:
    """Albums that gain a membership this cycle, with their new update time."""
    cat = _cat(spark, location)
    jobs = J.runnable_jobs(cat["share_job"], cat["account"])
    added = AL.album_add_new(_plan(cat), cat["album_asset"]).unionByName(AL.album_backfill(cat, jobs, cat["album_asset"]))
    return AL.touch_albums(added, REPORT_NOW)


def prune_stale_mappings(spark: SparkSession, location: str) -> DataFrame:
    """Mappings whose replica row is gone."""
    return CL.prune_stale_mappings(_cat(spark, location))


def delete_returning(spark: SparkSession, location: str) -> DataFrame:
    """The mapping table with stale mappings flagged as deleted."""
    cat = _cat(spark, location)
    return CH.delete_returning(cat["asset_link"], CL.prune_stale_mappings(cat).select(F.col("link_id").alias("id")), "id")


def deleted_source_replicas(spark: SparkSession, location: str) -> DataFrame:
    """Replicas whose source was trashed or removed."""
    return CL.deleted_source_replicas(_cat(spark, location))


def cascade_delete_assets(spark: SparkSession, location: str) -> DataFrame:
    """Every row and file removed by hard-deleting the replicas of deleted sources."""
    cat = _cat(spark, location)
    gone = CL.deleted_source_replicas(cat).select(F.col("target_asset_id").alias("id"))
    return CL.cascade_delete_assets(cat, gone)


def delete_orphan_persons(spark: SparkSession, location: str) -> DataFrame:
    """Mirrors whose origin is gone and that have no live face."""
    return CL.delete_orphan_persons(_cat(spark, location))


def prune_person_mappings(spark: SparkSession, location: str) -> DataFrame:
    """Person mappings whose origin is gone, after orphan mirrors are removed."""
    return CL.prune_person_mappings(_cat(spark, location))


# --- audits, purges, reports -----------------------------------------------

def audit_duplicates_by_date(spark: SparkSession, location: str) -> DataFrame:
    """Replicas duplicating another asset of their tenant by stem and capture date."""
    return AU.audit_duplicates(_cat(spark, location), "date")


def audit_duplicates_by_time(spark: SparkSession, location: str) -> DataFrame:
    """Replicas duplicating another asset of their tenant by stem and local capture second."""
    return AU.audit_duplicates(_cat(spark, location), "second")


def remove_synced_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Replicas removed as duplicates, with the skip row that keeps them from returning."""
    rows, _ = AU.remove_synced_duplicates(_cat(spark, location), REPORT_NOW)
    return rows


PURGE_EMAIL_PREFIX = "kasandre@"


def purge_tenant(spark: SparkSession, location: str, email_prefix: str = PURGE_EMAIL_PREFIX) -> DataFrame:
    """Rows removed when undoing everything the sync created for one tenant."""
    cat = _cat(spark, location)
    report, _ = AU.purge_tenant(cat, AU.tenant_ids(cat["account"], email_prefix))
    return report


def reset_replicas(spark: SparkSession, location: str) -> DataFrame:
    """Rows removed when undoing all sharing."""
    report, _ = AU.reset_replicas(_cat(spark, location))
    return report


def tenant_summary(spark: SparkSession, location: str) -> DataFrame:
    """Tenants receiving shares with their replica and mirror counts."""
    return RP.tenant_summary(_cat(spark, location))


def tenant_verification(spark: SparkSession, location: str, email_prefix: str = PURGE_EMAIL_PREFIX) -> DataFrame:
    """One tenant's synced state as metrics."""
    cat = _cat(spark, location)
    return RP.tenant_verification(cat, AU.tenant_ids(cat["account"], email_prefix))


def pending_share_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Per job: eligible, pending and per-outcome counts."""
    cat = _cat(spark, location)
    jobs = J.runnable_jobs(cat["share_job"], cat["account"])
    e = cut_lineage(SEL.eligible_assets(cat, jobs))
    u = SEL.unsynced_assets(cat, e)
    plan = SEL.share_plan(cat, SEL.share_plan_parts(cat, u))
    return RP.pending_share_backlog(jobs, e, plan)


# --- checks ----------------------------------------------------------------


# --- the cycle ---------------------------------------------------------------


def cycle_stats(spark: SparkSession, location: str) -> DataFrame:
    """The nine counters of one cycle, one row with a column per counter."""
    from .plans.cycle import COUNTERS, sync_cycle as run

    stats = run(spark, _cat(spark, location), REPORT_NOW)["stats"]
    return stats.groupBy().pivot("counter", list(COUNTERS)).agg(F.first("value")).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS])


def cycle_change_set(spark: SparkSession, location: str) -> DataFrame:
    """Every row that one cycle inserts, updates or deletes, with the names of the columns it changes."""
    from .operators.util import union_all
    from .plans.cycle import sync_cycle as run

    changes = run(spark, _cat(spark, location), REPORT_NOW)["changes"]
    parts = [df.select(F.lit(table).alias("table_name"), "row_key", "operation", "changed") for table, df in sorted(changes.items())]
    return union_all(parts) if parts else spark.createDataFrame([], "table_name string, row_key string, operation string, changed array<string>")


def cycle_file_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Every file that a cycle on the catalog as it stands would link or remove."""
    from .operators import manifest as MF

    cat = _cat(spark, location)
    files, _ = CLN.copy_asset_files(cat, _clones(cat))
    thumbs = PE.backfill_person_thumbnails(cat).select("source_path", F.col("new_path").alias("path"))
    # Faces that are stored twice name the same people, and each person counts once.
    mirrors = MF.mirror_thumbnails(cat, PE.mirror_persons(cat, cat["media_face"])[1])
    assets = cut_lineage(CL.deleted_source_replicas(cat).select(F.col("target_asset_id").alias("id")).distinct())
    persons = cut_lineage(CL.delete_orphan_persons(cat).select(F.col("person_id").alias("id")))
    return MF.settle_file_ops(files.select("source_path", "path").union(thumbs).union(mirrors), MF.paths_of(cat, assets, persons),
                              MF.paths_in_use(cat, assets, persons))


def uncovered_replicas(spark: SparkSession, location: str) -> DataFrame:
    """Replicas that no current share job explains."""
    return CO.uncovered_replicas(_cat(spark, location))


def share_problem_report(spark: SparkSession, location: str) -> DataFrame:
    """Assets and derived files that a cycle can't share, with the reason."""
    cat = _cat(spark, location)
    return CO.share_problems(cat, _plan(cat))


def purge_resync_preview(spark: SparkSession, location: str, email_prefix: str = PURGE_EMAIL_PREFIX) -> DataFrame:
    """Which of a tenant's replicas the next cycle would bring back after a purge."""
    cat = _cat(spark, location)
    return CO.purge_preview(cat, AU.tenant_ids(cat["account"], email_prefix))


def deletion_cleanup(spark: SparkSession, location: str) -> DataFrame:
    """Phase four alone: one count per cleanup step."""
    from .operators.versions import WorkingCatalog
    from .plans.cycle import deletion_phase

    counters, _, _ = deletion_phase(WorkingCatalog(_cat(spark, location)))
    return spark.createDataFrame(list(counters.items()), "counter string, value bigint")


def cycle_convergence(spark: SparkSession, location: str) -> DataFrame:
    """Cycles run until nothing changes; the settled catalog's row count per table."""
    from .plans.cycle import run_until_converged

    cat, cycles, converged = run_until_converged(spark, _cat(spark, location), REPORT_NOW)
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in cat.items()]
    from .operators.util import union_all

    return union_all(parts).select("table_name", "rows", F.lit(cycles).alias("cycles"), F.lit(converged).alias("converged"))


# --- streams ---------------------------------------------------------------

def face_change_stream(spark: SparkSession, location: str) -> DataFrame:
    """Face edits read as a stream; per mapping, live faces changed after its watermark."""
    from .session import scratch_path
    from .streaming.faces import face_change_result, start_face_change_stream

    cat = _cat(spark, location)
    state = scratch_path(spark, "face-change-stream")
    q = start_face_change_stream(spark, f"{location}/media_face.parquet", cat["asset_link"], state)
    q.awaitTermination()
    return face_change_result(spark, state)


def asset_arrival_stream(spark: SparkSession, location: str) -> DataFrame:
    """Asset rows read as a stream; each job's assets still to share with their target paths."""
    from .session import scratch_path
    from .streaming.assets import asset_arrival_result, start_asset_arrival_stream

    cat = _cat(spark, location)
    jobs = J.runnable_jobs(cat["share_job"], cat["account"]).cache()
    state = scratch_path(spark, "asset-arrival-stream")
    q = start_asset_arrival_stream(spark, f"{location}/media_asset.parquet", cat, jobs, state)
    q.awaitTermination()
    return asset_arrival_result(spark, state)


def apply_file_ops(spark: SparkSession, location: str, root: str = "/data") -> DataFrame:
    """Link the files of new replicas and the missing thumbnails of mirrors under ``root``: per-file outcomes."""
    from .operators.files import apply_file_ops as run

    cat = _cat(spark, location)
    files, _ = CLN.copy_asset_files(cat, _clones(cat))
    thumbs = PE.backfill_person_thumbnails(cat).select(
        F.lit("link").alias("op"), "source_path", F.col("new_path").alias("target_path"))
    manifest = CLN.link_manifest(files).unionByName(thumbs)
    return run(manifest, root)


def sync_stream(spark: SparkSession, location: str) -> DataFrame:
    """A sync cycle per micro-batch of asset changes; per-batch counters.

    The catalog is first stored as version 0 under the shared checkpoint folder;
    the asset table is then read as the change stream.
    """
    from .session import scratch_path
    from .sources.snapshots import write_snapshot
    from .streaming.cycle import start_sync_stream, stream_stats

    cat = _cat(spark, location)
    root = scratch_path(spark, "sync-stream")
    write_snapshot(cat, root, 0)
    start_sync_stream(spark, f"{location}/media_asset.parquet", root).awaitTermination()
    return stream_stats(spark, root)


def sync_restart_replay(spark: SparkSession, location: str) -> DataFrame:
    """Run the stream over the remains of an interrupted batch, then replay the batch: the committed catalog must not change.

    Returns (table_name, rows_before, rows_after, replayed) for the latest version.
    """
    from .session import scratch_path
    from .sources.snapshots import latest_version, version_path, write_snapshot
    from .streaming.cycle import run_batch, snapshot_counts, start_sync_stream

    cat = _cat(spark, location)
    root = scratch_path(spark, "sync-replay")
    write_snapshot(cat, root, 0)
    # What a batch leaves that stopped while writing its version: a table, and no marker.
    cat["asset_link"].write.parquet(f"{version_path(root, 1)}/asset_link.parquet")
    start_sync_stream(spark, f"{location}/media_asset.parquet", root).awaitTermination()
    v = latest_version(spark, root)
    before = snapshot_counts(spark, root, v).withColumnRenamed("rows", "rows_before")
    replayed = run_batch(spark, cat["media_asset"], v - 1, root)
    after = snapshot_counts(spark, root, latest_version(spark, root)).withColumnRenamed("rows", "rows_after")
    return before.join(after, "table_name").withColumn("replayed", F.lit(replayed))


def snapshot_catalog(spark: SparkSession, location: str, root: str, version: int = 0) -> DataFrame:
    """Read the catalog, collapse identical rows, write it as a committed snapshot version; returns the scan report."""
    from .sources.catalog import deduplicated
    from .sources.snapshots import write_snapshot

    cat = _cat(spark, location)
    write_snapshot(deduplicated(cat), root, version)
    return scan_report(cat)
