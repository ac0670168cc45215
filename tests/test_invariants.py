import os

from pyspark.sql import functions as F

from sharesync import queries as Q


def test_plan_gives_each_candidate_one_outcome(spark, data_dir):
    location = os.path.join(data_dir, "sf0.01")
    plan = Q.share_plan(spark, location)
    unsynced = Q.unsynced_assets(spark, location)
    assert plan.count() == unsynced.count() > 0
    assert plan.select("target_user_id", "asset_id").distinct().count() == plan.count()
    outcomes = {r["outcome"] for r in plan.select("outcome").distinct().collect()}
    assert outcomes <= {"duplicate", "path_escape", "recovered", "target_already_mapped", "checksum_conflict", "clone"}
    clones = plan.filter(F.col("outcome") == "clone")
    assert clones.filter(F.col("target_asset_id").isNull()).count() == 0
    backlog = Q.pending_share_backlog(spark, location)
    bad = backlog.filter(F.col("pending") != F.col("duplicates") + F.col("escapes") + F.col("recovered")
                         + F.col("quarantined") + F.col("conflicts") + F.col("to_clone"))
    assert bad.count() == 0


def test_cascade_never_unlinks_a_surviving_path(spark, data_dir):
    from sharesync.operators.cleanup import cascade_delete_assets, deleted_source_replicas
    from sharesync.sources.catalog import read_catalog

    cat = read_catalog(spark, os.path.join(data_dir, "sf0.01"))
    gone = deleted_source_replicas(cat).select(F.col("target_asset_id").alias("id"))
    changes = cascade_delete_assets(cat, gone)
    unlinks = changes.filter(F.col("action") == "unlink").select(F.col("row_key").alias("path"))
    deleted_files = changes.filter(F.col("table_name") == "media_file").select(F.col("row_key").alias("id"))
    surviving = cat["media_file"].join(deleted_files, "id", "left_anti").select("path").union(
        cat["face_person"].select(F.col("thumbnailPath").alias("path")))
    assert unlinks.join(surviving, "path").count() == 0
    assert changes.filter(F.col("table_name") == "media_asset").count() == gone.distinct().count()


def test_clone_ids_are_deterministic(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    a = {tuple(r) for r in Q.derive_replica_ids(spark, location).collect()}
    b = {tuple(r) for r in Q.derive_replica_ids(spark, location).collect()}
    assert a == b and len(a) > 0
