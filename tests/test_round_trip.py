"""Sharing one photo with its face, person, files and host rows, undoing it, and sharing it again. All rows are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sharesync.contract import OPTIONAL_SCHEMAS, SCHEMAS
from sharesync.operators.audit import apply_duplicate_removal, apply_removal, purge_tenant, remove_synced_duplicates, reset_replicas
from sharesync.operators.persons import apply_adoptions, map_mirrors
from sharesync.operators.versions import WorkingCatalog, apply_changes
from sharesync.plans.cycle import COUNTERS, cycle_changes, deletion_phase, settle, sync_cycle

OWNER, FRIEND, LIBRARY = (f"00000000-0000-4000-8000-00000000000{i}" for i in range(1, 4))
VIDEO, PERSON = "aaaaaaaa-0000-4000-8000-000000000001", "bbbbbbbb-0000-4000-8000-000000000001"
THEN, NOW = datetime(2026, 5, 1), datetime(2027, 1, 1)
BOX = {"imageWidth": 100, "imageHeight": 80, "boundingBoxX1": 1, "boundingBoxY1": 2, "boundingBoxX2": 30, "boundingBoxY2": 40}


def catalog(spark, **rows):
    """All tables; columns that a row does not name are null."""
    out = {}
    for table, schema in (SCHEMAS | OPTIONAL_SCHEMAS).items():
        data = [tuple(row.get(name) for name in schema.names) for row in rows.get(table, [])]
        out[table] = spark.createDataFrame(data, schema)
    return out


def one_video(spark):
    return catalog(
        spark,
        account=[{"id": OWNER, "email": "owner@example.org"}, {"id": FRIEND, "email": "Friend@example.org"}],
        share_job=[{"name": "family", "source_user_id": OWNER, "target_user_id": FRIEND, "target_library_id": LIBRARY,
                    "source_path_prefix": "/photos/", "target_path_prefix": "/shared/", "job_order": 1}],
        media_asset=[{"id": VIDEO, "ownerId": OWNER, "type": "VIDEO", "originalPath": "/photos/lake.mp4", "originalFileName": "lake.mp4",
                      "checksum": bytearray(b"1"), "fileCreatedAt": THEN, "fileModifiedAt": THEN, "localDateTime": THEN}],
        media_exif=[{"assetId": VIDEO, "dateTimeOriginal": THEN}],
        media_job_status=[{"assetId": VIDEO, "facesRecognizedAt": THEN, "metadataExtractedAt": THEN}],
        smart_vector=[{"assetId": VIDEO, "embedding": [1.0, 0.0]}],
        media_file=[{"id": "file-1", "assetId": VIDEO, "type": "preview", "path": f"/data/thumbs/{OWNER}/{VIDEO}.webp"}],
        media_face=[{"id": "face-1", "assetId": VIDEO, "personId": PERSON, "updatedAt": THEN, "isVisible": True} | BOX],
        face_person=[{"id": PERSON, "ownerId": OWNER, "name": "Ada", "faceAssetId": "face-1", "isHidden": False,
                      "thumbnailPath": f"/data/thumbs/{OWNER}/{PERSON}.jpeg"}],
        asset_video=[{"assetId": VIDEO, "codecName": "hevc", "colorPrimaries": 9, "dvProfile": 8}],
        asset_ocr=[{"id": "ocr-1", "assetId": VIDEO, "text": "lake"}],
        ocr_search=[{"assetId": VIDEO, "text": "lake"}],
        asset_edit=[{"assetId": VIDEO, "action": "crop", "sequence": 0}],
        face_search=[{"faceId": "face-1", "embedding": [0.5]}],
    )


@pytest.fixture(scope="module")
def shared(spark):
    before = one_video(spark)
    result = sync_cycle(spark, before, NOW)
    return before, result | {"catalog": settle(result["catalog"])}


def replicas(cat):
    return cat["media_asset"].filter(F.col("ownerId") == FRIEND)


def test_a_replica_gets_every_dependent_row(shared):
    _, result = shared
    cat = result["catalog"]
    replica = replicas(cat).first()
    assert (replica.originalPath, replica.isEdited) == ("/shared/lake.mp4", True)
    for table in ("asset_video", "asset_ocr", "ocr_search", "asset_edit", "media_exif", "smart_vector", "media_file"):
        assert cat[table].filter(F.col("assetId") == replica.id).count() == 1, table
    video = cat["asset_video"].filter(F.col("assetId") == replica.id).first()
    assert (video.codecName, video.colorPrimaries, video.dvProfile) == ("hevc", 9, 8)
    face = cat["media_face"].filter(F.col("assetId") == replica.id).collect()
    mirror = cat["face_person"].filter(F.col("ownerId") == FRIEND).collect()
    assert len(face) == len(mirror) == 1
    assert (face[0].personId, face[0].updatedAt) == (mirror[0].id, NOW)
    assert (mirror[0].name, mirror[0].faceAssetId) == ("Ada", face[0].id)
    assert cat["face_search"].filter(F.col("faceId") == face[0].id).first().embedding == [0.5]
    assert [(r.source_person_id, r.target_person_id) for r in cat["person_link"].collect()] == [(PERSON, mirror[0].id)]
    links = {(r.op, r.source_path, r.target_path) for r in result["manifest"].collect()}
    assert links == {
        ("link", f"/data/thumbs/{OWNER}/{VIDEO}.webp", f"/data/thumbs/{FRIEND}/{replica.id}.webp"),
        ("link", f"/data/thumbs/{OWNER}/{PERSON}.jpeg", mirror[0].thumbnailPath),
    }


def test_changes_lead_from_the_old_catalog_to_the_new_one(shared):
    before, result = shared
    for table, changes in result["changes"].items():
        assert {r.operation for r in changes.collect()} == {"insert"}, table
        got = apply_changes(table, before[table], changes)
        assert sorted(map(str, got.collect())) == sorted(map(str, result["catalog"][table].select(*got.columns).collect())), table


def test_a_second_cycle_changes_nothing(spark, shared):
    result = sync_cycle(spark, shared[1]["catalog"], NOW)
    assert {r.counter: r.value for r in result["stats"].collect()} == dict.fromkeys(COUNTERS, 0)
    assert result["changes"] == {} and result["manifest"].count() == 0 and cycle_changes(result) == 0


def test_a_person_of_the_tenants_own_survives_the_one_it_stands_in_for(spark, shared):
    cat = dict(shared[1]["catalog"])
    mirror = cat["face_person"].filter(F.col("ownerId") == FRIEND).first().id
    # The tenant merges the mirror into a person of its own, and the source gains a face.
    cat["face_person"] = cat["face_person"].withColumn("id", F.when(F.col("id") == mirror, "own-person").otherwise(F.col("id")))
    cat["media_face"] = cat["media_face"].withColumn("personId", F.when(F.col("personId") == mirror, "own-person").otherwise(F.col("personId")))
    extra = cat["media_face"].filter(F.col("id") == "face-1").withColumn("id", F.lit("face-2")).withColumn("boundingBoxX1", F.lit(5))
    cat["media_face"] = cat["media_face"].unionByName(extra.withColumn("updatedAt", F.lit(datetime(2027, 1, 2))))
    cat = settle(sync_cycle(spark, cat, datetime(2027, 1, 3))["catalog"])
    assert [r.target_person_id for r in cat["person_link"].collect()] == ["own-person"] and cat["adopted_link"].count() == 1
    # Then the source's person goes, and all faces.
    cat["face_person"] = cat["face_person"].filter(F.col("id") != PERSON)
    cat["media_face"] = cat["media_face"].filter(F.col("assetId") != VIDEO).withColumn("deletedAt", F.lit(NOW))
    counters, _, _ = deletion_phase(after := WorkingCatalog(cat))
    assert counters["persons_cleaned"] == 0 and [r.id for r in after["face_person"].collect()] == ["own-person"]
    assert after["person_link"].count() == after["adopted_link"].count() == 0


def test_a_purged_tenant_gets_the_same_replicas_again(spark, shared):
    before, result = shared
    cat = result["catalog"]
    report, changes = purge_tenant(cat, spark.createDataFrame([(FRIEND,)], "tenant string"))
    assert {r.kind for r in report.collect()} == {"asset", "person", "asset_link", "person_link", "face_cleared"}
    purged = settle(apply_removal(cat, report, changes))
    assert {k: v.count() for k, v in purged.items()} == {k: v.count() for k, v in before.items()}
    assert changes.filter("action = 'unlink'").count() == 2
    again = sync_cycle(spark, purged, NOW)["catalog"]
    assert [r.id for r in replicas(again).collect()] == [r.id for r in replicas(cat).collect()]


def test_a_reset_empties_the_tracking_tables(spark, shared):
    before, result = shared
    cat = dict(result["catalog"])
    cat["skip_list"] = spark.createDataFrame([("x", FRIEND, "duplicate_filename", NOW)], SCHEMAS["skip_list"])
    reset = apply_removal(cat, *reset_replicas(cat))
    assert {k: v.count() for k, v in reset.items()} == {k: v.count() for k, v in before.items()}


def test_a_removed_duplicate_is_skipped_from_then_on(spark, shared):
    cat = dict(shared[1]["catalog"])
    own = replicas(cat).withColumn("id", F.lit("own-upload")).withColumn("libraryId", F.lit(None).cast("string"))
    exif = cat["media_exif"].limit(1).withColumn("assetId", F.lit("own-upload"))
    cat |= {"media_asset": cat["media_asset"].unionByName(own), "media_exif": cat["media_exif"].unionByName(exif)}
    removed, changes = remove_synced_duplicates(cat, NOW)
    after = apply_duplicate_removal(cat, removed, changes)
    assert [r.id for r in replicas(after).collect()] == ["own-upload"]
    assert [(r.source_asset_id, r.target_user_id, r.reason) for r in after["skip_list"].collect()] == [(VIDEO, FRIEND, "duplicate_filename")]
    assert after["asset_link"].count() == 0


def test_jobs_that_fail_validation_stop_the_cycle(spark):
    cat = one_video(spark)
    cat["share_job"] = cat["share_job"].withColumn("target_library_id", F.lit("no uuid"))
    result = sync_cycle(spark, cat, NOW)
    assert not result["ran"] and replicas(result["catalog"]).count() == 0
    assert {r.counter: r.value for r in result["stats"].collect()}["validate_jobs"] == 1


def test_broken_person_mappings_are_repointed_dropped_or_replaced(spark):
    links = [{"id": i, "source_person_id": f"source-{i}", "target_person_id": f"gone-{i}", "target_user_id": FRIEND} for i in "123"]
    cat = catalog(spark, person_link=links, face_person=[{"id": "source-3", "ownerId": OWNER}])
    adoptions = spark.createDataFrame([("1", "survivor", "adopt"), ("2", None, "delete")], "link_id string, new_target_person_id string, action string")
    cat["person_link"] = apply_adoptions(cat["person_link"], adoptions)
    created = spark.createDataFrame([("mirror", FRIEND, "source-3")], "id string, ownerId string, source_person_id string")
    got = {(r.source_person_id, r.target_person_id) for r in map_mirrors(cat, created).collect()}
    assert got == {("source-1", "survivor"), ("source-3", "mirror")}
