"""Single operators on a few hand-written rows with the results that they must give. All rows are made up."""

from datetime import datetime

import pytest
from test_round_trip import BOX, FRIEND, LIBRARY, OWNER, catalog
from sharesync.operators import albums, audit, cloning, faces, persons, selection

THEN, NOW = datetime(2026, 5, 1), datetime(2027, 1, 1)
ALBUM = "cccccccc-0000-4000-8000-000000000001"


def rows(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


@pytest.fixture(scope="module")
def candidates(spark):
    """One share job and an asset for each way it can end; the tenant's library holds two of the target paths already."""
    names = {"a1": "one.jpg", "a2": "two.jpg", "a3": "three.jpg", "a4": "four.jpg", "a5": "../../etc/five.jpg", "a6": "six.jpg"}
    own = [{"id": i, "ownerId": OWNER, "originalPath": f"/photos/{n}", "originalFileName": n, "checksum": bytearray(b"same" if i in ("a1", "a4") else i.encode())}
           for i, n in names.items()]
    held = [{"id": f"t{k}", "ownerId": FRIEND, "libraryId": LIBRARY, "originalPath": f"/shared/{names[f'a{k}']}", "originalFileName": "x", "checksum": bytearray([k])}
            for k in (2, 3)]
    upload = {"id": "t6", "ownerId": FRIEND, "originalPath": "/own/six.heic", "originalFileName": "six.heic", "checksum": bytearray(b"u")}
    return catalog(
        spark, account=[{"id": OWNER}, {"id": FRIEND}], media_asset=[*own, *held, upload],
        share_job=[{"name": "family", "source_user_id": OWNER, "target_user_id": FRIEND, "target_library_id": LIBRARY, "album_id": ALBUM,
                    "source_path_prefix": "/photos/", "target_path_prefix": "/shared/", "job_order": 1}],
        media_exif=[{"assetId": i, "dateTimeOriginal": THEN} for i in ("a6", "t6")],
        media_job_status=[{"assetId": i, "facesRecognizedAt": THEN, "metadataExtractedAt": THEN, "ocrAt": THEN if i == "a1" else None} for i in names],
        smart_vector=[{"assetId": i, "embedding": [1.0]} for i in names],
        asset_link=[{"id": "old", "source_asset_id": "gone", "target_asset_id": "t3", "source_user_id": OWNER, "target_user_id": FRIEND, "synced_at": THEN}],
        album=[{"id": ALBUM, "updatedAt": THEN}], album_asset=[{"albumId": ALBUM, "assetId": "t2"}])


@pytest.fixture(scope="module")
def plan(candidates):
    return selection.share_plan(candidates)


def test_each_candidate_has_one_outcome(candidates, plan):
    assert rows(plan, "asset_id", "outcome") == {
        ("a1", "clone"), ("a2", "recovered"), ("a3", "target_already_mapped"), ("a4", "checksum_conflict"), ("a5", "path_escape"), ("a6", "duplicate")}
    parts = selection.share_plan_parts(candidates)
    assert rows(parts["recovered"], "asset_id", "target_asset_id", "outcome") == {("a2", "t2", "recovered"), ("a3", "t3", "target_already_mapped")}
    assert rows(parts["conflicts"], "asset_id", "conflict_with") == {("a4", "a1")}
    assert rows(selection.quarantine_assets(candidates, parts), "asset_id", "reason") == {("a3", "target_already_mapped"), ("a5", "path_escape")}


def test_skips_stamps_and_albums_of_a_plan(candidates, plan):
    assert rows(cloning.skip_rows(plan, NOW), "source_asset_id", "target_user_id", "reason", "skipped_at") == {
        ("a4", FRIEND, "duplicate_checksum", NOW), ("a6", FRIEND, "duplicate_filename", NOW)}
    clones = cloning.clones_with_sources(candidates, plan)
    assert clones._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1  # the plan names the sources already
    replica = clones.first().id
    stamps = cloning.stamp_job_status(candidates, clones, NOW)
    assert [tuple(r) for r in stamps.collect()] == [(replica, NOW, NOW, NOW, THEN)]
    added = albums.album_add_new(plan, candidates["album_asset"])
    assert rows(added, "albumId", "assetId") == {(ALBUM, replica)}  # the recovered one is in the album already
    missing = albums.album_backfill(candidates, candidates["share_job"], candidates["album_asset"])
    assert rows(missing, "albumId", "assetId") == {(ALBUM, "t3")}
    assert rows(albums.touch_albums(missing, NOW), "albumId", "updatedAt") == {(ALBUM, NOW)}


def test_duplicates_by_local_second_and_by_date(spark):
    def taken(i, hour, zone):
        return {"assetId": i, "dateTimeOriginal": datetime(2026, 5, 1, hour, 0, 0, 400_000), "timeZone": zone}

    cat = catalog(
        spark, media_exif=[taken("r", 10, None), taken("east", 8, "UTC+2"), taken("later", 11, "UTC"), taken("lost", 10, "Mars/Olympus")],
        media_asset=[{"id": i, "ownerId": FRIEND, "libraryId": LIBRARY if i == "r" else None, "originalFileName": "x.jpg"} for i in ("r", "east", "later", "lost")],
        asset_link=[{"id": "l", "source_asset_id": "s", "target_asset_id": "r", "target_user_id": FRIEND}])
    assert rows(audit.audit_duplicates(cat, "second"), "replica_id", "original_id") == {("r", "east")}
    assert rows(audit.audit_duplicates(cat, "date"), "replica_id", "original_id") == {("r", "east"), ("r", "later"), ("r", "lost")}


def test_hidden_people_and_missing_thumbnails(spark):
    people = [{"id": "p", "ownerId": OWNER, "isHidden": True, "thumbnailPath": "/data/thumbs/p.jpeg"}, {"id": "m123", "ownerId": FRIEND, "isHidden": False, "thumbnailPath": ""},
              {"id": "n", "ownerId": FRIEND, "isHidden": True, "thumbnailPath": "/data/own.jpeg"}]
    links = [{"id": t, "source_person_id": "p", "target_person_id": t, "source_user_id": OWNER, "target_user_id": FRIEND} for t in ("m123", "n")]
    cat = catalog(spark, face_person=people, person_link=links)
    assert rows(persons.sync_person_field(cat, "isHidden"), "person_id", "old", "new") == {("m123", False, True)}
    assert rows(persons.backfill_person_thumbnails(cat), "person_id", "source_path", "new_path") == {
        ("m123", "/data/thumbs/p.jpeg", f"/data/thumbs/{FRIEND}/m1/23/m123.jpeg")}


def test_faces_follow_their_source(spark):
    def face(i, asset, person, left, at=THEN):
        return {"id": i, "assetId": asset, "personId": person, "updatedAt": at} | BOX | {"boundingBoxX1": left}

    pair = {"source_user_id": OWNER, "target_user_id": FRIEND}
    cat = catalog(
        spark, media_asset=[{"id": i} for i in ("s1", "r1", "s2", "r2")],
        asset_link=[{"id": f"l{k}", "source_asset_id": f"s{k}", "target_asset_id": f"r{k}", "synced_at": THEN} | pair for k in (1, 2)],
        face_person=[{"id": "p", "ownerId": OWNER}, {"id": "m", "ownerId": FRIEND}, {"id": "w", "ownerId": FRIEND}],
        person_link=[{"id": "pl", "source_person_id": "p", "target_person_id": "m"} | pair],
        media_face=[face("f1", "s1", "p", 1), face("g1", "r1", "w", 1), face("f2", "s1", None, 2), face("g2", "r1", "w", 2),
                    face("f3", "s1", "p", 3, NOW), face("f4", "s2", "p", 4, NOW), face("g4", "r2", "m", 4)])
    assert rows(faces.reassign_faces(cat, cat["media_face"]), "target_face_id", "old_person_id", "new_person_id") == {("g1", "w", "m"), ("g2", "w", None)}
    marks, added = faces.face_refresh(cat, cat["media_face"], NOW)
    assert rows(marks, "link_id", "faces_added", "synced_at") == {("l1", 1, NOW), ("l2", 0, THEN)}
    assert rows(added, "assetId", "personId", "source_face_id") == {("r1", "m", "f3")}
