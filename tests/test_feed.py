"""A change feed in disorder against loading its outcome at once. All rows are made up."""

import tempfile
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from test_round_trip import catalog, one_video

from sharesync.sources.snapshots import latest_version, read_snapshot, write_snapshot
from sharesync.streaming.feed import apply_events, follow_batch, row_events, start_feed_stream

PEOPLE = [{"id": str(i), "name": f"person {i}"} for i in range(6)]


def events_of(spark):
    """Person 0 changes twice, 1 is deleted, 2 deleted and made again, 3 comes new; a face with its time and vector changes."""
    def one(table, operation, sequence, **row):
        return row_events(table, catalog(spark, **{table: [row]})[table], operation, F.lit(sequence))

    moment = datetime(2026, 5, 1, 12, 0, 0, 123456)
    return [
        one("face_person", "update", 1, id="0", name="first"), one("face_person", "update", 5, id="0", name="last"),
        one("face_person", "update", 2, id="1", name="late"), one("face_person", "delete", 6, id="1"),
        one("face_person", "delete", 3, id="2"), one("face_person", "insert", 8, id="2", name="again"),
        one("face_person", "insert", 4, id="6", name="new"), one("media_face", "update", 9, id="face-1", assetId="a", updatedAt=moment),
        one("face_search", "insert", 7, faceId="face-1", embedding=[0.25, 0.5]),
        one("media_asset", "insert", 10, id="a", checksum=bytearray(b"\x00\xff"), fileCreatedAt=moment),
    ]


def state(cat):
    people = {(r.id, r.name) for r in cat["face_person"].filter("length(id) = 1").collect()}
    face = cat["media_face"].filter("id = 'face-1'").first()
    asset = cat["media_asset"].filter("id = 'a'").first()
    return people, (face.assetId, face.updatedAt), [r.embedding for r in cat["face_search"].collect()], (bytes(asset.checksum), asset.fileCreatedAt)


MOMENT = datetime(2026, 5, 1, 12, 0, 0, 123456)
EXPECTED = ({("0", "last"), ("2", "again"), ("3", "person 3"), ("4", "person 4"), ("5", "person 5"), ("6", "new")},
            ("a", MOMENT), [[0.25, 0.5]], (b"\x00\xff", MOMENT))


@pytest.fixture
def before(spark):
    cat = catalog(spark, face_person=PEOPLE, media_face=[{"id": "face-1", "assetId": "b"}])
    return cat


def test_events_in_disorder_and_twice(spark, before):
    events = events_of(spark)
    cat = before
    for part in ([9, 5, 3], [0, 1, 2, 6, 8], [4, 7, 5, 9]):
        batch = events[part[0]]
        for i in part[1:]:
            batch = batch.unionByName(events[i])
        cat = apply_events(dict(cat), batch)
    assert state(cat) == EXPECTED
    with pytest.raises(ValueError, match="unknown tables"):
        apply_events(before, events[0].withColumn("table_name", F.lit("other")))


def test_a_stream_of_events_gives_the_same_catalog(spark, before):
    work = tempfile.mkdtemp(prefix="feed-test-")
    write_snapshot(before, f"{work}/catalog", 0)
    for i in (5, 1, 3, 0, 2, 9, 4, 8, 7, 6):
        events_of(spark)[i].coalesce(1).write.mode("append").parquet(f"{work}/events")
    start_feed_stream(spark, f"{work}/events", f"{work}/catalog", files_per_batch=6, share=False).awaitTermination()
    assert latest_version(spark, f"{work}/catalog") == 2
    assert state(read_snapshot(spark, f"{work}/catalog")) == EXPECTED


def test_a_version_stores_only_what_its_events_changed(spark, before):
    root = f"{tempfile.mkdtemp(prefix='feed-test-')}/catalog"
    write_snapshot(before, root, 0)
    events = events_of(spark)
    assert follow_batch(spark, events[0], 0, root) and follow_batch(spark, events[6], 1, root)
    assert not follow_batch(spark, events[6], 1, root)
    for version in (1, 2):
        assert {p.stem for p in Path(root, f"v{version}").glob("*.parquet")} == {"face_person", "feed_position"}
    cat = read_snapshot(spark, root)
    assert {r.name for r in cat["face_person"].filter("id in (0, 6)").collect()} == {"first", "new"}
    assert [r.assetId for r in cat["media_face"].collect()] == ["b"] and cat.held["media_face"] == 0


def test_a_deleted_source_reaches_its_replica(spark):
    work = tempfile.mkdtemp(prefix="feed-cycle-test-")
    cat = one_video(spark)
    write_snapshot(cat, f"{work}/catalog", 0)
    video = cat["media_asset"]
    row_events("media_asset", video, "update", F.lit(1)).coalesce(1).write.parquet(f"{work}/events")
    start_feed_stream(spark, f"{work}/events", f"{work}/catalog").awaitTermination()
    assert read_snapshot(spark, f"{work}/catalog")["media_asset"].count() == 2
    row_events("media_asset", video.select("id"), "delete", F.lit(2)).coalesce(1).write.mode("append").parquet(f"{work}/events")
    start_feed_stream(spark, f"{work}/events", f"{work}/catalog").awaitTermination()
    assert read_snapshot(spark, f"{work}/catalog")["media_asset"].count() == 0
