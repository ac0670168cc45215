"""Cases on hand-built rows: tables in parts, zone offsets, person cycles and paths through links."""

import os
import tempfile

from pyspark.sql import functions as F

from sharesync.functions.keys import offset_zone
from sharesync.operators.faces import changed_face_pairs
from sharesync.operators.files import apply_file_ops
from sharesync.operators.persons import person_value_convergence, sync_person_field
from sharesync.sources.catalog import faces, read_catalog
from sharesync.streaming.faces import face_change_result, start_face_change_stream


def test_one_stream_reads_all_parts_over_several_batches(spark, data_dir):
    cat = read_catalog(spark, os.path.join(data_dir, "sf0.001"))
    work = tempfile.mkdtemp(prefix="parts-test-")
    source, state = f"{work}/media_face.parquet", f"{work}/state"
    half = F.abs(F.hash("id")) % 2
    want = {(r.link_id, r.changed_faces) for r in changed_face_pairs(cat, faces(cat)).collect()}
    for k in range(2):  # the second half arrives after a restart
        cat["media_face"].filter(half == k).repartition(2).write.mode("append").parquet(source)
        start_face_change_stream(spark, source, cat["asset_link"], state, files_per_batch=1).awaitTermination()
        got = {tuple(r) for r in face_change_result(spark, state).collect()}
        assert (got == want) == (k == 1)
    start_face_change_stream(spark, source, cat["asset_link"], state).awaitTermination()
    assert {tuple(r) for r in face_change_result(spark, state).collect()} == want


def test_a_table_of_one_file_can_be_streamed(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    cat = read_catalog(spark, location)
    want = {(r.link_id, r.changed_faces) for r in changed_face_pairs(cat, faces(cat)).collect()}
    state = tempfile.mkdtemp(prefix="one-file-test-")
    start_face_change_stream(spark, f"{location}/media_face.parquet", cat["asset_link"], state).awaitTermination()
    assert {tuple(r) for r in face_change_result(spark, state).collect()} == want


def test_offsets_beyond_eighteen_hours_are_unknown(spark):
    rows = spark.createDataFrame([("+18:00",), ("+18:30",), ("-05:30",), ("+19",)], "z string")
    assert [r[0] for r in rows.select(offset_zone("z")).collect()] == ["+18:00", None, "-05:30", None]


def _people(spark, links, names):
    persons = spark.createDataFrame([(k, v, False) for k, v in names.items()], "id string, name string, isHidden boolean")
    edges = spark.createDataFrame(links, "source_person_id string, target_person_id string")
    return {"face_person": persons, "person_link": edges}


def test_the_lowest_person_of_a_cycle_keeps_its_values(spark):
    names = {k: f"name {k}" for k in "1234"}
    inside = sync_person_field(_people(spark, [("2", "3"), ("3", "2")], names), "name")
    assert {r.person_id for r in inside.collect()} == {"3"}
    outside = sync_person_field(_people(spark, [("1", "2"), ("2", "3"), ("3", "2")], names), "name")
    assert {(r.person_id, r.new) for r in outside.collect()} == {("3", "name 2")}


def test_values_of_crossing_cycles_settle(spark):
    links = [("1", "4"), ("4", "2"), ("3", "2"), ("2", "3"), ("3", "1")]
    result = person_value_convergence(_people(spark, links, {k: f"name {k}" for k in "1234"}))
    assert result.count() == 4


def test_no_link_through_a_folder_that_leads_outside(spark):
    root, other = tempfile.mkdtemp(prefix="root-test-"), tempfile.mkdtemp(prefix="outside-test-")
    os.symlink(other, f"{root}/out")
    with open(f"{root}/x.jpg", "w") as file:
        file.write("made up for the test")
    manifest = spark.createDataFrame([("link", f"{root}/x.jpg", f"{root}/out/y.jpg")], "op string, source_path string, target_path string")
    assert [r.outcome for r in apply_file_ops(manifest, root).collect()] == ["refused"]
    assert not os.listdir(other)
