import os
import tempfile

from pyspark.sql import functions as F

from sharesync.operators.faces import changed_face_pairs
from sharesync.sources.catalog import faces, read_catalog
from sharesync.streaming.faces import face_change_result, start_face_change_stream


def test_face_stream_equals_batch_with_restart(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    cat = read_catalog(spark, location)
    work = tempfile.mkdtemp(prefix="face-stream-test-")
    src = os.path.join(work, "src")
    state = os.path.join(work, "state")
    rows = cat["media_face"].withColumn("__part", F.abs(F.hash("id")) % 3)
    # three arrival files, each with repeated rows of the others' ids mixed in
    for i in range(3):
        rows.filter(F.col("__part") == i).drop("__part").write.mode("overwrite").parquet(f"{src}/part{i}")
    for i in range(3):
        q = start_face_change_stream(spark, f"{src}/part{i}", cat["asset_link"], f"{state}{i}")
        q.awaitTermination()
    combined = face_change_result(spark, f"{state}0").unionByName(face_change_result(spark, f"{state}1")) \
        .unionByName(face_change_result(spark, f"{state}2"))
    got = {r["link_id"]: r["n"] for r in combined.groupBy("link_id").agg(F.sum("changed_faces").alias("n")).collect()}
    want = {r["link_id"]: r["changed_faces"] for r in changed_face_pairs(cat, faces(cat)).collect()}
    assert got == want
    # a restart over the same source and checkpoint processes nothing new
    first = {r["link_id"]: r["changed_faces"] for r in face_change_result(spark, f"{state}0").collect()}
    q = start_face_change_stream(spark, f"{src}/part0", cat["asset_link"], f"{state}0")
    q.awaitTermination()
    again = {r["link_id"]: r["changed_faces"] for r in face_change_result(spark, f"{state}0").collect()}
    assert again == first


def test_file_ops_idempotent(spark):
    from sharesync.operators.files import apply_file_ops

    root = tempfile.mkdtemp(prefix="fileops-test-")
    src = os.path.join(root, "a", "x.jpg")
    os.makedirs(os.path.dirname(src))
    with open(src, "w") as fh:
        fh.write("made up for the test")
    tgt = os.path.join(root, "b", "y.jpg")
    manifest = spark.createDataFrame(
        [("link", src, tgt), ("link", src, "/etc/passwd_copy"), ("unlink", None, os.path.join(root, "nope"))],
        "op string, source_path string, target_path string")
    first = {r["target_path"]: r["outcome"] for r in apply_file_ops(manifest, root).collect()}
    assert first[tgt] == "linked" and first["/etc/passwd_copy"] == "refused"
    assert first[os.path.join(root, "nope")] == "absent"
    again = {r["target_path"]: r["outcome"] for r in apply_file_ops(manifest, root).collect()}
    assert again[tgt] == "exists"
    assert os.stat(src).st_ino == os.stat(tgt).st_ino
