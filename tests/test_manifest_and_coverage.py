"""File operations, replicas without a job and problem reports on hand-written rows, all made up."""

from datetime import datetime

from test_round_trip import FRIEND, LIBRARY, OWNER, catalog, one_video

from sharesync.operators.audit import purge_tenant
from sharesync.operators.cleanup import apply_cascade, cascade
from sharesync.operators.coverage import purge_preview, share_problems, uncovered_replicas
from sharesync.operators.manifest import settle_file_ops
from sharesync.operators.selection import share_plan
from sharesync.operators.versions import apply_changes, table_changes

THEN = datetime(2026, 5, 1)


def test_links_and_removals_of_one_path_are_settled(spark):
    links = spark.createDataFrame([("/data/b", "/data//x"), ("/data/a", "/data/./x"), ("/data/old", "/data/y")], "source_path string, path string")
    gone = ["/data/x", "/data/old", "/data//z", "/data/z", "/data/kept/../used", "/data2/no", "/data/../etc/no", None]
    unlinks = spark.createDataFrame([(p,) for p in gone], "path string")
    used = spark.createDataFrame([("/data/used/",), (None,)], "path string")
    got = sorted(tuple(r) for r in settle_file_ops(links, unlinks, used).collect())
    assert got == [("link", "/data/a", "/data/x"), ("link", "/data/old", "/data/y"), ("unlink", None, "/data/z")]


def test_paths_in_use_are_reduced_before_they_meet_removals(spark):
    links = spark.createDataFrame([("/data/a", "/data/b")], "source_path string, path string")
    unlinks = spark.createDataFrame([("/data/3",), ("/data/z",)], "path string")
    ops = settle_file_ops(links, unlinks, spark.range(1000).selectExpr("concat('/data/', id) AS path"))
    assert "Range" not in ops._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r) for r in ops.collect()) == [("link", "/data/a", "/data/b"), ("unlink", None, "/data/z")]


def test_replicas_are_explained_by_any_fitting_prefix(spark):
    job = {"source_user_id": OWNER, "target_user_id": FRIEND, "target_library_id": LIBRARY, "target_path_prefix": "/t/"}
    prefixes = ["/photos/lake", "/photos/lake/2", "/other", "/p"]
    paths = {"in": "/photos/lakeside/1.jpg", "short": "/p", "out": "/Photos/lake/1.jpg", "gone": "/photos/lake/3.jpg", "away": "/o"}
    assets = [{"id": i, "ownerId": OWNER, "originalPath": p, "deletedAt": THEN if i == "gone" else None} for i, p in paths.items()]
    links = [{"id": i, "source_asset_id": i, "target_asset_id": f"r-{i}", "source_user_id": OWNER, "target_user_id": FRIEND} for i in paths]
    links.append({"id": "back", "source_asset_id": "r-in", "target_asset_id": "in", "source_user_id": FRIEND, "target_user_id": OWNER})
    cat = catalog(
        spark, account=[{"id": OWNER}, {"id": FRIEND}], asset_link=links,
        share_job=[job | {"name": p, "source_path_prefix": p, "job_order": i} for i, p in enumerate(prefixes)],
        media_asset=assets + [{"id": f"r-{i}", "ownerId": FRIEND, "originalPath": "/t/x"} for i in paths])
    got = {(r.link_id, r.reason, r.original_path) for r in uncovered_replicas(cat).collect()}
    assert got == {("out", "outside_prefix", "/Photos/lake/1.jpg"), ("away", "outside_prefix", "/o"), ("back", "no_job", "/t/x")}


def test_problems_name_the_asset_or_file(spark):
    cat = one_video(spark)
    video = cat["media_asset"].first()
    path = {"outside": f"/tmp/{video.id}.webp", "no-id": "/data/thumbs/x.webp", "climbs": f"/data/{video.id}/../../x/{video.id}"}
    files = spark.createDataFrame([(i, video.id, "preview", p, False, False) for i, p in path.items()], cat["media_file"].schema)
    cat["media_file"] = cat["media_file"].unionByName(files)
    got = {(r.kind, r.item_id, r.reason, r.job_name) for r in share_problems(cat, share_plan(cat)).collect()}
    assert got == {("file", "outside", "outside_root", "family"), ("file", "no-id", "no_id", "family"), ("file", "climbs", "outside_root", "family")}
    rows = [r.asDict() | {"originalPath": "/photos/../../etc/x"} for r in cat["media_asset"].collect()]
    cat["media_asset"] = spark.createDataFrame([tuple(r.values()) for r in rows], cat["media_asset"].schema)
    assert [(r.kind, r.item_id, r.reason) for r in share_problems(cat, share_plan(cat)).collect()] == [("asset", video.id, "path_escape")]


def test_a_purge_preview_tells_what_comes_back(spark):
    cat = one_video(spark)
    video = cat["media_asset"].first().id
    ids = {"again": video, "lost": "missing", "held": "skipped", "off": "elsewhere"}
    assets = [(i, OWNER, "/elsewhere/x") for i in ("skipped", "elsewhere")] + [(f"r-{i}", FRIEND, "/shared/x") for i in ids]
    more = catalog(spark, media_asset=[{"id": i, "ownerId": o, "originalPath": p, "originalFileName": i, "checksum": bytearray(i.encode())} for i, o, p in assets],
                   asset_link=[{"id": i, "source_asset_id": s, "target_asset_id": f"r-{i}", "source_user_id": OWNER, "target_user_id": FRIEND} for i, s in ids.items()],
                   skip_list=[{"source_asset_id": "skipped", "target_user_id": FRIEND, "reason": "duplicate_filename"}])
    for table in ("media_asset", "asset_link", "skip_list"):
        cat[table] = cat[table].unionByName(more[table])
    got = {r.link_id: (r.outcome, r.restored, r.target_path) for r in purge_preview(cat, spark.createDataFrame([(FRIEND,)], "tenant string")).collect()}
    assert got == {"again": ("clone", True, "/shared/lake.mp4"), "lost": ("source_gone", False, None),
                   "held": ("skipped", False, None), "off": ("not_eligible", False, None)}


def test_a_purge_finds_its_replicas_and_mirrors_once(spark):
    report, _ = purge_tenant(one_video(spark), spark.createDataFrame([(FRIEND,)], "tenant string"))
    for kind in ("asset", "person", "asset_link"):
        assert "Join" not in report.filter(f"kind = '{kind}'")._jdf.queryExecution().optimizedPlan().toString()


def test_cascades_follow_the_declared_edges_down(spark):
    cat = one_video(spark)
    video = cat["media_asset"].select("id")
    changes = cascade(cat, "media_asset", video)
    rows = {(r.table_name, r.row_key, r.action) for r in changes.collect()}
    assert ("face_search", "face-1", "delete") in rows and ("asset_edit", f"{video.first().id}|0", "delete") in rows
    assert {r for r in rows if r[2] == "set_null"} == {("face_person", cat["face_person"].first().id, "set_null")}
    after = apply_cascade(cat, changes)
    assert {t for t, df in after.items() if df.count()} == {"account", "share_job", "face_person"}
    assert after["face_person"].first().faceAssetId is None


def test_differences_of_versions_are_null_safe(spark):
    schema = "id string, ownerId string, name string"
    old = spark.createDataFrame([("1", "a", None), ("2", "a", "x"), ("3", None, "x"), ("4", "b", "x"), ("4", "b", "x")], schema)
    new = spark.createDataFrame([("1", "a", None), ("2", "a", None), ("3", "c", "y"), ("5", None, None)], schema)
    changes = table_changes("face_person", old, new)
    assert {(r.operation, r.row_key, tuple(r.changed or ())) for r in changes.collect()} == {
        ("update", "2", ("name",)), ("update", "3", ("ownerId", "name")), ("delete", "4", ()), ("insert", "5", ())}
    assert sorted(map(str, apply_changes("face_person", old, changes).collect())) == sorted(map(str, new.collect()))
