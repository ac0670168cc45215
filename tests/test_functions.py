import posixpath
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sharesync.functions.keys import local_second, stem, with_zone_resolved
from sharesync.functions.paths import inside_root, normalize_path, path_escapes, person_thumbnail_path, remap_asset_path


def _one(spark, expr, **cols):
    names = list(cols)
    df = spark.createDataFrame([tuple(cols[n] for n in names)], ", ".join(f"{n} string" for n in names))
    return df.select(expr.alias("v")).first()["v"]


def test_remap_hand_cases(spark):
    assert _one(spark, remap_asset_path("p", "s", "t"), p="/s/a/../b.jpg", s="/s/", t="/t/") == "/t/b.jpg"
    assert _one(spark, path_escapes("p", "s", "t"), p="/s/../b.jpg", s="/s/", t="/t/") is True
    assert _one(spark, path_escapes("p", "s", "t"), p="/s/a/b.jpg", s="/s/", t="/t/") is False
    # plain-string prefix: /a/b matches /a/bc
    assert _one(spark, remap_asset_path("p", "s", "t"), p="/a/bc/x.jpg", s="/a/b", t="/z") == "/zc/x.jpg"
    # empty prefix: only normalised
    assert _one(spark, remap_asset_path("p", "s", "t"), p="//a//b/./c/", s="", t="/t/") == "/a/b/c"


def test_containment(spark):
    assert _one(spark, inside_root("p"), p="/data2/x") is False
    assert _one(spark, inside_root("p"), p="/data/x/../y") is True
    assert _one(spark, inside_root("p"), p="/data/../etc") is False
    assert _one(spark, inside_root("p"), p="/data") is True


def test_thumbnail_path(spark):
    e = person_thumbnail_path("s", "u", "p")
    assert _one(spark, e, s="/data/thumbs/a/b.jpeg", u="U", p="abcdef") == "/data/thumbs/U/ab/cd/abcdef.jpeg"
    assert _one(spark, e, s="/elsewhere/b.jpeg", u="U", p="abcdef") == ""
    assert _one(spark, e, s="", u="U", p="abcdef") == ""
    assert _one(spark, e, s="/data/x/.hidden", u="U", p="abcdef") == "/data/thumbs/U/ab/cd/abcdef"


def test_stems(spark):
    for name, want in [("a.tar.gz", "a.tar"), ("a.", "a."), ("a", "a"), (".hidden", ""), ("IMG 1.JPG", "IMG 1")]:
        assert _one(spark, stem("n"), n=name) == want


def test_local_second_zones(spark):
    rows = [(datetime(2024, 1, 1, 12, 0, 0, 500000), z) for z in ("UTC+2", None, "+05:30", "Mars/Olympus", "UTC-5",
                                                                 "America/New_York")]
    df = spark.createDataFrame(rows, "ts timestamp, tz string")
    out = with_zone_resolved(df, "tz").select("tz", local_second("ts", "zone_id").alias("v")).collect()
    got = {r["tz"]: r["v"] for r in out}
    assert got["UTC+2"] == datetime(2024, 1, 1, 14, 0, 0)
    assert got[None] == datetime(2024, 1, 1, 12, 0, 0)
    assert got["+05:30"] == datetime(2024, 1, 1, 17, 30, 0)
    assert got["Mars/Olympus"] is None
    assert got["UTC-5"] == datetime(2024, 1, 1, 7, 0, 0)
    assert got["America/New_York"] == datetime(2024, 1, 1, 7, 0, 0)


segment = st.sampled_from(["a", "b", ".", "..", "", "c_d", "e.jpg"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(segment, min_size=1, max_size=6), min_size=1, max_size=8))
def test_normalize_matches_posix(spark, paths):
    texts = ["/" + "/".join(p) for p in paths]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r["v"] for r in df.select(normalize_path("p").alias("v")).collect()]
    for t, g in zip(texts, got):
        want = posixpath.normpath(t)
        if want.startswith("//"):
            want = want[1:]
        assert g == want, t
