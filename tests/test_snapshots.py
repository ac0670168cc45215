import os
import tempfile

from sharesync import queries as Q
from sharesync.sources.snapshots import committed_versions, read_snapshot


def test_snapshot_round_trip(spark, data_dir):
    location = os.path.join(data_dir, "odd")
    root = tempfile.mkdtemp(prefix="snapshot-test-")
    report = {r["table_name"]: r["rows_kept"] for r in Q.snapshot_catalog(spark, location, root).collect()}
    assert committed_versions(spark, root) == [0]
    cat = read_snapshot(spark, root)
    for name, kept in report.items():
        assert cat[name].count() == kept
    # the odd copy holds repeated face rows, which the snapshot keeps once
    assert report["media_face"] < Q.scan_catalog(spark, location).filter("table_name = 'media_face'").first()["rows_read"]
