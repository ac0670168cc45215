"""Queries compared with DuckDB reference SQL over the same parquet tables."""

import duckdb
import pytest

from sharesync import queries as Q
from sharesync.contract import CATALOG_TABLES
from sharesync.operators import audit, cleanup, faces, jobs, persons, reports, selection


def _duck(location):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CATALOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _norm(rows):
    return sorted(tuple("<null>" if v is None else v for v in r) for r in rows)


CASES = [
    ("eligible_assets", lambda: selection.reference_sql("eligible_assets")),
    ("unsynced_assets", lambda: selection.reference_sql("unsynced_assets")),
    ("ingest_duplicates", lambda: selection.reference_sql("ingest_duplicates")),
    ("prune_stale_mappings", lambda: cleanup.PRUNE_STALE_MAPPINGS_SQL),
    ("deleted_source_replicas", lambda: cleanup.DELETED_SOURCE_REPLICAS_SQL),
    ("delete_orphan_persons", lambda: cleanup.DELETE_ORPHAN_PERSONS_SQL),
    ("changed_face_pairs", lambda: faces.CHANGED_FACE_PAIRS_SQL),
    ("tenant_summary", lambda: reports.TENANT_SUMMARY_SQL),
    ("audit_duplicates_by_date", lambda: audit.AUDIT_DUPLICATES_BY_DATE_SQL),
    ("face_box_matches", lambda: persons.FACE_BOX_MATCHES_SQL),
    ("prune_person_mappings", lambda: cleanup.PRUNE_PERSON_MAPPINGS_SQL),
    ("validate_jobs", lambda: jobs.VALIDATE_JOBS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_dir, scale, name, sql):
    import os

    location = os.path.join(data_dir, scale)
    got = getattr(Q, name)(spark, location).collect()
    want = _duck(location).execute(sql()).fetchall()
    assert len(got) > 0 or scale == "odd" or name in ("validate_jobs", "prune_person_mappings")
    assert _norm(got) == _norm(want)
