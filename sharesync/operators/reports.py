"""Reports over the tracking tables: tenants receiving shares, one tenant's state, job backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .util import union_all


def tenant_summary(cat: dict) -> DataFrame:
    """Each tenant that receives shares, with replica and mirror counts, ordered by email (NULLs last)."""
    reps = cat["asset_link"].groupBy(F.col("target_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("replicas"))
    mirs = cat["person_link"].groupBy(F.col("target_user_id").alias("user_id")).agg(
        F.countDistinct("target_person_id").alias("mirrors"))
    users = reps.select("user_id").union(mirs.select("user_id")).distinct()
    acct = cat["account"].select(F.col("id").alias("user_id"), "name", "email").dropDuplicates(["user_id"])
    j = users.join(acct, "user_id", "left").join(reps, "user_id", "left").join(mirs, "user_id", "left")
    return j.select(
        "user_id", "name", "email", F.coalesce("replicas", F.lit(0)).cast("bigint").alias("replicas"),
        F.coalesce("mirrors", F.lit(0)).cast("bigint").alias("mirrors"),
    ).orderBy(F.col("email").asc_nulls_last(), "user_id")


def tenant_verification(cat: dict, tenant: DataFrame) -> DataFrame:
    """(metric, value) summarising one tenant's synced state."""
    t = tenant.select(F.col("tenant").alias("ownerId")).distinct()
    assets = cat["media_asset"].join(t, "ownerId", "left_semi").filter(F.col("deletedAt").isNull()).select(
        F.col("id").alias("assetId"))
    faces = cat["media_face"].filter(F.col("deletedAt").isNull()).join(assets, "assetId", "left_semi").select(
        "id", "personId").dropDuplicates(["id"])
    named = faces.join(cat["face_person"].filter(F.col("name").isNotNull() & (F.col("name") != "")).select(
        F.col("id").alias("personId")).distinct(), "personId", "left_semi")
    persons = cat["face_person"].join(t, "ownerId", "left_semi")
    emb = cat["smart_vector"].join(assets, "assetId", "left_semi")
    tu = t.withColumnRenamed("ownerId", "target_user_id")
    amap = cat["asset_link"].join(tu, "target_user_id", "left_semi")
    pmap = cat["person_link"].join(tu, "target_user_id", "left_semi")

    def metric(name, df):
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")

    return union_all([
        metric("live_assets", assets), metric("live_faces", faces), metric("named_faces", named),
        metric("persons", persons), metric("embeddings", emb), metric("asset_mappings", amap),
        metric("person_mappings", pmap),
    ])


OUTCOME_COUNTERS = (
    ("duplicates", "duplicate"), ("escapes", "path_escape"), ("recovered", "recovered"),
    ("quarantined", "target_already_mapped"), ("conflicts", "checksum_conflict"), ("to_clone", "clone"),
)


def pending_share_backlog(jobs: DataFrame, eligible: DataFrame, plan: DataFrame) -> DataFrame:
    """Per runnable job: eligible, pending and per-outcome candidate counts (zeros included)."""
    key = ["job_order", "job_name"]
    j = jobs.select("job_order", F.col("name").alias("job_name")).distinct()
    e = eligible.groupBy(*key).agg(F.count(F.lit(1)).alias("eligible"))
    aggs = [F.count(F.lit(1)).alias("pending")] + [
        F.count_if(F.col("outcome") == o).alias(name) for name, o in OUTCOME_COUNTERS
    ]
    p = plan.groupBy(*key).agg(*aggs)
    out = j.join(e, key, "left").join(p, key, "left")
    cols = ["eligible", "pending"] + [n for n, _ in OUTCOME_COUNTERS]
    return out.select(*key, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# Reference SQL (DuckDB) for tenant_summary: receiving tenants with replica and mirror counts.
TENANT_SUMMARY_SQL = r"""
WITH u AS (SELECT target_user_id AS user_id FROM asset_link UNION SELECT target_user_id FROM person_link),
r AS (SELECT target_user_id AS user_id, count(*) AS replicas FROM asset_link GROUP BY 1),
m AS (SELECT target_user_id AS user_id, count(DISTINCT target_person_id) AS mirrors FROM person_link GROUP BY 1)
SELECT u.user_id, a.name, a.email, coalesce(r.replicas, 0) AS replicas, coalesce(m.mirrors, 0) AS mirrors
FROM u LEFT JOIN account a ON a.id = u.user_id LEFT JOIN r ON r.user_id = u.user_id LEFT JOIN m ON m.user_id = u.user_id
ORDER BY a.email NULLS LAST
"""
