"""Share jobs: validation, the runnable set, and waves of jobs that can run together.

Jobs are configuration rows.  Ids compare after trimming and lower-casing; names
compare exactly.  Job tables are small, but nothing here collects them: the only
values that reach the Spark driver are wave boundaries (one per wave).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID_FIELDS = ("source_user_id", "target_user_id", "target_library_id")
REQUIRED_FIELDS = ("name", "source_user_id", "target_user_id", "target_library_id",
                   "source_path_prefix", "target_path_prefix")
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
JOB_COLUMNS = ("name", "source_user_id", "target_user_id", "target_library_id", "source_path_prefix",
               "target_path_prefix", "album_id", "job_order")


def norm_id(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def normalized_jobs(share_job: DataFrame) -> DataFrame:
    """Distinct job rows with trimmed, lower-cased ids (album id NULL when blank)."""
    out = share_job.select(*JOB_COLUMNS).distinct()
    for c in ID_FIELDS:
        out = out.withColumn(c, norm_id(c))
    album = norm_id("album_id")
    return out.withColumn("album_id", F.when(album != "", album))


def job_violations(share_job: DataFrame, account: DataFrame, check_uuid: bool = True) -> DataFrame:
    """One row per (distinct job row, reason the job may not run).

    Reasons: missing_field, bad_uuid, duplicate_name, source_user_missing,
    target_user_missing, same_user; ``no_jobs`` alone when there are no jobs.
    """
    jobs = share_job.select(*JOB_COLUMNS).distinct()
    live = (
        account.filter(F.col("deletedAt").isNull())
        .select(norm_id("id").alias("acct"))
        .distinct()
    )
    names = jobs.groupBy("name").agg(F.count(F.lit(1)).alias("name_rows"))
    j = jobs.join(names, "name", "left")
    j = (
        j.join(live.withColumnRenamed("acct", "src_acct"), norm_id("source_user_id") == F.col("src_acct"), "left")
        .join(live.withColumnRenamed("acct", "tgt_acct"), norm_id("target_user_id") == F.col("tgt_acct"), "left")
    )
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.col(c).isNull() | (F.col(c) == "")
    bad = F.lit(False)
    if check_uuid:
        for c in ID_FIELDS:
            v = F.trim(F.col(c))
            bad = bad | (F.col(c).isNotNull() & (F.col(c) != "") & ~v.rlike(UUID_PATTERN))
        av = F.trim(F.col("album_id"))
        bad = bad | (F.col("album_id").isNotNull() & (av != "") & ~av.rlike(UUID_PATTERN))
    reasons = F.array(
        F.when(missing, F.lit("missing_field")),
        F.when(bad, F.lit("bad_uuid")),
        F.when(F.col("name_rows") > 1, F.lit("duplicate_name")),
        F.when(F.col("src_acct").isNull(), F.lit("source_user_missing")),
        F.when(F.col("tgt_acct").isNull(), F.lit("target_user_missing")),
        F.when(norm_id("source_user_id") == norm_id("target_user_id"), F.lit("same_user")),
    )
    per_job = (
        j.select("name", "job_order", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    )
    empty_marker = (
        share_job.agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == 0)
        .select(F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("job_order"),
                F.lit("no_jobs").alias("reason"))
    )
    return per_job.unionByName(empty_marker)


def runnable_jobs(share_job: DataFrame, account: DataFrame) -> DataFrame:
    """Normalised distinct jobs with no violation."""
    raw = share_job.select(*JOB_COLUMNS).distinct()
    bad = job_violations(share_job, account).select("name", "job_order").distinct()
    ok = raw.join(bad, (raw["name"].eqNullSafe(bad["name"])) & (raw["job_order"].eqNullSafe(bad["job_order"])),
                  "left_anti")
    return normalized_jobs(ok)


def job_waves(jobs: DataFrame) -> DataFrame:
    """Split ordered jobs into waves of jobs that can share one set-based pass.

    Jobs are ordered by (job_order, name).  A job joins the current wave unless its
    source or target user is the target of a job already in that wave.  For each job
    the latest earlier conflicting job is found with one equi-join; wave starts then
    follow from a short loop that moves one scalar per wave to the Spark driver.
    """
    key = F.struct("job_order", "name")
    j = jobs.select("name", "job_order", "source_user_id", "target_user_id").withColumn("k", key)
    earlier = j.select(F.col("k").alias("ek"), F.col("target_user_id").alias("etarget"))
    users = j.select("k", F.explode(F.array_distinct(F.array("source_user_id", "target_user_id"))).alias("u"))
    conflicts = (
        users.join(earlier, F.col("etarget") == F.col("u"))
        .filter(F.col("ek") < F.col("k"))
        .groupBy("k")
        .agg(F.max("ek").alias("last_conflict"))
    )
    jc = j.join(conflicts, "k", "left").cache()
    starts = []
    first = jc.agg(F.min("k").alias("s")).first()["s"]
    current = first
    while current is not None:
        starts.append(current)
        nxt = (
            jc.filter((F.col("k") > F.struct(F.lit(current["job_order"]), F.lit(current["name"])))
                      & (F.col("last_conflict") >= F.struct(F.lit(current["job_order"]), F.lit(current["name"]))))
            .agg(F.min("k").alias("s"))
            .first()["s"]
        )
        current = nxt
    wave = F.lit(0)
    for s in starts:
        wave = wave + F.when(F.col("k") >= F.struct(F.lit(s["job_order"]), F.lit(s["name"])), 1).otherwise(0)
    out = jc.withColumn("wave", wave.cast("int"))
    w = Window.partitionBy("wave").orderBy("job_order", "name")
    out = out.withColumn("position", F.row_number().over(w).cast("int"))
    return out.select("job_order", F.col("name").alias("job_name"), "wave", "position")


# Reference SQL (DuckDB) for the runnable job set, shared by the selection references.
RUNNABLE_JOBS_SQL = r"""
WITH j AS (SELECT DISTINCT name, source_user_id, target_user_id, target_library_id, source_path_prefix,
                           target_path_prefix, album_id, job_order FROM share_job),
live AS (SELECT DISTINCT lower(trim(id)) AS id FROM account WHERE deletedAt IS NULL),
names AS (SELECT name, count(*) AS n FROM j GROUP BY name),
flagged AS (
  SELECT j.name, j.job_order FROM j LEFT JOIN names ON j.name = names.name
  WHERE coalesce(j.name, '') = '' OR coalesce(j.source_user_id, '') = '' OR coalesce(j.target_user_id, '') = ''
     OR coalesce(j.target_library_id, '') = '' OR coalesce(j.source_path_prefix, '') = ''
     OR coalesce(j.target_path_prefix, '') = ''
     OR NOT regexp_matches(trim(j.source_user_id), '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')
     OR NOT regexp_matches(trim(j.target_user_id), '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')
     OR NOT regexp_matches(trim(j.target_library_id), '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')
     OR (coalesce(trim(j.album_id), '') <> '' AND NOT regexp_matches(trim(j.album_id), '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'))
     OR names.n > 1
     OR lower(trim(j.source_user_id)) NOT IN (SELECT id FROM live)
     OR lower(trim(j.target_user_id)) NOT IN (SELECT id FROM live)
     OR lower(trim(j.source_user_id)) = lower(trim(j.target_user_id))
)
SELECT DISTINCT name, lower(trim(source_user_id)) AS source_user_id, lower(trim(target_user_id)) AS target_user_id,
       lower(trim(target_library_id)) AS target_library_id, source_path_prefix, target_path_prefix, job_order
FROM j WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.name = j.name AND f.job_order = j.job_order)
"""

# Reference SQL (DuckDB) for validate_jobs: one row per (distinct job row, reason).
VALIDATE_JOBS_SQL = r"""
WITH j AS (SELECT DISTINCT name, source_user_id, target_user_id, target_library_id, source_path_prefix,
                           target_path_prefix, album_id, job_order FROM share_job),
live AS (SELECT DISTINCT lower(trim(id)) AS id FROM account WHERE deletedAt IS NULL),
names AS (SELECT name, count(*) AS n FROM j GROUP BY name),
u AS (SELECT '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$' AS p),
r AS (
  SELECT j.name, j.job_order, 'missing_field' AS reason FROM j
  WHERE coalesce(j.name, '') = '' OR coalesce(j.source_user_id, '') = '' OR coalesce(j.target_user_id, '') = ''
     OR coalesce(j.target_library_id, '') = '' OR coalesce(j.source_path_prefix, '') = ''
     OR coalesce(j.target_path_prefix, '') = ''
  UNION ALL
  SELECT j.name, j.job_order, 'bad_uuid' FROM j
  WHERE (coalesce(j.source_user_id, '') <> '' AND NOT regexp_matches(trim(j.source_user_id), (SELECT * FROM u)))
     OR (coalesce(j.target_user_id, '') <> '' AND NOT regexp_matches(trim(j.target_user_id), (SELECT * FROM u)))
     OR (coalesce(j.target_library_id, '') <> '' AND NOT regexp_matches(trim(j.target_library_id), (SELECT * FROM u)))
     OR (coalesce(j.album_id, '') <> '' AND trim(j.album_id) <> '' AND NOT regexp_matches(trim(j.album_id), (SELECT * FROM u)))
  UNION ALL
  SELECT j.name, j.job_order, 'duplicate_name' FROM j JOIN names ON names.name = j.name WHERE names.n > 1
  UNION ALL
  SELECT j.name, j.job_order, 'source_user_missing' FROM j
  WHERE j.source_user_id IS NULL OR lower(trim(j.source_user_id)) NOT IN (SELECT id FROM live)
  UNION ALL
  SELECT j.name, j.job_order, 'target_user_missing' FROM j
  WHERE j.target_user_id IS NULL OR lower(trim(j.target_user_id)) NOT IN (SELECT id FROM live)
  UNION ALL
  SELECT j.name, j.job_order, 'same_user' FROM j WHERE lower(trim(j.source_user_id)) = lower(trim(j.target_user_id))
)
SELECT * FROM r
UNION ALL
SELECT NULL, NULL, 'no_jobs' WHERE NOT EXISTS (SELECT 1 FROM share_job)
"""
