"""Selecting what each share job still has to copy, and deciding one outcome per candidate.

The flow is eligible -> unsynced -> (duplicate | path_escape | recovered |
target_already_mapped | checksum_conflict | clone).  Every step is a join or an
aggregation over whole tables; the job table is the only side broadcast, after
its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import replica_id
from ..functions.keys import stem
from ..functions.paths import path_escapes, remap_asset_path
from ..session import cut_lineage
from .jobs import runnable_jobs
from .util import bounded_broadcast

CANDIDATE_KEY = ("job_order", "job_name", "asset_id")


def eligible_assets(cat: dict, jobs: DataFrame | None = None) -> DataFrame:
    """(job, asset) pairs: live, fully processed source assets under the job's source prefix.

    Output carries what later steps need: the job's fields and the asset's path,
    name and checksum.
    """
    jobs = runnable_jobs(cat["share_job"], cat["account"]) if jobs is None else jobs
    jobs = bounded_broadcast(jobs)
    assets = cat["media_asset"].filter(F.col("deletedAt").isNull()).select(
        F.col("id").alias("asset_id"), "ownerId", "originalPath", "originalFileName", "checksum",
    )
    pairs = assets.join(
        jobs,
        (F.col("ownerId") == F.col("source_user_id")) & F.col("originalPath").startswith(F.col("source_path_prefix")),
    )
    processed = (
        cat["media_job_status"]
        .filter(F.col("metadataExtractedAt").isNotNull() & F.col("facesRecognizedAt").isNotNull())
        .select(F.col("assetId").alias("asset_id"))
    )
    embedded = cat["smart_vector"].select(F.col("assetId").alias("asset_id"))
    pairs = pairs.join(processed, "asset_id", "left_semi").join(embedded, "asset_id", "left_semi")
    return pairs.select(
        "job_order", F.col("name").alias("job_name"), "asset_id", "source_user_id", "target_user_id",
        "target_library_id", "source_path_prefix", "target_path_prefix", "album_id",
        "originalPath", "originalFileName", "checksum",
    )


def unsynced_assets(cat: dict, eligible: DataFrame | None = None) -> DataFrame:
    """Eligible pairs the target tenant still lacks, claimed by its first job only.

    Drops pairs already mapped or skipped for that target user, then keeps, per
    (asset, target user), the job with the lowest (job_order, job_name).  The
    choice is a min-of-struct aggregate, so it is combined map-side before the
    shuffle.  Adds the remapped ``target_path`` and the ``escapes`` flag.
    """
    e = eligible_assets(cat) if eligible is None else eligible
    mapped = cat["asset_link"].select(F.col("source_asset_id").alias("asset_id"), "target_user_id")
    skipped = cat["skip_list"].select(F.col("source_asset_id").alias("asset_id"), "target_user_id")
    e = e.join(mapped, ["asset_id", "target_user_id"], "left_anti").join(
        skipped, ["asset_id", "target_user_id"], "left_anti"
    )
    rest = [c for c in e.columns if c not in ("asset_id", "target_user_id", "job_order", "job_name")]
    first = e.groupBy("asset_id", "target_user_id").agg(
        F.min(F.struct("job_order", "job_name", *rest)).alias("j")
    )
    out = first.select("asset_id", "target_user_id", "j.*")
    return out.withColumn(
        "target_path", remap_asset_path("originalPath", "source_path_prefix", "target_path_prefix")
    ).withColumn("escapes", path_escapes("originalPath", "source_path_prefix", "target_path_prefix"))


def _capture(cat: dict) -> DataFrame:
    return cat["media_exif"].select(F.col("assetId").alias("asset_id"), F.col("dateTimeOriginal").alias("capture_at"))


def ingest_duplicates(cat: dict, unsynced: DataFrame | None = None) -> DataFrame:
    """Candidates whose target tenant already owns a live asset with the same stem and capture instant.

    Only target assets outside the job's library count (NULL library counts as
    outside); an empty stem or a missing capture time never matches.  The join key
    includes the capture instant, so repeated stems such as ``IMG_0001`` do not
    skew it.
    """
    u = unsynced_assets(cat) if unsynced is None else unsynced
    cand = (
        u.join(_capture(cat), "asset_id", "left")
        .withColumn("c_stem", stem("originalFileName"))
        .filter(F.col("capture_at").isNotNull() & (F.col("c_stem") != ""))
        .select(*CANDIDATE_KEY, "target_user_id", "target_library_id", "c_stem", "capture_at")
    )
    owned = (
        cat["media_asset"].filter(F.col("deletedAt").isNull())
        .select(F.col("id").alias("o_id"), F.col("ownerId").alias("o_owner"), F.col("libraryId").alias("o_library"),
                stem("originalFileName").alias("o_stem"))
        .filter(F.col("o_stem") != "")
        .join(cat["media_exif"].select(F.col("assetId").alias("o_id"), F.col("dateTimeOriginal").alias("o_capture")),
              "o_id")
        .filter(F.col("o_capture").isNotNull())
    )
    m = cand.join(
        owned,
        (F.col("o_owner") == F.col("target_user_id")) & (F.col("o_stem") == F.col("c_stem"))
        & (F.col("o_capture") == F.col("capture_at")) & ~F.col("o_library").eqNullSafe(F.col("target_library_id")),
    )
    return m.groupBy(*CANDIDATE_KEY).agg(F.count(F.lit(1)).alias("match_count"))


def _not_duplicate(u: DataFrame, dups: DataFrame) -> DataFrame:
    return u.join(dups.select(*CANDIDATE_KEY), list(CANDIDATE_KEY), "left_anti")


def recover_mappings(cat: dict, unsynced: DataFrame | None = None, dups: DataFrame | None = None) -> DataFrame:
    """Candidates whose replica already sits at the remapped path.

    The match is a live asset of the target user in the job's library with exactly
    that path (lowest id if several).  It is ``recovered`` unless the matched asset
    is already some mapping's target or a candidate with a lower source id claims it.
    """
    u = unsynced_assets(cat) if unsynced is None else unsynced
    d = ingest_duplicates(cat, u) if dups is None else dups
    c = _not_duplicate(u, d).filter(~F.col("escapes"))
    existing = cat["media_asset"].filter(F.col("deletedAt").isNull()).select(
        F.col("id").alias("m_id"), F.col("ownerId").alias("m_owner"), F.col("libraryId").alias("m_library"),
        F.col("originalPath").alias("m_path"),
    )
    m = (
        c.join(existing, (F.col("m_owner") == F.col("target_user_id")) & (F.col("m_library") == F.col("target_library_id"))
               & (F.col("m_path") == F.col("target_path")))
        .groupBy(*CANDIDATE_KEY).agg(F.min("m_id").alias("target_asset_id"))
    )
    mapped_targets = cat["asset_link"].select(F.col("target_asset_id").alias("mt")).distinct()
    w = Window.partitionBy("target_asset_id")
    m = m.withColumn("first_claim", F.min("asset_id").over(w))
    m = m.join(mapped_targets, F.col("mt") == F.col("target_asset_id"), "left")
    outcome = F.when(F.col("mt").isNotNull() | (F.col("asset_id") != F.col("first_claim")), F.lit("target_already_mapped")) \
        .otherwise(F.lit("recovered"))
    return m.select(*CANDIDATE_KEY, "target_asset_id", outcome.alias("outcome"))


def checksum_conflicts(cat: dict, unsynced: DataFrame | None = None, dups: DataFrame | None = None,
                       recovered: DataFrame | None = None) -> DataFrame:
    """Candidates whose copy would repeat an (owner, library, checksum) triple.

    Against existing assets (trashed included) the lowest existing id is reported;
    otherwise, among candidates sharing a triple, all but the lowest source id conflict.
    """
    u = unsynced_assets(cat) if unsynced is None else unsynced
    d = ingest_duplicates(cat, u) if dups is None else dups
    r = recover_mappings(cat, u, d) if recovered is None else recovered
    c = (
        _not_duplicate(u, d).filter(~F.col("escapes"))
        .join(r.select(*CANDIDATE_KEY), list(CANDIDATE_KEY), "left_anti")
        .select(*CANDIDATE_KEY, "target_user_id", "target_library_id", "checksum")
    )
    existing = cat["media_asset"].select(
        F.col("id").alias("x_id"), F.col("ownerId").alias("x_owner"), F.col("libraryId").alias("x_library"),
        F.col("checksum").alias("x_checksum"),
    )
    against_existing = (
        c.join(existing, (F.col("x_owner") == F.col("target_user_id")) & (F.col("x_library") == F.col("target_library_id"))
               & (F.col("x_checksum") == F.col("checksum")))
        .groupBy(*CANDIDATE_KEY).agg(F.min("x_id").alias("existing_id"))
    )
    w = Window.partitionBy("target_user_id", "target_library_id", "checksum")
    within = c.withColumn("lowest", F.min("asset_id").over(w))
    out = within.join(against_existing, list(CANDIDATE_KEY), "left")
    conflict_with = F.coalesce(F.col("existing_id"), F.when(F.col("asset_id") != F.col("lowest"), F.col("lowest")))
    return out.select(*CANDIDATE_KEY, conflict_with.alias("conflict_with")).filter(F.col("conflict_with").isNotNull())


def share_plan_parts(cat: dict, unsynced: DataFrame | None = None) -> dict:
    """The plan's intermediate frames, so callers can reuse them without recomputing.

    Each stage is checkpointed into the shared checkpoint folder: candidates are a
    small fraction of the catalog, and later stages then start from short plans
    instead of re-deriving the candidate set from every table.
    """
    u = cut_lineage(unsynced_assets(cat) if unsynced is None else unsynced)
    # Candidates are compared with what their target users have, the last two steps with what is in the jobs' libraries.
    libraries = cut_lineage(u.select("target_user_id", "target_library_id").distinct())
    owners = bounded_broadcast(libraries.select("target_user_id").distinct())
    owned = {**cat, "media_asset": cat["media_asset"].join(owners, F.col("ownerId") == F.col("target_user_id"), "left_semi")}
    shared = {**cat, "media_asset": cat["media_asset"].join(
        bounded_broadcast(libraries), (F.col("ownerId") == F.col("target_user_id")) & (F.col("libraryId") == F.col("target_library_id")), "left_semi")}
    d = cut_lineage(ingest_duplicates(owned, u))
    r = cut_lineage(recover_mappings(shared, u, d))
    x = cut_lineage(checksum_conflicts(shared, u, d, r))
    return {"unsynced": u, "duplicates": d, "recovered": r, "conflicts": x}


def quarantine_assets(cat: dict, parts: dict | None = None) -> DataFrame:
    """Candidates set aside with a reason: ``path_escape`` or ``target_already_mapped``."""
    p = share_plan_parts(cat) if parts is None else parts
    nd = _not_duplicate(p["unsynced"], p["duplicates"])
    escapes = nd.filter(F.col("escapes")).select(*CANDIDATE_KEY, F.lit("path_escape").alias("reason"))
    taken = p["recovered"].filter(F.col("outcome") == "target_already_mapped").select(
        *CANDIDATE_KEY, F.lit("target_already_mapped").alias("reason"))
    return escapes.unionByName(taken)


def share_plan(cat: dict, parts: dict | None = None) -> DataFrame:
    """One outcome per candidate, with its target path and (when known) its target asset id.

    Returns the candidate columns too, so cloning can continue from the plan
    without re-reading the job table.
    """
    p = share_plan_parts(cat) if parts is None else parts
    u = p["unsynced"]
    d = p["duplicates"].select(*CANDIDATE_KEY, F.lit(True).alias("is_dup"))
    r = p["recovered"].select(*CANDIDATE_KEY, F.col("target_asset_id").alias("r_target"), F.col("outcome").alias("r_outcome"))
    x = p["conflicts"].select(*CANDIDATE_KEY, F.lit(True).alias("is_conflict"))
    j = u.join(d, list(CANDIDATE_KEY), "left").join(r, list(CANDIDATE_KEY), "left").join(x, list(CANDIDATE_KEY), "left")
    outcome = (
        F.when(F.col("is_dup").isNotNull(), F.lit("duplicate"))
        .when(F.col("escapes"), F.lit("path_escape"))
        .when(F.col("r_outcome").isNotNull(), F.col("r_outcome"))
        .when(F.col("is_conflict").isNotNull(), F.lit("checksum_conflict"))
        .otherwise(F.lit("clone"))
    )
    j = j.withColumn("outcome", outcome)
    target = (
        F.when(F.col("outcome") == "recovered", F.col("r_target"))
        .when(F.col("outcome") == "clone", replica_id(F.col("asset_id"), F.col("target_user_id")))
    )
    return cut_lineage(j.withColumn("target_asset_id", target).drop("is_dup", "r_target", "r_outcome", "is_conflict"))


PLAN_COLUMNS = ("job_order", "job_name", "asset_id", "target_user_id", "outcome", "target_path", "target_asset_id")


# Reference SQL (DuckDB) for eligible_assets: one row per (job, live processed asset under the prefix).
ELIGIBLE_ASSETS_SQL = r"""
WITH jobs AS ({runnable})
SELECT j.job_order, j.name AS job_name, a.id AS asset_id, j.source_user_id, j.target_user_id
FROM media_asset a JOIN jobs j ON a.ownerId = j.source_user_id AND starts_with(a.originalPath, j.source_path_prefix)
WHERE a.deletedAt IS NULL
  AND EXISTS (SELECT 1 FROM media_job_status s WHERE s.assetId = a.id
              AND s.metadataExtractedAt IS NOT NULL AND s.facesRecognizedAt IS NOT NULL)
  AND EXISTS (SELECT 1 FROM smart_vector v WHERE v.assetId = a.id)
"""

# Reference SQL (DuckDB) for unsynced_assets: eligible pairs not mapped or skipped, first job per (asset, tenant).
UNSYNCED_ASSETS_SQL = r"""
WITH e AS ({eligible}),
r AS (
  SELECT e.*, row_number() OVER (PARTITION BY asset_id, target_user_id ORDER BY job_order, job_name) AS rn
  FROM e
  WHERE NOT EXISTS (SELECT 1 FROM asset_link l WHERE l.source_asset_id = e.asset_id AND l.target_user_id = e.target_user_id)
    AND NOT EXISTS (SELECT 1 FROM skip_list s WHERE s.source_asset_id = e.asset_id AND s.target_user_id = e.target_user_id)
)
SELECT job_order, job_name, asset_id, target_user_id FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB) for ingest_duplicates: same stem and capture instant outside the job's library.
INGEST_DUPLICATES_SQL = r"""
WITH jobs AS ({runnable}),
u AS ({unsynced}),
c AS (
  SELECT u.job_order, u.job_name, u.asset_id, u.target_user_id, j.target_library_id,
         regexp_replace(a.originalFileName, '\.[^.]+$', '') AS stem, x.dateTimeOriginal AS capture_at
  FROM u JOIN jobs j ON j.name = u.job_name AND j.job_order = u.job_order
  JOIN media_asset a ON a.id = u.asset_id LEFT JOIN media_exif x ON x.assetId = u.asset_id
)
SELECT c.job_order, c.job_name, c.asset_id, count(*) AS match_count
FROM c JOIN media_asset o ON o.ownerId = c.target_user_id AND o.deletedAt IS NULL
JOIN media_exif ox ON ox.assetId = o.id
WHERE c.stem <> '' AND c.capture_at IS NOT NULL AND ox.dateTimeOriginal = c.capture_at
  AND regexp_replace(o.originalFileName, '\.[^.]+$', '') = c.stem
  AND o.libraryId IS DISTINCT FROM c.target_library_id
GROUP BY 1, 2, 3
"""


def reference_sql(name: str) -> str:
    """The DuckDB reference SQL of a selection query, with its shared parts filled in."""
    from .jobs import RUNNABLE_JOBS_SQL

    eligible = ELIGIBLE_ASSETS_SQL.format(runnable=RUNNABLE_JOBS_SQL)
    unsynced = UNSYNCED_ASSETS_SQL.format(eligible=eligible)
    return {
        "eligible_assets": eligible,
        "unsynced_assets": unsynced,
        "ingest_duplicates": INGEST_DUPLICATES_SQL.format(runnable=RUNNABLE_JOBS_SQL, unsynced=unsynced),
    }[name]
