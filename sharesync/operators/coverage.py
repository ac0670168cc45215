"""What the share jobs explain, and what an operator has to look at: replicas without a job, failures, and purges in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from . import audit, cloning, selection
from .jobs import runnable_jobs
from .util import bounded_broadcast


def uncovered_replicas(cat: dict) -> DataFrame:
    """Live replicas of live sources that no runnable job explains, with the reason: no_job or outside_prefix.

    A path is cut at the lengths that the prefixes of its two tenants' jobs have, and
    the pieces are looked up by value. So the work grows with the number of different
    lengths, not with the number of jobs.
    """
    pair = ["source_user_id", "target_user_id"]
    jobs = runnable_jobs(cat["share_job"], cat["account"]).select(*pair, F.col("source_path_prefix").alias("prefix")).distinct()
    lengths = jobs.groupBy(*pair).agg(F.collect_set(F.length("prefix")).alias("lengths"))
    live = cat["media_asset"].filter("deletedAt is null")
    links = (
        cat["asset_link"].select(F.col("id").alias("link_id"), "source_asset_id", "target_asset_id", *pair)
        .join(live.select(F.col("id").alias("target_asset_id")), "target_asset_id", "left_semi")
        .join(live.select(F.col("id").alias("source_asset_id"), F.col("originalPath").alias("original_path")), "source_asset_id")
        .join(bounded_broadcast(lengths), pair, "left")
    )
    pieces = links.filter("lengths is not null").withColumn("length", F.explode("lengths")).withColumn(
        "prefix", F.expr("substring(original_path, 1, length)"))
    covered = pieces.join(bounded_broadcast(jobs), [*pair, "prefix"], "left_semi").select("link_id").distinct()
    reason = F.when(F.col("lengths").isNull(), "no_job").otherwise("outside_prefix")
    return links.join(covered, "link_id", "left_anti").select(
        "link_id", "source_asset_id", "target_asset_id", "target_user_id", "original_path", reason.alias("reason"))


def share_problems(cat: dict, plan: DataFrame) -> DataFrame:
    """Assets and derived files that the cycle of ``plan`` can't share, each with its job and the reason."""
    job = ["job_order", "job_name"]
    assets = plan.filter(F.col("outcome").isin("path_escape", "target_already_mapped")).select(
        F.lit("asset").alias("kind"), "target_user_id", F.col("asset_id").alias("item_id"), *job, F.col("outcome").alias("reason"),
        F.col("originalPath").alias("path"))
    _, dropped = cloning.copy_asset_files(cat, cloning.clones_with_sources(cat, plan))
    clones = plan.filter("outcome = 'clone'").select(F.col("target_asset_id").alias("replica_id"), "target_user_id", *job)
    files = dropped.join(clones, "replica_id").select(
        F.lit("file").alias("kind"), "target_user_id", F.col("file_id").alias("item_id"), *job, "reason", "path")
    return assets.unionByName(files)


def purge_preview(cat: dict, tenant: DataFrame) -> DataFrame:
    """What becomes of each replica of ``tenant`` (column tenant) if it is purged and the next cycle runs.

    ``outcome`` is the plan's, or why there is none: source_gone, skipped or
    not_eligible. ``restored`` says whether the next cycle brings the replica back.
    """
    links = (
        cat["asset_link"].join(tenant.select(F.col("tenant").alias("target_user_id")).distinct(), "target_user_id", "left_semi")
        .select(F.col("id").alias("link_id"), "source_asset_id", "target_asset_id", "target_user_id")
    )
    links = cut_lineage(links)
    replicas = cat["media_asset"].select(F.col("id").alias("target_asset_id")).join(links, "target_asset_id", "left_semi")
    links = cut_lineage(links.join(replicas, "target_asset_id", "left_semi"))
    report, changes = audit.purge_tenant(cat, tenant)
    purged = audit.apply_removal(cat, cut_lineage(report), cut_lineage(changes.filter("action != 'unlink'")))  # no file is touched here
    planned = selection.share_plan(purged).select(F.col("asset_id").alias("source_asset_id"), "target_user_id", F.col("outcome").alias("planned"), "target_path")
    planned = cut_lineage(planned.join(links, ["source_asset_id", "target_user_id"], "left_semi"))
    sources = purged["media_asset"].filter("deletedAt is null").select(F.col("id").alias("source_asset_id"), F.lit(True).alias("live"))
    sources = cut_lineage(sources.join(links, "source_asset_id", "left_semi"))
    skips = purged["skip_list"].select("source_asset_id", "target_user_id", F.lit(True).alias("skip")).distinct()
    pair = ["source_asset_id", "target_user_id"]
    found = links.join(planned, pair, "left").join(sources, "source_asset_id", "left").join(skips, pair, "left")
    outcome = F.coalesce("planned", F.when(F.col("live").isNull(), "source_gone").when(F.col("skip").isNotNull(), "skipped").otherwise("not_eligible"))
    return found.select("link_id", "source_asset_id", "target_asset_id", outcome.alias("outcome"),
                        outcome.isin("clone", "recovered").alias("restored"), "target_path")
