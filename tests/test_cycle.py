import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from sharesync.operators.cleanup import prune_stale_mappings
from sharesync.plans.cycle import sync_cycle
from sharesync.sources.catalog import read_catalog


def test_one_cycle_keeps_keys_and_counts(spark, data_dir):
    cat = read_catalog(spark, os.path.join(data_dir, "sf0.001"))
    result = sync_cycle(spark, cat, datetime(2027, 1, 1, tzinfo=timezone.utc))
    new = result["catalog"]
    stats = {r["counter"]: r["value"] for r in result["stats"].collect()}
    links = new["asset_link"]
    assert links.groupBy("source_asset_id", "target_user_id").count().filter("count > 1").count() == 0
    assert links.groupBy("target_asset_id").count().filter("count > 1").count() == 0
    assert prune_stale_mappings(new).count() == 0
    assert stats["assets_synced"] > 0
    # every mapping added this cycle is a synced asset; phase four may remove some old ones
    added = links.join(cat["asset_link"].select("id"), "id", "left_anti").count()
    assert added == stats["assets_synced"]
    assert new["face_person"].groupBy("id").count().filter("count > 1").count() == 0
    assert new["person_link"].groupBy("source_person_id", "target_user_id").count().filter("count > 1").count() == 0
    people = new["face_person"].select(F.col("id").alias("target_person_id"))
    assert new["person_link"].join(people, "target_person_id", "left_anti").count() == 0
    assert new["media_face"].filter(F.col("assetId").isNull()).count() == 0
