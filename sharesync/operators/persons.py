"""People across tenants: canonical resolution, mirrors, adoption and metadata propagation.

A person link says "target person mirrors source person" for one target tenant.
Links form chains (a mirror of a mirror) and sometimes cycles.  A person's
origin is the source of its lowest-id-source link; the canonical person is where
the walk along origins stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import derived_id, mirror_person_id
from ..functions.paths import inside_root, person_thumbnail_path
from ..session import cut_lineage
from .graph import scc_min, walk
from .util import union_all


def origins(person_link: DataFrame) -> DataFrame:
    """(node, next): each mirrored person's origin, the lowest source id among its links."""
    return person_link.groupBy(F.col("target_person_id").alias("node")).agg(
        F.min("source_person_id").alias("next")
    )


def all_person_ids(cat: dict) -> DataFrame:
    pl = cat["person_link"]
    return (
        cat["face_person"].select(F.col("id").alias("start"))
        .union(pl.select(F.col("source_person_id").alias("start")))
        .union(pl.select(F.col("target_person_id").alias("start")))
        .filter(F.col("start").isNotNull())
        .distinct()
    )


def resolve_canonical_persons(cat: dict, starts: DataFrame | None = None) -> DataFrame:
    """(person_id, canonical_id, canonical_owner) for every person.

    On a cycle the walk stops at the first person visited twice; the canonical
    id and owner are NULL when the final person has no row.
    """
    s = all_person_ids(cat) if starts is None else starts
    w = walk(s, origins(cat["person_link"]))
    stop = F.coalesce(F.col("repeat"), F.col("last"))
    owners = cat["face_person"].select(F.col("id").alias("stop"), F.col("ownerId").alias("canonical_owner")).dropDuplicates(["stop"])
    r = w.select(F.col("start").alias("person_id"), stop.alias("stop")).join(owners, "stop", "left")
    return r.select(
        "person_id",
        F.when(F.col("canonical_owner").isNotNull(), F.col("stop")).alias("canonical_id"),
        "canonical_owner",
    )


def mirror_chain_depths(cat: dict) -> DataFrame:
    """(person_id, depth, cyclic, last_id) for every mirrored person."""
    starts = cat["person_link"].select(F.col("target_person_id").alias("start")).distinct()
    w = walk(starts, origins(cat["person_link"]))
    return w.select(
        F.col("start").alias("person_id"), "depth", F.col("repeat").isNotNull().alias("cyclic"),
        F.col("last").alias("last_id"),
    )


def _live_link_faces(cat: dict, faces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links whose source and target assets both exist, and their live source faces."""
    ids = cat["media_asset"].select(F.col("id"))
    links = (
        cat["asset_link"].select(F.col("id").alias("link_id"), "source_asset_id", "target_asset_id", "target_user_id")
        .join(ids.withColumnRenamed("id", "source_asset_id"), "source_asset_id", "left_semi")
        .join(ids.withColumnRenamed("id", "target_asset_id"), "target_asset_id", "left_semi")
    )
    live = faces.filter(F.col("deletedAt").isNull())
    return links, live


def face_box_matches(cat: dict, faces: DataFrame, people: DataFrame | None = None) -> DataFrame:
    """(link, source face, target face) pairs of live faces with identical boxes, with both persons.

    ``people`` restricts the source faces to those of some people (column source_person_id).
    """
    links, live = _live_link_faces(cat, faces)
    shown = live if people is None else live.join(people, F.col("personId") == people["source_person_id"], "left_semi")
    src = shown.select(
        F.col("assetId").alias("source_asset_id"), F.col("id").alias("source_face_id"),
        F.col("personId").alias("source_person_id"), *[F.col(b) for b in ("boundingBoxX1", "boundingBoxY1", "boundingBoxX2", "boundingBoxY2")],
    )
    tgt = live.select(
        F.col("assetId").alias("target_asset_id"), F.col("id").alias("target_face_id"),
        F.col("personId").alias("target_person_id"), *[F.col(b) for b in ("boundingBoxX1", "boundingBoxY1", "boundingBoxX2", "boundingBoxY2")],
    )
    sources = links.join(src, "source_asset_id")
    if people is not None:  # few faces, so those of the replicas need not be shuffled
        sources = cut_lineage(sources)
    j = sources.join(
        tgt, ["target_asset_id", "boundingBoxX1", "boundingBoxY1", "boundingBoxX2", "boundingBoxY2"]
    )
    return cut_lineage(j.select(
        "link_id", "target_user_id", "source_face_id", "target_face_id", "source_person_id", "target_person_id",
        "boundingBoxX1", "boundingBoxY1", "boundingBoxX2", "boundingBoxY2",
    ))


def broken_links(cat: dict) -> DataFrame:
    """(link_id, source_person_id, target_user_id) of person links whose mirror is gone."""
    people = cat["face_person"].select(F.col("id").alias("target_person_id"))
    return cat["person_link"].join(people, "target_person_id", "left_anti").select(F.col("id").alias("link_id"), "source_person_id", "target_user_id")


def adopt_surviving_persons(cat: dict, matches: DataFrame) -> DataFrame:
    """Person links whose mirror is gone: repoint to the target tenant's survivor, or drop.

    Candidates are the persons on box-matched target faces (for the same target
    tenant) whose source face carries the link's source person.  The pairs are
    reduced to distinct (source person, tenant, candidate) before joining, so a
    person on a large share of all faces does not skew the join.
    """
    persons = cat["face_person"].select(F.col("id").alias("cand"), F.col("ownerId").alias("cand_owner")).dropDuplicates(["cand"])
    broken = broken_links(cat)
    cands = (
        matches.filter(F.col("source_person_id").isNotNull() & F.col("target_person_id").isNotNull())
        .select("source_person_id", "target_user_id", F.col("target_person_id").alias("cand"))
        .distinct()
        .join(persons, "cand")
        .filter(F.col("cand_owner") == F.col("target_user_id"))
        .groupBy("source_person_id", "target_user_id").agg(F.min("cand").alias("survivor"))
    )
    j = broken.join(cands, ["source_person_id", "target_user_id"], "left")
    return j.select(
        "link_id", "source_person_id", "target_user_id", F.col("survivor").alias("new_target_person_id"),
        F.when(F.col("survivor").isNotNull(), F.lit("adopt")).otherwise(F.lit("delete")).alias("action"),
    )


def apply_adoptions(person_link: DataFrame, adoptions: DataFrame) -> DataFrame:
    """``person_link`` with the rows of ``adopt_surviving_persons`` repointed to their survivor, or dropped without one."""
    rows = adoptions.select(F.col("link_id").alias("id"), F.col("new_target_person_id").alias("survivor"), "action")
    j = person_link.join(rows, "id", "left").filter(F.coalesce("action", F.lit("")) != "delete")
    return j.withColumn("target_person_id", F.coalesce("survivor", "target_person_id")).select(*person_link.columns)


def mirror_links(cat: dict, created: DataFrame) -> DataFrame:
    """The ``person_link`` row of each mirror in ``created``."""
    owners = cat["face_person"].select(F.col("id").alias("source_person_id"), F.col("ownerId").alias("source_user_id"))
    new = created.select("source_person_id", F.col("id").alias("target_person_id"), F.col("ownerId").alias("target_user_id")).distinct()
    new = new.join(owners.dropDuplicates(["source_person_id"]), "source_person_id", "left")
    return new.withColumn("id", derived_id(F.lit("person_link"), "source_person_id", "target_user_id")).select(*cat["person_link"].columns)


def map_mirrors(cat: dict, created: DataFrame) -> DataFrame:
    """``person_link`` with one row for each mirror of ``created``.

    It takes the place of a mapping of the same pair, whose person no longer exists.
    """
    pair, new = ["source_person_id", "target_user_id"], mirror_links(cat, created)
    return cat["person_link"].join(new.select(*pair), pair, "left_anti").unionByName(new)


def needed_person_pairs(cat: dict, faces: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Distinct (source person, target tenant) over live, person-carrying source faces of live links.

    ``links`` restricts the mappings considered (columns source_asset_id, target_user_id).
    """
    all_links, live = _live_link_faces(cat, faces)
    links = all_links if links is None else links
    src = live.filter(F.col("personId").isNotNull()).select(
        F.col("assetId").alias("source_asset_id"), F.col("personId").alias("source_person_id")
    )
    return links.select("source_asset_id", "target_user_id").distinct().join(src, "source_asset_id").select(
        "source_person_id", "target_user_id"
    ).distinct()


def mirror_persons(cat: dict, faces: DataFrame, matches: DataFrame | None = None,
                   pairs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Each needed (person, tenant)'s own version, and the mirror person rows to create.

    Returns (decisions, created): decisions has source_person_id, target_user_id,
    canonical_id, target_person_id, action (own, mapped, adopted, created,
    unresolved); created holds new person rows, one per (canonical, tenant).
    """
    pairs = needed_person_pairs(cat, faces) if pairs is None else pairs
    if matches is None:  # survivors are only looked for where a mirror is gone
        matches = face_box_matches(cat, faces, cut_lineage(broken_links(cat).select("source_person_id").distinct()))
    canon = resolve_canonical_persons(cat, pairs.select(F.col("source_person_id").alias("start")).distinct())
    d = pairs.join(canon.withColumnRenamed("person_id", "source_person_id"), "source_person_id", "left")
    existing = cat["face_person"].select(F.col("id").alias("pl_target")).withColumn("pl_exists", F.lit(True)).dropDuplicates(["pl_target"])
    pl = cat["person_link"].select(
        F.col("id").alias("pl_id"), F.col("source_person_id").alias("canonical_id"), "target_user_id",
        F.col("target_person_id").alias("pl_target"),
    ).join(existing, "pl_target", "left")
    adopt = adopt_surviving_persons(cat, matches).select(F.col("link_id").alias("pl_id"), F.col("new_target_person_id").alias("survivor"))
    d = d.join(pl, ["canonical_id", "target_user_id"], "left").join(adopt, "pl_id", "left")
    derived = mirror_person_id(F.col("canonical_id"), F.col("target_user_id"))
    action = (
        F.when(F.col("canonical_id").isNull(), F.lit("unresolved"))
        .when(F.col("canonical_owner") == F.col("target_user_id"), F.lit("own"))
        .when(F.col("pl_exists").isNotNull(), F.lit("mapped"))
        .when(F.col("survivor").isNotNull(), F.lit("adopted"))
        .otherwise(F.lit("created"))
    )
    d = d.withColumn("action", action)
    target = (
        F.when(F.col("action") == "own", F.col("canonical_id"))
        .when(F.col("action") == "mapped", F.col("pl_target"))
        .when(F.col("action") == "adopted", F.col("survivor"))
        .when(F.col("action") == "created", derived)
    )
    decisions = cut_lineage(
        d.select("source_person_id", "target_user_id", "canonical_id", target.alias("target_person_id"), "action"))
    created = created_mirrors(cat, decisions)
    return decisions, created


def created_mirrors(cat: dict, decisions: DataFrame) -> DataFrame:
    """New mirror person rows, copying the canonical person's name, flags, birth date and colour."""
    src = cat["face_person"].dropDuplicates(["id"]).select(
        F.col("id").alias("canonical_id"), "name", "isHidden", "birthDate", "color", F.col("thumbnailPath").alias("src_thumb")
    )
    c = decisions.filter(F.col("action") == "created").select("canonical_id", "target_user_id", "target_person_id").distinct()
    j = c.join(src, "canonical_id")
    return j.select(
        F.col("target_person_id").alias("id"), F.col("target_user_id").alias("ownerId"), "name",
        person_thumbnail_path("src_thumb", "target_user_id", "target_person_id").alias("thumbnailPath"),
        F.lit(None).cast("string").alias("faceAssetId"), "color", "birthDate", "isHidden",
        F.lit(False).alias("isFavorite"), F.col("canonical_id").alias("source_person_id"),
    )


def followed_persons(cat: dict) -> DataFrame:
    """(node, next): the person whose name and hidden flag each mirror takes over, the lowest of its sources.

    Only links between existing people count. The person with the lowest id of a link
    cycle follows nobody, so mutual mirrors settle on its values.
    """
    ids = cat["face_person"].select("id").distinct()
    links = (
        cat["person_link"].select("source_person_id", "target_person_id")
        .join(ids.withColumnRenamed("id", "source_person_id"), "source_person_id", "left_semi")
        .join(ids.withColumnRenamed("id", "target_person_id"), "target_person_id", "left_semi")
    )
    cycles = scc_min(links.select(F.col("source_person_id").alias("src"), F.col("target_person_id").alias("dst")))
    return cut_lineage(origins(links).join(cycles.filter("node = scc_min"), "node", "left_anti"))


def sync_person_field(cat: dict, field: str, followed: DataFrame | None = None) -> DataFrame:
    """(person_id, old, new): one hop of propagation of ``field`` from origin persons to their mirrors."""
    followed = followed_persons(cat) if followed is None else followed
    values = cat["face_person"].dropDuplicates(["id"]).select("id", field)
    hops = followed.join(values.select(F.col("id").alias("next"), F.col(field).alias("new")), "next").join(
        values.select(F.col("id").alias("node"), F.col(field).alias("old")), "node")
    return hops.filter(~F.col("old").eqNullSafe(F.col("new"))).select(F.col("node").alias("person_id"), "old", "new")


def backfill_person_thumbnails(cat: dict) -> DataFrame:
    """Mirrors with no thumbnail that get one linked from their lowest-id origin's usable thumbnail."""
    p = cat["face_person"].dropDuplicates(["id"])
    links = (
        cat["person_link"].select("source_person_id", "target_person_id", "target_user_id")
        .join(p.select(F.col("id").alias("source_person_id"), F.col("thumbnailPath").alias("source_path")), "source_person_id")
        .join(p.select(F.col("id").alias("target_person_id"), F.col("thumbnailPath").alias("old")), "target_person_id")
        .filter((F.col("old").isNull() | (F.col("old") == "")) & F.col("source_path").isNotNull()
                & (F.col("source_path") != "") & inside_root("source_path"))
    )
    best = links.groupBy("target_person_id").agg(
        F.min(F.struct("source_person_id", "source_path", "target_user_id", "old")).alias("b")
    )
    return best.select(
        F.col("target_person_id").alias("person_id"), F.col("b.source_path").alias("source_path"),
        person_thumbnail_path(F.col("b.source_path"), F.col("b.target_user_id"), F.col("target_person_id")).alias("new_path"),
        F.col("b.old").alias("old"),
    )


def person_metadata_changes(cat: dict) -> DataFrame:
    """(person_id, field, old_value, new_value) for names, hidden flags and thumbnails, one hop each."""
    followed = followed_persons(cat)
    names = sync_person_field(cat, "name", followed).select(
        "person_id", F.lit("name").alias("field"), F.col("old").alias("old_value"), F.col("new").alias("new_value"))
    hidden = sync_person_field(cat, "isHidden", followed).select(
        "person_id", F.lit("isHidden").alias("field"), F.col("old").cast("string").alias("old_value"),
        F.col("new").cast("string").alias("new_value"))
    thumbs = backfill_person_thumbnails(cat).select(
        "person_id", F.lit("thumbnailPath").alias("field"), F.col("old").alias("old_value"),
        F.col("new_path").alias("new_value"))
    return union_all([names, hidden, thumbs])


def person_value_convergence(cat: dict) -> DataFrame:
    """(person_id, name, isHidden) of every linked person once names and hidden flags have settled.

    The values are those of the person at the end of the walk along ``followed_persons``.
    Where crossing cycles leave a loop without an end, its lowest person takes that place.
    """
    values = cat["face_person"].dropDuplicates(["id"]).select("id", "name", "isHidden")
    linked = cat["person_link"].select(F.col("target_person_id").alias("id")).distinct()
    ends = walk(values.join(linked, "id", "left_semi").select(F.col("id").alias("start")), followed_persons(cat))
    return ends.select(F.col("start").alias("person_id"), F.coalesce("lowest", "last").alias("id")).join(values, "id").select(
        "person_id", "name", "isHidden")


# Reference SQL (DuckDB) for face_box_matches: live faces of both sides of a live mapping with equal boxes.
FACE_BOX_MATCHES_SQL = r"""
WITH f AS (SELECT DISTINCT * FROM media_face WHERE deletedAt IS NULL),
l AS (SELECT * FROM asset_link WHERE source_asset_id IN (SELECT id FROM media_asset)
                                AND target_asset_id IN (SELECT id FROM media_asset))
SELECT l.id AS link_id, s.id AS source_face_id, t.id AS target_face_id, s.personId AS source_person_id,
       t.personId AS target_person_id
FROM l JOIN f s ON s.assetId = l.source_asset_id
JOIN f t ON t.assetId = l.target_asset_id AND t.boundingBoxX1 = s.boundingBoxX1 AND t.boundingBoxY1 = s.boundingBoxY1
        AND t.boundingBoxX2 = s.boundingBoxX2 AND t.boundingBoxY2 = s.boundingBoxY2
"""
