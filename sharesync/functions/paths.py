"""Path expressions, all native Column expressions (no Python per row).

Paths are plain strings: prefix tests are literal (``/a/b`` matches ``/a/bc``),
never patterns, since real paths contain ``_`` and ``%``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..contract import UPLOAD_ROOT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_path(path) -> Column:
    """Collapse ``.``, empty components and ``..`` (never above the root).

    A single leading ``/`` is kept; repeated leading slashes collapse to one.
    Built as a stack over the split components with ``aggregate``.
    """
    p = _col(path)
    parts = F.split(p, "/")
    stack = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda acc, x: F.when((x == "") | (x == "."), acc)
        .when(x == "..", F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
        .otherwise(F.concat(acc, F.array(x))),
    )
    joined = F.array_join(stack, "/")
    return F.when(p.isNull(), F.lit(None)).when(p.startswith("/"), F.concat(F.lit("/"), joined)).otherwise(joined)


def prefix_replaced(path, source_prefix, target_prefix) -> Column:
    """True when the job's prefix swap applies: both prefixes set and the path starts with the source one."""
    p, sp, tp = _col(path), _col(source_prefix), _col(target_prefix)
    return (
        sp.isNotNull() & tp.isNotNull() & (F.length(sp) > 0) & (F.length(tp) > 0) & p.startswith(sp)
    )


def remap_asset_path(path, source_prefix, target_prefix) -> Column:
    """Swap the source prefix for the target prefix (when it applies), then normalise."""
    p, sp, tp = _col(path), _col(source_prefix), _col(target_prefix)
    swapped = F.when(
        prefix_replaced(p, sp, tp), F.concat(tp, F.substring(p, F.length(sp) + 1, 1 << 30))
    ).otherwise(p)
    return normalize_path(swapped)


def path_escapes(path, source_prefix, target_prefix) -> Column:
    """True when the prefix was swapped but the normalised result left the target prefix."""
    tp = _col(target_prefix)
    remapped = remap_asset_path(path, source_prefix, target_prefix)
    return prefix_replaced(path, source_prefix, target_prefix) & ~remapped.startswith(tp)


def inside_root(path, root: str = UPLOAD_ROOT) -> Column:
    """Whole-component containment of the normalised path in ``root`` (``/data2`` is outside ``/data``)."""
    n = normalize_path(path)
    return (n == F.lit(root)) | n.startswith(F.lit(root.rstrip("/") + "/"))


def remap_components(path, source_owner, target_owner, source_asset, target_asset) -> Column:
    """Re-key each ``/``-separated component.

    A component equal to the source owner becomes the target owner; otherwise one
    starting with the source asset id has that prefix replaced by the target asset id.
    """
    p, so, to, sa, ta = (_col(x) for x in (path, source_owner, target_owner, source_asset, target_asset))
    parts = F.split(p, "/")
    mapped = F.transform(
        parts,
        lambda c: F.when(c == so, to)
        .when(c.startswith(sa), F.concat(ta, F.substring(c, F.length(sa) + 1, 1 << 30)))
        .otherwise(c),
    )
    return F.array_join(mapped, "/")


def components_changed(path, source_owner, source_asset) -> Column:
    """True when at least one component would be re-keyed by ``remap_components``."""
    p, so, sa = _col(path), _col(source_owner), _col(source_asset)
    return F.exists(F.split(p, "/"), lambda c: (c == so) | c.startswith(sa))


def last_extension(path) -> Column:
    """The last extension of the path's final component, dot included; empty if none.

    A leading dot alone (``.hidden``) is not an extension.
    """
    base = F.element_at(F.split(normalize_path(path), "/"), -1)
    return F.coalesce(F.regexp_extract(base, r"^.+(\.[^.]+)$", 1), F.lit(""))


def person_thumbnail_path(source_path, target_user, target_person, root: str = UPLOAD_ROOT) -> Column:
    """``root/thumbs/<user>/<id[0:2]>/<id[2:4]>/<id><ext>``; empty when the source is unusable."""
    sp, tu, tp = _col(source_path), _col(target_user), _col(target_person)
    built = F.concat(
        F.lit(root.rstrip("/") + "/thumbs/"), tu, F.lit("/"), F.substring(tp, 1, 2), F.lit("/"),
        F.substring(tp, 3, 2), F.lit("/"), tp, last_extension(sp),
    )
    usable = sp.isNotNull() & (sp != "") & inside_root(sp, root)
    return F.when(usable, built).otherwise(F.lit(""))
