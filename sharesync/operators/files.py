"""Carrying out a manifest of file operations on the shared media filesystem.

The manifest (op, source_path, target_path) is a DataFrame; each partition is
handled by ``mapInPandas`` on the executors, which reach the same shared
filesystem.  Links are made here.  Files are never deleted: an ``unlink`` row tells
whether its file is still there, for the owner of the filesystem to remove.
Every operation is idempotent, so a retried task repeats harmlessly.
Paths that normalise outside the root, or whose real path (symlinks resolved)
leaves it, are refused.  Errors are reported per file, never raised.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame

OUTCOME_SCHEMA = "op string, source_path string, target_path string, outcome string, detail string"


def _inside(path: str, root: str) -> bool:
    norm = os.path.normpath(path)
    base = os.path.normpath(root)
    if not (norm == base or norm.startswith(base.rstrip("/") + "/")):
        return False
    # Also for a path that doesn't exist yet: one of its folders can be a link that leads outside.
    real, rbase = os.path.realpath(path), os.path.realpath(root)
    return real == rbase or real.startswith(rbase.rstrip("/") + "/")


def _one(op: str, src, tgt, root: str, dry_run: bool) -> tuple[str, str]:
    if tgt is None or tgt == "":
        return "refused", "no target path"
    if not _inside(tgt, root) or (op == "link" and (src is None or not _inside(src, root))):
        return "refused", "outside root"
    try:
        if op == "link":
            if os.path.lexists(tgt):
                return "exists", ""
            if not os.path.exists(src):
                return "source_missing", ""
            if dry_run:
                return "would_link", ""
            os.makedirs(os.path.dirname(tgt), exist_ok=True)
            try:
                os.link(src, tgt)
            except FileExistsError:
                return "exists", ""
            return "linked", ""
        if op == "unlink":
            if not os.path.lexists(tgt):
                return "absent", ""
            return "to_remove", ""
        return "refused", f"unknown op {op}"
    except OSError as exc:
        return "error", str(exc)


def apply_file_ops(manifest: DataFrame, root: str, dry_run: bool = False) -> DataFrame:
    """Per-operation outcomes of carrying out ``manifest`` under ``root``."""

    def run(batches):
        for pdf in batches:
            results = [_one(o, s, t, root, dry_run) for o, s, t in zip(pdf["op"], pdf["source_path"], pdf["target_path"])]
            yield pd.DataFrame({
                "op": pdf["op"], "source_path": pdf["source_path"], "target_path": pdf["target_path"],
                "outcome": [r[0] for r in results], "detail": [r[1] for r in results],
            })

    return manifest.select("op", "source_path", "target_path").mapInPandas(run, OUTCOME_SCHEMA)
