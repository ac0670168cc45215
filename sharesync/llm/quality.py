"""Quality rules whose limits come from the data: one set for each language and source.

Quantile sketches are counts of logarithmic buckets (as in DDSketch): they merge by
addition, so the result doesn't depend on how rows are partitioned, and a quantile
is off by one percent at most. A document fails where it lies far outside the
middle half of its group. Every group borrows a few typical values of its language
and of all rows: they decide in small groups and hardly count in large ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.util import bounded_broadcast
from ..session import cut_lineage
from .tokens import mixed, rows_of, utf8

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: White space and bytes that continue a character.
_NOT_COUNTED = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
GROWTH, LEAST = 1.02, 1e-3
#: Values that each group borrows from its language, and from all rows.
OF_LANGUAGE, OF_ALL = 20, 5

#: Measure: how it is computed, and the least spread that its group counts as having.
MEASURES = {
    "word_length": ("word_chars / greatest(n_words, 1)", 1.0),
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.1),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.1),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.1),
}


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The values of COUNTS for one whole text."""
    words = text.split() if text else []
    if not words:
        return (0,) * len(COUNTS)
    repeated = 0
    if len(words) > WINDOW:
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")
        n = len(hashes) - WINDOW + 1
        runs = np.zeros(n, np.uint64)
        for k in range(WINDOW):
            runs = mixed(runs + hashes[k : n + k])
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
        repeated = int(np.count_nonzero(np.cumsum(edges)))
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), len(text.translate(None, _NOT_COUNTED)), symbols, len(lines) - len(set(lines)), repeated, len(lines)


def _counted(batches):
    for batch in batches:
        rows = [count_text(text) for (text,) in rows_of([batch], "text")]
        columns = zip(*rows, strict=True) if rows else [[]] * len(COUNTS)
        rest = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), *(pa.array(c, pa.int64()) for c in columns)], [*rest, *COUNTS])


def _typical(sketch: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``rows`` values spread evenly over those of all groups with the same ``keys``, as a sketch."""
    of = Window.partitionBy(*keys, "measure")
    merged = sketch.groupBy(*keys, "measure", "least", "bucket").agg(F.sum("n").alias("n"))
    upto = F.floor(rows * F.sum("n").over(of.orderBy("bucket")) / F.sum("n").over(of) + 0.5)
    n = F.col("upto") - F.coalesce(F.lag("upto").over(of.orderBy("bucket")), F.lit(0))
    return merged.withColumn("upto", upto).withColumn("n", n).filter("n > 0").drop("upto")


def limits(counted: DataFrame, groups: list[str], far: float = 3.0) -> DataFrame:
    """(groups, measure, low, high): the middle half of each group's values, widened on both sides by ``far`` times its spread.

    The first of ``groups`` is the language.
    """
    values = F.array(*(F.struct(F.lit(k).alias("measure"), F.expr(v).alias("value"), F.lit(s).alias("least")) for k, (v, s) in MEASURES.items()))
    bucket = F.when(F.col("value") > LEAST, F.ceil(F.log(F.col("value") / LEAST) / np.log(GROWTH))).otherwise(0).cast("int")
    sketch = counted.filter("n_words > 0").select(*groups, F.inline(values)).groupBy(*groups, "measure", "least", bucket.alias("bucket")).agg(F.count("*").alias("n"))
    sketch = cut_lineage(sketch)
    names, language = sketch.select(*groups).distinct(), groups[0]
    typical = _typical(sketch, [language], OF_LANGUAGE).withColumnRenamed(language, "__language")
    columns = [*groups, "measure", "least", "bucket", "n"]
    sketch = sketch.select(columns).unionByName(names.join(typical, names[language].eqNullSafe(typical["__language"])).select(columns)).unionByName(
        names.crossJoin(_typical(sketch, [], OF_ALL)).select(columns)).groupBy(*columns[:-1]).agg(F.sum("n").alias("n"))
    of = Window.partitionBy(*groups, "measure")
    share = F.sum("n").over(of.orderBy("bucket")) / F.sum("n").over(of)
    value = F.when(F.col("bucket") == 0, 0.0).otherwise(LEAST * F.pow(F.lit(GROWTH), F.col("bucket") - 0.5))
    quartile = lambda q: F.min(F.when(F.col("share") >= q, F.col("value")))
    found = sketch.select(*groups, "measure", "least", value.alias("value"), share.alias("share")).groupBy(*groups, "measure", "least").agg(
        quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    spread = far * F.greatest(F.col("q3") - F.col("q1"), F.col("least"))
    return found.select(*groups, "measure", (F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Count, and keep or reject, every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, lang, source, the COUNTS, base_failed (under 20 words, or over 30
    percent of them in repeated windows), failed (the measures outside the limits of
    the language and source; nulls are a group of their own) and kept. Texts that are
    null or without words fail the base rules.
    """
    texts = docs.select("doc_id", "lang", "source", utf8("text").alias("text"))
    schema = texts.drop("text").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    counted = cut_lineage(texts.mapInArrow(_counted, schema))
    bounds = limits(counted, ["lang", "source"]).groupBy(F.col("lang").alias("__lang"), F.col("source").alias("__source")).agg(
        F.map_from_entries(F.collect_list(F.struct("measure", F.struct("low", "high")))).alias("bounds"))
    bounds = bounded_broadcast(cut_lineage(bounds))
    joined = counted.join(bounds, counted.lang.eqNullSafe(bounds["__lang"]) & counted.source.eqNullSafe(bounds["__source"]), "left")
    outside = [F.when((F.expr(v) < F.col("bounds")[k]["low"]) | (F.expr(v) > F.col("bounds")[k]["high"]), F.lit(k)) for k, (v, _) in MEASURES.items()]
    failed = F.when(F.col("n_words") > 0, F.array_compact(F.array(*outside))).otherwise(F.array().cast("array<string>"))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return joined.select("doc_id", "lang", "source", *COUNTS, base.alias("base_failed"), failed.alias("failed")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed") == 0))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """The quality rules' verdict on every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("lang", "source")
