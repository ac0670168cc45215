"""Find benchmark passages in documents by a prefix-filtered join on rare words.

A window of an item occurs in a document only if each of its words does, so one
necessary word is enough to find it: the window's rarest by its count in the
documents. Occurrences of that word give the only place where the window can
lie; what fits into the document there is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.util import BROADCAST_MAX_ROWS, bounded_broadcast
from ..session import cut_lineage

#: What stands between words: ASCII characters that are neither letters nor digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str) -> Column:
    """The words of a text as they are written; an empty array for null."""
    return F.coalesce(F.array_remove(F.split(text, BETWEEN), ""), F.array().cast("array<string>"))


def exact(words: Column) -> Column:
    """Words joined by blanks, A-Z in lower case and every other character as it is."""
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(item_id, window array): each run of ``size`` words of an item, or all its words if there are fewer."""
    words = benchmark.select("item_id", words_of("text").alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    return words.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), F.lit(size)).alias("window"))


def _candidates(docs: DataFrame, keys: DataFrame, small: bool) -> DataFrame:
    """Places of ``docs`` where a window of ``keys`` would lie by its rarest word, with the document's ``words``.

    With ``small`` keys, which are broadcast, the words stay with each place, as nothing is shuffled. Otherwise
    only numbers and single words are, and the words of a document join its places afterwards.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of("text").alias("words"))
    kept = ["doc_id", "text_hash", "words"] if small else ["doc_id", "text_hash"]
    places = texts.withColumn("n_words", F.size("words")).select(*kept, "n_words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("offset") + 1
    fits = (start >= 1) & (start + F.col("length") - 1 <= F.col("n_words"))
    found = places.withColumn("word", F.lower("word")).join(keys, "word").filter(fits).select(*kept, start.alias("start"), "length", "window_id", "passage")
    if small:
        return found
    # Rows that repeat an id and its text have the same places.
    found = cut_lineage(found.distinct().withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"}))
    return texts.join(found, (F.col("text_hash") == F.col("__hash")) & F.col("doc_id").eqNullSafe(F.col("__id"))).drop("__id", "__hash")


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                          broadcast_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, DataFrame]:
    """Where windows of ``benchmark`` (item_id, text) occur in ``docs`` (doc_id, text).

    Returns two tables: passages (doc_id, text_hash, start, length, window_id) with
    the start counted in words from 1, and items (window_id, item_id). Texts
    without words hold and match nothing. Up to ``broadcast_rows`` different windows
    are sent to every task; more are joined by shuffles, with the same result.
    """
    windows = item_windows(benchmark, size).withColumn("passage", exact(F.col("window")))
    windows = cut_lineage(windows.withColumn("window_id", F.xxhash64("passage")))
    items = windows.select("window_id", "item_id").distinct()
    distinct = windows.dropDuplicates(["passage"]).select("window_id", "passage", "window")

    # F.lower also changes letters beyond A-Z. As a join key that only adds candidates; exact() decides.
    tokens = distinct.select("window_id", F.posexplode("window").alias("offset", "word")).withColumn("word", F.lower("word"))
    vocabulary = bounded_broadcast(tokens.select("word").distinct(), broadcast_rows)
    counts = (
        docs.select(F.explode(words_of("text")).alias("word")).select(F.lower("word").alias("word"))
        .join(vocabulary, "word", "left_semi").groupBy("word").agg(F.count("*").alias("uses"))
    )
    counts = cut_lineage(counts)
    absent = tokens.join(counts, "word", "left_anti").select("window_id").distinct()
    keys = (
        tokens.join(counts, "word").join(absent, "window_id", "left_anti")
        .groupBy("window_id").agg(F.min(F.struct("uses", "word", "offset")).alias("rarest"))
        .join(distinct, "window_id")
        .select("window_id", "passage", F.size("window").alias("length"), F.col("rarest.word").alias("word"), F.col("rarest.offset").alias("offset"))
    )
    keys = cut_lineage(keys)
    small = keys.count() <= broadcast_rows
    found = _candidates(docs, F.broadcast(keys) if small else keys, small)
    passages = found.filter(exact(F.slice("words", F.col("start"), F.col("length"))) == F.col("passage")).select(
        "doc_id", "text_hash", "start", "length", "window_id")
    return cut_lineage(passages), items


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """How much of each document lies in passages of ``benchmark``.

    Returns one row per row of ``docs``: doc_id, text_hash, n_words, n_hit (words
    inside any passage), n_items, items_sha256 (of the sorted item ids, joined by
    commas) and contaminated. A null or empty text has no words and is clean; rows
    that repeat an id and its text get the same result; items without an id count
    as passages but are not listed.
    """
    passages, items = contaminated_passages(docs, benchmark, size, broadcast_rows)
    document = ["doc_id", "text_hash"]
    hit = (
        passages.select(*document, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
        .groupBy(*document).agg(F.count("*").alias("n_hit"))
    )
    listed = (
        passages.select(*document, "window_id").distinct().join(items, "window_id")
        .groupBy(*document).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    found = hit.join(listed, (hit.text_hash == listed.text_hash) & hit.doc_id.eqNullSafe(listed.doc_id)).select(
        hit.doc_id.alias("hit_id"), hit.text_hash.alias("hit_hash"), "n_hit", "item_ids")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of("text")).cast("long").alias("n_words"))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(found, (F.col("text_hash") == F.col("hit_hash")) & F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        *document, "n_words", n_hit.alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_contamination(spark, sf_dir: str) -> DataFrame:
    """Benchmark passages in the whole documents table, by windows of ten words."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(docs, benchmark).drop("text_hash")
