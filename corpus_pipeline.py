"""Turn the documents table into packed training sequences, one stage after the other.

Each stage gets what its predecessor wrote and returns the columns of documents;
the last returns the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesync.llm.contamination import contamination
from sharesync.llm.languages import identify_languages, least_scores, train
from sharesync.llm.near_duplicates import near_duplicates
from sharesync.llm.packing import pack_documents
from sharesync.llm.secrets import redact_secrets
from sharesync.operators.util import bounded_broadcast
from sharesync.session import cut_lineage, scratch_path


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows of ``gone`` (doc_id, text_hash)."""
    gone = bounded_broadcast(cut_lineage(gone.distinct().toDF("__id", "__hash")), 2_000_000)
    return docs.join(gone, (F.xxhash64(docs["text"]) == gone["__hash"]) & docs["doc_id"].eqNullSafe(gone["__id"]), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that score lower than texts in their language do."""
    model = train(docs)
    least = F.coalesce(*(F.when(F.col("lang_pred") == label, F.lit(limit)) for label, limit in least_scores(docs, model).items()), F.lit(0.0))
    judged = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    judged = identify_languages(judged, model)
    return _without(docs, judged.filter((F.col("lang_pred") == "und") | (F.col("score") < least)).select("doc_id", "text_hash"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near copies, once."""
    groups = near_duplicates(docs)
    hashed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    out = _without(docs, groups.filter(~F.col("kept")).select("doc_id", "text_hash"))
    # Rows that repeat an id with its text are one document.
    repeated = hashed.groupBy("id", "text_hash").agg(F.count("*").alias("n")).filter("n > 1").select("id", "text_hash")
    repeated = cut_lineage(repeated)
    if repeated.isEmpty():
        return out
    twice = out.join(repeated, (F.xxhash64(out["text"]) == repeated["text_hash"]) & out["doc_id"].eqNullSafe(repeated["id"]), "left_semi")
    return _without(out, repeated).unionByName(twice.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.filter("contaminated").select("doc_id", "text_hash"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's rows are written before the next reads them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
