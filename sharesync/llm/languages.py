"""Language identification with string kernels.

Two texts are as alike as the share of letter n-grams (one to three letters)
that both contain. A few labelled texts are landmarks (Nyström): a text's
kernel values with them are its features, and one ridge regression for each
language tells it from the rest. Whole batches are scored by matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tokens import rows_of, utf8

#: Places for hashed n-grams; a text's presence vector.
SLOTS = 1 << 18
ORDERS = 3
_NOT_LETTERS = regex.compile(r"\P{L}+")
_SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
#: Characters that are hashed together, which bounds the memory of very long texts.
STEP = 1 << 20
#: Texts whose presence vectors exist at once.
TEXTS = 32


def presence(text: str) -> np.ndarray | None:
    """Which n-grams of lower-case letters and word borders occur in the whole text; None without any letter."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip()
    if not words:
        return None
    seen, words = np.zeros(SLOTS, bool), f" {words} "
    for start in range(0, len(words), STEP):
        codes = np.frombuffer(words[start : start + STEP + ORDERS - 1].encode("utf-32-le", "replace"), np.uint32)
        value = np.zeros(len(codes), np.uint32)
        for n in range(min(ORDERS, len(codes))):
            value = (value[: len(codes) - n] + codes[n:]) * _SPREAD[n]
            seen[(value ^ (value >> np.uint32(15))) % np.uint32(SLOTS)] = True
    return seen


def _vectors(places: list[np.ndarray]) -> np.ndarray:
    """Presence vectors from the places of their n-grams."""
    rows = np.zeros((len(places), SLOTS), bool)
    for row, at in zip(rows, places, strict=True):
        row[at] = True
    return rows


class KernelClassifier:
    """Kernel ridge regression, one versus the rest, on landmarks."""

    def __init__(self, texts: list[str], labels: list[str], landmarks: int = 24, ridge: float = 0.1):
        # Of each text only the places of its n-grams are kept; whole presence vectors exist for a few texts at once.
        known = [(np.flatnonzero(x).astype(np.int32), y) for x, y in ((presence(t), y) for t, y in zip(texts, labels, strict=True)) if x is not None]
        self.labels = sorted({y for _, y in known})
        if not self.labels:
            return
        rows = [x for x, _ in known]
        target = np.array([[1.0 if y == label else -1.0 for label in self.labels] for _, y in known])
        chosen = np.concatenate([np.flatnonzero(target[:, k] > 0)[:landmarks] for k in range(len(self.labels))])
        self.slots = np.unique(np.concatenate([rows[i] for i in chosen]))
        self.marks = np.zeros((len(self.slots), len(chosen)))
        for k, i in enumerate(chosen):
            self.marks[np.searchsorted(self.slots, rows[i]), k] = 1 / np.sqrt(len(rows[i]))
        kernel = np.concatenate([self._kernel(_vectors(rows[at : at + TEXTS])) for at in range(0, len(rows), TEXTS)])
        values, vectors = np.linalg.eigh(kernel[chosen].astype(float))
        good = values > 1e-6 * values.max()
        root = vectors[:, good] / np.sqrt(values[good])
        features = np.c_[kernel @ root, np.ones(len(rows))]
        # Each language counts the same, however many texts it has.
        weight = (1 / np.maximum(1, (target > 0).sum(0)))[target.argmax(1)][:, None]
        weight /= weight.mean()
        fit = np.linalg.solve(features.T @ (features * weight) + ridge * np.eye(features.shape[1]), features.T @ (target * weight))
        self.weights, self.bias = (root @ fit[:-1]).astype(np.float32), fit[-1].astype(np.float32)

    def _kernel(self, rows: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.count_nonzero(rows, axis=1).astype(np.float32))[:, None]
        return rows[:, self.slots].astype(np.float32) @ self.marks / size

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """A label and a score from 0 to 1 for each text: 0.5 and less if no language claims it."""
        rows = [presence(t) if t else None for t in texts]
        found = [("und", 0.0)] * len(texts)
        at = [i for i, r in enumerate(rows) if r is not None]
        if at and self.labels:
            scores = self._kernel(np.array([rows[i] for i in at])) @ self.weights + self.bias
            for i, k, s in zip(at, scores.argmax(1), scores.max(1), strict=True):
                found[i] = (self.labels[k], float(np.clip((s + 1) / 2, 0, 1)))
        return found


def held_out() -> Column:
    """Whether a document is kept from training: a quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _drawn(docs: DataFrame, each: int) -> list:
    """About ``each`` different labelled texts for every language, or all if there are fewer, drawn by a hash of the text."""
    known = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return []
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(each / n)) for lang, n in counts.items()))
    drawn = known.withColumn("order", F.pmod(F.xxhash64("text"), F.lit(1_000_003))).filter(F.col("order") < share * 1_000_003)
    rows = drawn.select("order", "lang", "text").dropDuplicates(["text"]).limit(2 * each * len(counts)).collect()
    return sorted(rows, key=lambda r: (r.order, r.text))


def train(docs: DataFrame, each: int = 150) -> KernelClassifier:
    """Fit on about ``each`` labelled texts for every language among those not held out."""
    rows = _drawn(docs.filter(~held_out()), each)
    return KernelClassifier([r.text for r in rows], [r.lang for r in rows])


def least_scores(docs: DataFrame, model: KernelClassifier, low: float = 0.05) -> dict[str, float]:
    """For each language of ``model`` the score under which a text is in none of them.

    Over all languages the scores of a text nearly add up to one, so one that nothing
    speaks for gets an equal share. The limit lies halfway from there to the ``low``
    quantile of all labelled texts that were held out from training, each text once. A language without
    such texts gets the lowest limit of the others. With a single language nothing tells texts apart, and all stay.
    """
    if len(model.labels) < 2:
        return dict.fromkeys(model.labels, 0.0)
    known = docs.filter(held_out() & F.col("text").isNotNull() & F.col("lang").isNotNull())
    judged = identify_languages(known.select("lang", F.xxhash64("text").alias("text_hash"), "text"), model)
    right = judged.filter("lang_pred = lang").groupBy("lang", "text_hash").agg(F.first("score").alias("score"))
    # Four decimals bound the number of different scores that the quantile keeps apart.
    quantiles = right.groupBy("lang").agg(F.percentile(F.round("score", 4), F.lit(low)).alias("score")).collect()
    equal = 1 / len(model.labels)
    limits = {r.lang: (equal + r.score) / 2 for r in quantiles}
    return dict.fromkeys(model.labels, min(limits.values(), default=0.0)) | limits


def identify_languages(docs: DataFrame, model: KernelClassifier) -> DataFrame:
    """The language of every whole text: all columns of ``docs`` but text, then lang_pred and score.

    A null text or one without a letter is ``und`` with score 0. Only the text is
    looked at. ``docs`` must not have columns lang_pred and score.
    """
    kept = [c for c in docs.columns if c != "text"]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                texts = [None if t is None else t.decode("utf-8", "replace") for t in part.column("__text").to_pylist()]
                labels, scores = zip(*model.predict(texts), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(labels, pa.string()), pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"])

    return docs.select(*kept, utf8("text").alias("__text")).mapInArrow(run, schema)


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), train(docs))
