"""Fixed phrases of each language: words that stand together more often than their own counts explain.

Phrases are grown best first. Words and pairs are counted everywhere, but a pair is
grown to three words only if its counts allow a score that can still be among the
wanted ones: cut after the first word, a phrase scores at most its first pair's
share of that word, and cut before the last, its last pair's share of that one. Pairs
that are good enough themselves are also looked at with one more word on either side,
as a longer phrase may take their place. If too many of a language's pairs fall
to longer ones, the bound is lowered and the text is read again for that language.

Tasks find the pairs to grow in bitmaps of a fixed largest size. A pair that shares a
bit with another one costs some counting and changes no result.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.util import union_all
from ..session import cut_lineage
from .tokens import rows_of, utf8

MILLION = 1_000_000
#: Words that a task counts at once, and bytes of text that it splits at once.
CHUNK, SLICE = 2_000_000, 4_000_000
#: Most bits of a bitmap of pairs (16 MB).
MOST_BITS = 1 << 27
#: All marks that end a piece become full stops.
TO_STOPS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b".........")


def _pieces(batches):
    """(lang, list of pieces, each a list of words) for slices of whole texts that end with a piece."""
    for lang, text in rows_of(batches, "lang", "text"):
        text = (text or b"").lower().translate(TO_STOPS)
        start = 0
        while start < len(text):
            end = text.find(b".", start + SLICE)
            end = len(text) if end < 0 else end
            yield lang, [piece.split() for piece in text[start:end].split(b".")]
            start = end


def _keys(words, lang: str, seed: int) -> np.ndarray:
    """64-bit keys of a language's words."""
    seed = xxhash.xxh3_64_intdigest(lang.encode(), seed)
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words, repeat(seed))), ">i8").astype(np.int64)


def _word_counts(seed: int):
    def run(batches):
        counts: dict[str, Counter] = {}

        def batch():
            for lang, found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary()).cast(pa.string()),
                     pa.array(_keys(found, lang, seed), pa.int64()), pa.array(found.values(), pa.int64())], ["lang", "word", "key", "n"])

        size = 0
        for lang, pieces in _pieces(batches):
            found = counts.setdefault(lang, Counter())
            size -= len(found)
            found.update(chain.from_iterable(pieces))
            size += len(found)
            if size > CHUNK // 8:
                yield from batch()
                counts, size = {}, 0
        yield from batch()

    return run


def _has(bits: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    place = (first.view(np.uint64) ^ (second.view(np.uint64) >> np.uint64(1))) & np.uint64(64 * len(bits) - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrase_counts(length: int, seed: int, frontier: dict[str, np.ndarray] | None = None):
    """Count the phrases of two words, or those of three that ``frontier`` asks for."""

    def count(keys, pieces):
        keys, pieces = np.concatenate(keys), np.concatenate(pieces)
        at = np.nonzero(pieces[length - 1 :] == pieces[: len(pieces) - length + 1])[0]
        if frontier is not None:
            a, b, c = keys[at], keys[at + 1], keys[at + 2]
            at = at[_has(frontier["good"], a, b) | _has(frontier["good"], b, c) | (_has(frontier["starts"], a, b) & _has(frontier["ends"], b, c))]
        words, word = np.unique(keys, return_inverse=True)
        phrase = word[at]
        for k in range(1, length):
            phrase = np.unique(phrase * len(words) + word[at + k], return_inverse=True)[1]
        _, index, n = np.unique(phrase, return_index=True, return_counts=True)
        columns = [keys[at[index] + k] for k in range(length)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(n)], ["first", "second", "third"][:length] + ["n"])

    def run(batches):
        keys, pieces, size, number = [], [], 0, 0
        for lang, found in _pieces(batches):
            keys.append(_keys(chain.from_iterable(found), lang, seed))
            pieces.append(np.repeat(np.arange(number, number + len(found)), [len(p) for p in found]))
            size, number = size + len(keys[-1]), number + len(found)
            if size > CHUNK:
                yield count(keys, pieces)
                keys, pieces, size = [], [], 0
        if size:
            yield count(keys, pieces)

    return run


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)), in whole numbers of up to 38 digits."""
    return F.expr(f"(cast({a} as decimal(16,0)) * cast({a} as decimal(15,0)) * 1000000BD) div (cast({left} as decimal(16,0)) * cast({right} as decimal(16,0)))")


def _frontier(pairs: DataFrame) -> dict[str, np.ndarray]:
    """Bitmaps of the pairs that are good, that can start a good phrase and that can end one."""
    names = ("good", "starts", "ends")
    size = min(MOST_BITS, max(1 << 16, 1 << (32 * pairs.count()).bit_length()))
    place = F.expr(f"(first ^ shiftrightunsigned(second, 1)) & {size - 1}L")
    bit = F.expr("shiftleft(1L, int(place & 63))")
    words = pairs.withColumn("place", place).groupBy(F.shiftright("place", 6).alias("word")).agg(
        *[F.bit_or(F.when(F.col(c), bit).otherwise(F.lit(0).cast("long"))).alias(c) for c in names]).toArrow()
    bits = {c: np.zeros(size // 64, np.uint64) for c in names}
    for c in names:
        bits[c][words["word"].to_numpy()] = words[c].to_numpy().view(np.uint64)
    return bits


def _counted_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """(lang, word, key, n) of all words, and a seed under which no two of them share a key."""
    seed = 0
    while True:
        words = cut_lineage(docs.mapInArrow(_word_counts(seed), "lang string, word string, key long, n long")
                            .groupBy("lang", "word").agg(F.first("key").alias("key"), F.sum("n").alias("n")))
        if words.groupBy("key").count().filter("count > 1").isEmpty():
            return words, seed
        seed += 1


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, share: int = 50) -> DataFrame:
    """The ``top`` best phrases of two or three words for each language, by how much more often they occur than their parts suggest.

    ``docs`` needs lang and text; other columns are ignored. A phrase lies within one
    piece of text between the marks ``. , ; : ! ?`` and line ends, and occurs ``least`` times
    or more. It scores by its weakest cut into two parts: a million times its count squared over
    the parts' counts. A phrase goes if a longer one that holds it occurs at least ``share`` percent as often.
    Returns lang, rank, phrase, a (its count), l and r (the parts' counts), n (words of the
    language) and score. A null lang is ``und``; null and empty texts have no words; repeated rows count
    each time; texts count whole, whatever their length. Ties go to the more frequent phrase, then to the first in byte order.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8("text").alias("text"))
    words, seed = _counted_words(docs)
    frequent = words.filter(F.col("n") >= least)
    pairs = cut_lineage(docs.mapInArrow(_phrase_counts(2, seed), "first long, second long, n long")
                        .groupBy("first", "second").agg(F.sum("n").alias("a")).filter(F.col("a") >= least))
    pairs = cut_lineage(
        pairs.join(frequent.select("lang", F.col("key").alias("first"), F.col("n").alias("l")), "first")
        .join(frequent.select(F.col("key").alias("second"), F.col("n").alias("r")), "second").withColumn("score", _score("a", "l", "r")))
    scores = cut_lineage(pairs.groupBy("lang", "score").agg(F.count("*").alias("m")))
    open_langs, depth, settled = scores.select("lang").distinct(), 2 * top, []
    while not open_langs.isEmpty():
        # The bound: the score that this many pairs of the language reach, or none if it has fewer.
        reached = F.sum("m").over(Window.partitionBy("lang").orderBy(F.desc("score")))
        bounds = scores.join(open_langs, "lang").withColumn("reached", reached).groupBy("lang").agg(
            F.coalesce(F.max(F.when(F.col("reached") >= depth, F.col("score"))), F.lit(0).cast("long")).alias("bound"))
        bounds = cut_lineage(bounds)
        marked = cut_lineage(
            pairs.join(bounds, "lang").withColumn("good", F.col("score") >= F.col("bound"))
            .withColumn("starts", F.expr(f"cast(a as decimal(18,0)) * {MILLION} >= cast(bound as decimal(18,0)) * l"))
            .withColumn("ends", F.expr(f"cast(a as decimal(18,0)) * {MILLION} >= cast(bound as decimal(18,0)) * r")))
        reading = docs.join(F.broadcast(bounds.select("lang")), "lang", "left_semi") if settled else docs
        grown = reading.mapInArrow(_phrase_counts(3, seed, _frontier(marked.filter("good or starts or ends"))), "first long, second long, third long, n long")
        grown = cut_lineage(grown.groupBy("first", "second", "third").agg(F.sum("n").alias("a")).filter(F.col("a") >= least))
        longer = grown.select("first", "second", "a").unionByName(grown.select(F.col("second").alias("first"), F.col("third").alias("second"), "a"))
        longer = longer.groupBy("first", "second").agg(F.max("a").alias("longest"))
        twos = marked.filter("good").join(longer, ["first", "second"], "left").filter(F.coalesce(F.col("longest") * 100 < F.col("a") * share, F.lit(True)))
        threes = (
            grown.join(marked.select("lang", "bound", "first", "second", F.col("a").alias("start"), F.col("l").alias("head")), ["first", "second"])
            .join(marked.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("end"), F.col("r").alias("tail")), ["second", "third"])
            .withColumn("early", _score("a", "head", "end")).withColumn("late", _score("a", "start", "tail"))
            .withColumn("score", F.least("early", "late")).filter(F.col("score") >= F.col("bound"))
            .withColumn("l", F.when(F.col("early") <= F.col("late"), F.col("head")).otherwise(F.col("start")))
            .withColumn("r", F.when(F.col("early") <= F.col("late"), F.col("end")).otherwise(F.col("tail"))))
        columns = ("lang", "bound", "first", "second", "third", "a", "l", "r", "score")
        found = cut_lineage(twos.withColumn("third", F.lit(None).cast("long")).select(*columns).unionByName(threes.select(*columns)))
        enough = bounds.join(found.groupBy("lang").agg(F.count("*").alias("m")), "lang", "left").filter((F.col("bound") == 0) | (F.col("m") >= top)).select("lang")
        settled.append(found.join(enough, "lang", "left_semi"))
        open_langs, depth = cut_lineage(bounds.select("lang").join(enough, "lang", "left_anti")), 8 * depth

    found = union_all(settled) if settled else pairs.select("*", F.lit(None).cast("long").alias("third"))
    for place in ("first", "second", "third"):
        found = found.join(frequent.select(F.col("key").alias(place), F.col("word").alias(f"{place}_word")), place, "left")
    found = found.withColumn("phrase", F.concat_ws(" ", "first_word", "second_word", "third_word"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark, sf_dir: str) -> DataFrame:
    """Phrases of the whole documents table."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
