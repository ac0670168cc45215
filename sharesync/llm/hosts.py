"""Judge web pages by their host's reputation.

Labelled pages give each host a rate of bad outcomes. A host with few pages
borrows from its registered domain, that from its suffix, and that from all
pages: beta-binomial priors whose strength is estimated from how much rates
differ within a level. A host is blocked when even the lower bound of its rate
is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.util import bounded_broadcast
from ..session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Labels that, before a country's two letters, make a suffix under which others register (as in co.uk).
SECOND_LEVEL = "ac co com edu go gob gov gv ltd me mil ne net nom or org plc sch".split()

#: (verdict, host, path): a host stands for its subdomains too.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_of(url: str) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _last_labels(host: str, more: int) -> Column:
    """The suffix of a host with ``more`` labels before it."""
    double = F.col(host).rlike(rf"(^|\.)({'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}$")
    return F.when(double, F.substring_index(host, ".", -2 - more)).otherwise(F.substring_index(host, ".", -1 - more))


def _shrunk(rows: DataFrame) -> DataFrame:
    """Add to rows (n outcomes, k of them bad, mean of the level above) their Beta parameters, bad and good."""
    # Method of moments: how much more the rates differ than chance alone would make them.
    chance = F.col("mean") * (1 - F.col("mean"))
    excess = F.col("n") * F.pow(F.col("k") / F.col("n") - F.col("mean"), 2) - chance
    sums = rows.filter("n > 0").agg(F.sum(excess).alias("excess"), F.sum(chance * (F.col("n") - 1)).alias("most")).first()
    alike = min(0.5, max(0.001, sums.excess / sums.most)) if sums.most else 0.5
    strength = 1 / alike - 1
    return rows.withColumn("bad", F.col("k") + strength * F.col("mean")).withColumn("good", F.col("n") - F.col("k") + strength * (1 - F.col("mean")))


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The rate of bad pages of every host of ``pages`` (url), learned from ``outcomes`` (url, bad as 0 or 1).

    Returns host, n (labelled pages), k (bad ones), and the parameters bad and good of
    the rate's Beta distribution. The suffix is the last label of a host, or the last two
    if SECOND_LEVEL says so; the registered domain has one more. Without any outcome the rate is even.
    """
    known = outcomes.filter("bad is not null").groupBy(host_of("url").alias("host")).agg(F.sum("bad").alias("k"), F.count("*").alias("n"))
    hosts = pages.select(host_of("url").alias("host")).distinct().join(known, "host", "full").na.fill(0, ["k", "n"])
    hosts = cut_lineage(hosts.withColumn("domain", _last_labels("host", 1)).withColumn("suffix", _last_labels("host", 0)))
    total = hosts.agg(F.sum("k"), F.sum("n")).first()
    above = hosts.select("suffix").distinct().withColumn("mean", F.lit(((total[0] or 0) + 0.5) / ((total[1] or 0) + 1)))
    mean = F.col("bad") / (F.col("bad") + F.col("good"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(F.sum("k").alias("k"), F.sum("n").alias("n")).join(above, "suffix"))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("k").alias("k"), F.sum("n").alias("n")).join(suffixes.select("suffix", mean.alias("mean")), "suffix")
    domains = _shrunk(domains)
    return _shrunk(hosts.select("host", "domain", "k", "n").join(domains.select("domain", mean.alias("mean")), "domain")).select("host", "n", "k", "bad", "good")


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of verdict and rule; null if none does. For hand-kept lists."""
    longest = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(verdict).alias("verdict"), F.lit(h + p).alias("rule")))
        for verdict, h, p in longest
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict: string, rule: string>"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, limit: float = 0.5, sigmas: float = 1.64) -> DataFrame:
    """Allow or block each row of ``pages`` (page_id, url) by the rules or, without one, by its host's reputation.

    A host is blocked if its rate of bad pages, less ``sigmas`` standard deviations of
    what is known of it, is over ``limit``. Returns page_id, url, host, path, rule,
    bad_rate (the mean), bad_rate_low and verdict. A null url, or one without "://",
    has an empty host and path and shares the reputation of all such.
    """
    total = F.col("bad") + F.col("good")
    low = F.col("bad") / total - sigmas * F.sqrt(F.col("bad") * F.col("good") / (total * total * (total + 1)))
    hosts = host_reputation(pages, outcomes).select("host", (F.col("bad") / total).alias("bad_rate"), low.alias("bad_rate_low"))
    judged = pages.select("page_id", "url", host_of("url").alias("host"), path_of("url").alias("path"))
    judged = judged.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("matched.verdict", F.when(F.col("bad_rate_low") > limit, "block").otherwise("allow"))
    return judged.join(bounded_broadcast(cut_lineage(hosts)), "host", "left").select(
        "page_id", "url", "host", "path", F.col("matched.rule").alias("rule"), "bad_rate", "bad_rate_low", verdict.alias("verdict"))


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Allow or block every page. A page's path ends in the id of the document it shows, whose labels are its outcome."""
    pages, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("pages", "labels"))
    shown = F.regexp_extract(path_of("url"), r"/(\d{1,18})(\.html|/)?$", 1)
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")
    outcomes = pages.select("url", F.when(shown != "", shown).cast("long").alias("doc_id")).join(
        labels.groupBy("doc_id").agg(F.max(bad).alias("bad")), "doc_id")
    return filter_urls(pages, outcomes).drop("url")
