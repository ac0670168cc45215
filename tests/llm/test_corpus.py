"""The corpus operators on small made-up rows, against brute force, exact round trips or held-out labels.

All texts, credentials and pages here are invented for the tests.
"""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sharesync.llm import contamination, hosts, html, language_model, languages, near_duplicates, packing, quality, secrets, sharding

WORDS = "the river runs past old mills where people once ground corn and sold flour to towns further down its winding course".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"  # score: a name that operators use too


def prose(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + f" end{seed}"


@pytest.fixture(scope="module")
def texts():
    base = prose(1)
    return [
        (1, base), (2, base), (3, base + " more"), (4, prose(2)), (5, None), (6, ""), (7, " \n "), (8, "word"), (9, "Word"),
        (None, base), (1, base), (10, "é" * 5), (11, prose(3, 9000)), (12, "a\x0bb\xa0c"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", None, "x") for i, t in texts], SCHEMA)


def test_near_duplicates(docs, texts):
    got = [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, width=2).collect()]
    assert len(got) == len(texts)
    component = {i: c for i, _, c, _ in got}
    assert component[1] == component[2] == component[3] == component[None] == 1
    assert component[8] == component[9] == 8
    assert all(component[i] == i for i in (4, 5, 6, 7, 10, 11, 12))
    assert {n for i, n, _, _ in got if i in (5, 6, 7)} == {0}


def test_sketches_share_enough():
    assert near_duplicates.least_overlap(48, 80) < 48 * 0.8
    assert near_duplicates.least_overlap(48, 100) == 48
    assert near_duplicates.least_overlap(48, 80) == 19  # all but one in a billion pairs


def test_contamination(spark, docs, texts):
    passage = " ".join(prose(4).split()[:12])
    rows = [*((i, t) for i, t in texts), (20, f"x {passage.upper()}! y"), (21, " ".join(passage.split()[:9]))]
    items = spark.createDataFrame([(1, passage), (2, "Word"), (3, None), (4, ""), (5, passage)], "item_id long, text string")
    found = contamination.contamination(spark.createDataFrame(rows, "doc_id long, text string"), items)
    hit = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in found.collect() if r.contaminated}
    assert hit == {8: (1, 1, 1), 9: (1, 1, 1), 20: (14, 12, 2)}


def test_secrets(spark):
    key, commit = "b7db7aa4a5fcc78305", "1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae"
    text = f"password={key} then commit {commit} and card 4041894974608795."
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (3, ""), (4, "x" * 100_000)], "doc_id long, text string")
    found = {r.string: (r.start, r.is_secret) for r in secrets.with_starts(secrets.find_secrets(docs)).collect()}
    assert found == {key: (9, True), commit: (text.index(commit), False), "4041894974608795": (text.index("4041"), False)}
    masked = [r.text for r in secrets.redact_secrets(docs).orderBy("doc_id").collect()]
    assert masked == [text.replace(key, "<secret>")] * 2 + [None, "", "x" * 100_000]


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, capacity=512).collect()
    whole, filled = {}, {}
    for r in sorted(rows, key=lambda r: (r.row, r.piece)):
        assert r.start == len(whole.setdefault((r.doc_id, r.row), []))
        whole[(r.doc_id, r.row)] += r.ids
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    model = Tokenizer.from_file(path)
    want = sorted([*model.encode(t or "", add_special_tokens=False).ids, 1] for _, t in texts)
    assert sorted(whole.values()) == want
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(n for _, n in parts) <= 512


def test_special_tokens_and_marks_are_encoded_like_whole_texts():
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a<|endoftext|>b", "A <|ENDOFTEXT|> b", "it's 3.5, é. x., .. ,", None, "", "  ", "e\u0301. caf\u00c9, \u0130x. ab\x1ccd", "<|startoftext|>", "x", "a\x01b \x01"]
    model = Tokenizer.from_file(path)
    got = packing.WordTokenizer(path, remember=3).encode(pa.array(texts), 1)
    assert [i.tolist() for i in got] == [[*model.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def test_local_search_never_needs_more_bins():
    saved = []
    for seed in range(3):
        sizes = np.random.default_rng(seed).integers(1300, 1500, 500)
        bins = packing.pack(sizes, 4096)
        assert np.bincount(bins, sizes).max() <= 4096
        saved.append(len(set(packing.best_fit(sizes, 4096))) - len(set(bins)))
    assert min(saved) >= 0 and max(saved) > 0


def test_languages(spark):
    others = "la rivière coule devant les vieux moulins où des gens vendaient jadis leur farine aux villes plus loin".split()
    draw = np.random.default_rng(5)
    rows = [(i, " ".join(draw.choice(w, 12)), lang) for i, (w, lang) in enumerate([(WORDS, "en"), (others, "fr")] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "123 !?", None)], "doc_id long, text string, lang string")
    got = languages.identify_languages(docs, languages.train(docs)).collect()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 900)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 900} == {("und", 0.0)}


def test_shards_are_balanced_and_whole(docs, texts):
    from pyspark.sql import functions as F

    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    rows = sharding.balanced_shards(docs.select("doc_id", "text"), size, ["doc_id"], 3).collect()
    assert sorted(str(r.text) for r in rows) == sorted(str(t) for _, t in texts)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_quality_counts():
    text = "# one two three four five six seven\n# one two three four five six seven\n\n\n"
    assert quality.count_text(text.encode()) == (16, 56, 2, 1, 16, 2)
    assert quality.count_text(None) == quality.count_text(b" ") == (0,) * 6


def test_hosts(spark):
    urls = [(1, "http://A.net/x"), (2, "https://b.example.net/en/1"), (3, "http://bad.org/1"), (4, "http://good.org/1"), (5, None), (6, "no url")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.org/", 1)] * 60 + [("http://good.org/", 0)] * 60, "url string, bad int")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in hosts.filter_urls(pages, outcomes).collect()}
    assert got[1] == ("a.net", "net/", "block") and got[2] == ("b.example.net", "example.net/en/", "allow")
    assert got[3] == ("bad.org", None, "block") and got[4] == ("good.org", None, "allow")
    assert got[5][0] == got[6][0] == ""


def test_language_model_prefers_what_it_has_seen(docs, texts):
    from pyspark.sql import functions as F

    rows = {r.doc_id: r for r in language_model.score_texts(docs.withColumn("held_out", F.coalesce(F.col("doc_id") == 3, F.lit(False)))).collect()}
    count = {}
    for i, t in texts:
        for w in [*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), b""]:
            count[w] = count.get(w, 0) + (i != 3)
    total, kinds = sum(count.values()), sum(n > 0 for n in count.values())
    words = [*texts[2][1].encode().lower().split(), b""]
    want = sum(np.log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
    assert rows[3].train_tokens == total and rows[3].n_known == len(words) - 1
    assert abs(rows[3].base_score - want) < 1e-6 and rows[3].score > want


def test_language_model_keeps_rare_ngrams(spark):
    texts = [prose(9, 120_000), "a grey heron waits", "a grey heron waits here", "so a grey heron waits", "waits heron grey a", "grey"]
    docs = spark.createDataFrame([(i, t, i in (3, 4)) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    count = Counter()
    for i, text in enumerate(texts):
        words = [*text.split(), ""]
        count.update(tuple(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) + 1 - n) if i not in (3, 4))
    total, kinds = sum(n for g, n in count.items() if len(g) == 1), sum(len(g) == 1 for g in count)

    def chance(gram):
        if len(gram) == 1:
            return (count[gram] - 0.5) / total if count[gram] else 0.5 * kinds / total
        after = sum(n - 0.75 for g, n in count.items() if g[:-1] == gram[:-1] and n > 1)
        uses = count[gram[:-1]] or 1
        return (count[gram] - 0.75 if count[gram] > 1 else 0) / uses + (1 - after / uses) * chance(gram[1:])

    for i in (3, 4):
        words = [*texts[i].split(), ""]
        assert abs(got[i] - sum(np.log10(chance(tuple(words[max(0, k - 2) : k + 1]))) for k in range(len(words)))) < 1e-6
    assert got[3] > got[4] + 5  # the same words but one, in an order that was seen


def test_blocks_of_broken_html():
    found = html.blocks("<article class=x><p>One &amp; <b>two<p>three<br>four</article><script>no()</script><p title='>'>five")
    assert [t for _, t, _ in found] == ["One & two", "three four", "five"]
    assert [html.is_article(p) for p, _, _ in found] == [True, True, False]
    assert html.blocks(None) == html.blocks("") == []


def test_held_out_share():
    assert 0.2 < np.mean([zlib.crc32(str(i).encode()) % 4 == 2 for i in range(4000)]) < 0.3
