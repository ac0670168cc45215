"""Phrases against plain counts of all of them; all texts are made up."""

import re
from collections import Counter

import numpy as np
import pytest

from sharesync.llm import phrases

SCHEMA = "doc_id long, lang string, text string, n string, score string"  # n, score: names that the operator uses too


def plain_phrases(rows, top, least):
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        f = Counter()
        for one, text in rows:
            if (one or "und") == lang:
                lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                    w = re.findall(r"[^\x20\x09]+", piece)
                    f.update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), p, f[p[:k]], f[p[k:]]))
        longer = [(q, -a) for _, a, _, q, _, _ in found if len(q) == 3]
        found = [x for x in found if len(x[3]) == 3 or not any(x[3] in (q[:2], q[1:]) and 100 * a >= -50 * x[1] for q, a in longer)]
        out += [(lang, i + 1, s.decode(), -a, left, right, n, -score) for i, (score, a, s, _, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up_rows():
    random = np.random.default_rng(11)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = 1 / np.arange(1, 61)
    rows = []
    for i in range(60):
        text = " ".join(random.choice(vocabulary, 200, p=weights / weights.sum()))
        text = text.replace(" w7 ", " New York City ").replace(" w9 ", " ad hoc\t").replace(" w12 ", ". ").replace(" w13 ", "\x0b")
        rows.append((["en", "de", None][i % 3], text))
    return rows + [("en", None), ("en", ""), ("fr", "a b"), ("de", "é É"), ("en", rows[0][1]), ("und", "w1 w2")]


@pytest.mark.parametrize(("top", "chunk"), [(2000, 2_000_000), (5, 300), (40, 2_000_000)])
def test_phrases_equal_plain_counts(spark, monkeypatch, top, chunk):
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    monkeypatch.setattr(phrases, "SLICE", chunk)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, lang, text, "x", "x") for i, (lang, text) in enumerate(rows)], SCHEMA)
    found = sorted(tuple(r) for r in phrases.collocations(docs, top=top).collect())
    assert found == plain_phrases(rows, top, 10)


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**11 + 7, 10**12 + 3, 10**11 + 9), (3, 7, 5), (10**14, 10**14, 10**14)]
    found = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", phrases._score("a", "l", "r").alias("s"))
    assert all(r.s == 1_000_000 * r.a * r.a // (r.l * r.r) for r in found.collect())


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
