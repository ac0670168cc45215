"""The language model over several chunks of texts, which are made up for the test."""

from collections import Counter

import numpy as np

from sharesync import session
from sharesync.llm import language_model


def test_scores_over_many_chunks_and_little_is_stored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: str(tmp_path))
    draw = np.random.default_rng(8)
    vocabulary = np.array([f"word{k}" for k in range(3000)])
    texts = [" ".join(vocabulary[(draw.random(n) ** 3 * 3000).astype(int)]) for n in draw.integers(0, 9000, 60)] + [None, "never seen", vocabulary[0]]
    rows = [(i, t, i % 5 == 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(5)
    cleaned = spark.conf.get(session.SHUFFLE_CLEANUP)
    got = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    assert spark.conf.get(session.SHUFFLE_CLEANUP) == cleaned
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert stored < 1.5 * sum(len(t or "") for t in texts)

    count, words = Counter(), [[*(t or "").split(), ""] for t in texts]
    for w, (_, _, held_out) in zip(words, rows, strict=True):
        if not held_out:
            count.update(tuple(w[k : k + n]) for n in (1, 2, 3) for k in range(len(w) + 1 - n))
    after = Counter()
    for gram, n in count.items():
        if len(gram) > 1 and n > 1:
            after[gram[:-1]] += n - 0.75
    total, kinds = sum(n for g, n in count.items() if len(g) == 1), sum(len(g) == 1 for g in count)

    def chance(gram):
        if len(gram) == 1:
            return (count[gram] - 0.5) / total if count[gram] else 0.5 * kinds / total
        uses = count[gram[:-1]] or 1
        return (count[gram] - 0.75 if count[gram] > 1 else 0) / uses + (1 - after[gram[:-1]] / uses) * chance(gram[1:])

    for i, w in enumerate(words):
        assert got[i].train_tokens == total and got[i].n_known == sum(count[(x,)] > 0 for x in w)
        assert abs(got[i].score - sum(np.log10(chance(tuple(w[max(0, k - 2) : k + 1]))) for k in range(len(w)))) < 1e-6
