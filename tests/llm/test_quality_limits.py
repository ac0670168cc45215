"""Limits of small sources; all texts are invented for the tests."""

import numpy as np

from sharesync.llm import quality

WORDS = "the river runs past old mills where people once ground corn and sold flour to towns further down its course".split()


def test_small_sources_borrow_limits(spark):
    draw = np.random.default_rng(3)
    clean = [(i, " ".join(draw.choice(WORDS, 60)), "en", "large" if i < 200 else f"small{i}") for i in range(210)]
    junk = (900, " ".join("#$%&|" * 8 + str(k) for k in range(30)), "en", "tiny")
    rows = quality.judge_quality(spark.createDataFrame([*clean, junk], "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in rows if not r.kept} == {900}
    assert not next(r for r in rows if r.doc_id == 900).base_failed
