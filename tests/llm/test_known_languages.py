"""Documents in unlearned languages; all texts are invented for the test."""

import numpy as np

import corpus_pipeline

ENGLISH = "the river runs past old mills where people once ground corn and sold flour to towns further down its course".split()
FRENCH = "la rivière coule devant les vieux moulins où des gens vendaient jadis leur farine aux villes plus loin".split()
FINNISH = "joki virtaa vanhojen myllyjen ohi missä ihmiset jauhoivat viljaa ja myivät jauhoja kaupunkeihin".split()


def test_unlearned_languages_go(spark):
    draw = np.random.default_rng(5)
    rows = [(i, " ".join(draw.choice(w, 12)), lang) for i, (w, lang) in enumerate([(ENGLISH, "en"), (FRENCH, "fr")] * 80)]
    others = [(900, " ".join(FINNISH), None), (901, "xkqz vbnw wrtq plkj hgfd qwpz zmxn", None), (902, "12 !", None)]
    docs = spark.createDataFrame([*rows, *others], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {i for i, _, _ in rows}
