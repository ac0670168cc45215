"""An id that stands on two texts; all texts are invented for the test."""

import corpus_pipeline


def test_only_the_copied_text_of_an_id_goes(spark):
    copied, other = ("alpha beta gamma delta epsilon zeta eta theta", "one two three four five six seven eight")
    docs = spark.createDataFrame([(1, copied), (5, copied), (5, other), (9, other)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, copied), (5, other)]
