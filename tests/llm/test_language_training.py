"""Training texts of small languages; all texts are invented for the tests."""

import tracemalloc

from sharesync.llm import languages


def test_copies_do_not_crowd_out_a_language(spark):
    rows = [(i, f"rivière moulin {'abcdefghij'[i // 10 % 5]} {'klmnopqrst'[i % 10]}" if i < 50 else "une copie", "fr") for i in range(4000)]
    drawn = languages._drawn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 150)
    assert len(drawn) == 51


def test_training_holds_few_presence_vectors():
    words = ["rivière", "moulin", "river", "mill"]
    texts = [f"{words[i % 4]} {chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    tracemalloc.start()
    model = languages.KernelClassifier(texts, ["fr" if i % 4 < 2 else "en" for i in range(600)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * languages.SLOTS
    assert [label for label, _ in model.predict(texts[:4])] == ["fr", "fr", "en", "en"]
