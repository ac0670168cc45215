"""Score limits of languages; the texts are numbers made up for the test, which its model takes as their scores."""

import zlib

import numpy as np
import pytest

from sharesync.llm.languages import least_scores


def test_limits_come_from_all_held_out_texts(spark):
    class Reader:
        labels = ["en", "fr"]

        def predict(self, texts):
            return [("en", float(t)) for t in texts]

    scores = {i: round(0.5 + (i * 7919 % 4000) / 10_000, 4) for i in range(4000)}
    held = [s for i, s in scores.items() if zlib.crc32(str(i).encode()) % 4 == 2]
    rows = [(i, str(s), "en") for i, s in scores.items()]
    limits = least_scores(spark.createDataFrame(rows, "doc_id long, text string, lang string"), Reader())
    expected = (0.5 + np.quantile(held, 0.05)) / 2
    assert limits == {"en": pytest.approx(expected, abs=1e-9), "fr": pytest.approx(expected, abs=1e-9)}
