import numpy as np
import pytest

from geotrends.llm import quality


def test_a_bounded_sample_keeps_the_shares_of_the_labels(spark):
    # Made-up texts for the test: six good ones to each bad one.
    rng = np.random.default_rng(0)
    rows = [(i, " ".join("".join(rng.choice(list("abcdeXY12 %"), 6)) for _ in range(rng.integers(5, 40))), int(i % 7 > 0)) for i in range(700)]
    model = quality.fit(spark.createDataFrame(rows, "doc_id long, text string, quality int"), per_class=50)
    constants = model.constants - np.log(np.abs([np.linalg.det(w) for w in model.whiten]))
    assert constants[1] - constants[0] == pytest.approx(np.log(6))
