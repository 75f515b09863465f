"""Calibrated scores against the closed form of isotonic regression."""

from __future__ import annotations

import numpy as np
import pytest

from hirelens import jobs
from hirelens.plans.evaluation import labelled_scores
from hirelens.sources.tables import load_tables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_probabilities_equal_the_closed_form(spark, scale):
    folder = data_dir(scale)
    got = jobs.calibrated_scores(spark, folder).toPandas().sort_values("score")
    scored = labelled_scores(load_tables(spark, folder)).toPandas()
    assert set(got["model_version"]) == set(scored["model_version"])
    for version, rows in scored.groupby("model_version"):
        want, found = rows.groupby("score")["label"].agg(["count", "sum"]), got[got["model_version"] == version]
        assert found["score"].tolist() == want.index.tolist()
        assert found["n_scored"].tolist() == want["count"].tolist() and found["n_placed"].tolist() == want["sum"].tolist()
        n, placed = (np.concatenate([[0], np.cumsum(want[c])]) for c in ("count", "sum"))
        for i, probability in enumerate(found["probability"]):
            # The highest over all starts at or before the score of the lowest mean over all ends at or after it.
            means = (placed[i + 1:] - placed[:i + 1, None]) / (n[i + 1:] - n[:i + 1, None])
            assert probability == pytest.approx(means.min(axis=1).max(), abs=1e-9)
