"""Quality scores against a plain vote of the nearest labelled documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirelens.llm import quality


def test_scores_equal_a_plain_vote(spark):
    # Made-up texts: ordinary ones, ones that repeat words, copies, and no text at all.
    rng = random.Random(1)
    words = ["tree", "house", "river", "été", "stone", "walks", "green", "above"]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 80))) if i % 3 else " ".join([rng.choice(words)] * rng.randint(3, 80)) for i in range(120)]
    texts += [texts[0]] * 15 + [None, "", "long text " * 100_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, terms string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(130)], "doc_id long, quality int")
    model = quality.fit(docs, labels, F.col("doc_id") % 5 == 0)
    assert len(model.labels) == 104

    got = {r.doc_id: r.score for r in quality.quality(docs, model).collect()}
    for i, text in enumerate(texts):
        vector = quality.term_weights(pa.array([text or ""], pa.large_string()))[0] @ model.projection
        cosines = model.voters @ (vector / max(np.linalg.norm(vector), 1e-9))
        order = sorted(range(len(cosines)), key=lambda v: -cosines[v])
        voters = [v for v in order if cosines[v] >= cosines[order[9]] - quality.TIE]
        weights = [max(cosines[v], 0) ** 4 + 1e-9 for v in voters]
        assert got[i] == pytest.approx(sum(w * model.labels[v] for w, v in zip(weights, voters)) / sum(weights), abs=1e-3)
    assert got[135] == got[136] == pytest.approx(model.labels.mean())


def test_directions_equal_a_full_decomposition():
    rows = np.random.default_rng(5).standard_normal((700, 60)) * np.linspace(4, 0.1, 60)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    found = quality.main_directions(rows, np.ones(60), 5)
    want = np.linalg.eigh(unit.T @ unit)[1][:, -5:]
    assert np.linalg.svd(found.T @ want)[1] == pytest.approx(1, abs=1e-2)
