"""Placement model: encoding round trip, split laws, and the fit against a direct solver.

The direct solver minimises the same objective with Newton's method in
numpy on the collected modelling rows; it is the brute-force version of
what Spark ML fits in a distributed way.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hirelens import jobs
from hirelens.plans import model as placement
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def design(features):
    """Standardised feature matrix, feature names and labels, built in numpy from the modelling rows."""
    pdf = features.toPandas().sort_values("candidate_id")
    cols, names = [], []
    for c in ["years_experience", "salary_gap"]:
        cols.append(pdf[c].to_numpy(dtype=float))
        names.append(c)
    for c in ["source_channel", "recruiter"]:
        levels = sorted(pdf[c].unique())
        for lvl in levels[1:]:
            cols.append((pdf[c] == lvl).to_numpy(dtype=float))
            names.append(f"{c}_{lvl}")
    x = np.column_stack(cols)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - x.mean(axis=0)) / sd
    return z, names, pdf["placed"].to_numpy(dtype=float), pdf["candidate_id"].to_numpy()


def newton_fit(z, y, iters: int = 100):
    """Minimise sum(w * logloss) + 0.5 * |beta|^2 with balanced weights and a free intercept."""
    n = len(y)
    n1 = y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    a = np.column_stack([np.ones(n), z])
    penalty = np.eye(a.shape[1])
    penalty[0, 0] = 0.0
    beta = np.zeros(a.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = a.T @ (w * (p - y)) + penalty @ beta
        hess = (a * (w * p * (1 - p))[:, None]).T @ a + penalty
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


@pytest.mark.parametrize("scale", SCALES)
def test_odds_ratios_match_direct_solver(spark, scale):
    folder = data_dir(scale)
    z, names, y, _ = design(jobs.placement_features(spark, folder))
    beta = newton_fit(z, y)
    got = {r["feature"]: r for r in jobs.placement_odds_ratios(spark, folder).collect()}
    assert set(got) == set(names)
    for name, b in zip(names, beta[1:]):
        assert got[name]["coefficient"] == pytest.approx(b, abs=1e-4, rel=1e-4), name
        assert got[name]["odds_ratio"] == pytest.approx(math.exp(got[name]["coefficient"]))


@pytest.mark.parametrize("scale", SCALES)
def test_scores_match_direct_solver(spark, scale):
    folder = data_dir(scale)
    z, _, y, ids = design(jobs.placement_features(spark, folder))
    beta = newton_fit(z, y)
    want = 1 / (1 + np.exp(-(beta[0] + z @ beta[1:])))
    got = jobs.score_candidates(spark, folder).toPandas().sort_values("candidate_id")
    assert got["candidate_id"].to_numpy().tolist() == ids.tolist()
    assert np.allclose(got["probability"].to_numpy(), want, atol=1e-5)
    clear = np.abs(want - 0.5) > 1e-5
    assert (got["prediction"].to_numpy()[clear] == (want[clear] >= 0.5)).all()


@pytest.mark.parametrize("scale", SCALES)
def test_encoding_round_trips_to_levels(spark, scale):
    folder = data_dir(scale)
    features = jobs.placement_features(spark, folder).toPandas().set_index("candidate_id").sort_index()
    enc = jobs.encode_features(spark, folder).toPandas().set_index("candidate_id").sort_index()
    assert enc.index.tolist() == features.index.tolist()
    assert np.allclose(enc["years_experience"], features["years_experience"])
    assert np.allclose(enc["salary_gap"], features["salary_gap"])
    assert len({name.lower() for name in enc.columns}) == len(enc.columns)
    at = 3  # after placed and the two numeric features
    for c in ["source_channel", "recruiter"]:
        levels = sorted(features[c].unique())
        block = enc.iloc[:, at:at + len(levels) - 1].to_numpy()
        at += len(levels) - 1
        assert set(np.unique(block)) <= {0.0, 1.0}
        assert (block.sum(axis=1) <= 1).all()
        decoded = [levels[0] if row.sum() == 0 else levels[1 + int(row.argmax())] for row in block]
        assert decoded == features[c].tolist()


@pytest.mark.parametrize("scale", SCALES)
def test_stratified_split_laws(spark, scale):
    folder = data_dir(scale)
    split = jobs.stratified_split(spark, folder).toPandas()
    again = jobs.stratified_split(spark, folder).toPandas()
    features = jobs.placement_features(spark, folder).toPandas()
    assert sorted(split["candidate_id"]) == sorted(features["candidate_id"])
    assert split["candidate_id"].is_unique
    assert (split.sort_values("candidate_id")["split"].tolist()
            == again.sort_values("candidate_id")["split"].tolist())
    n = len(split)
    test = split[split["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for cls, group in split.groupby("placed"):
        assert abs((group["split"] == "test").sum() - 0.2 * len(group)) <= 1, cls


def test_training_saves_a_model_that_reloads(spark, tmp_path):
    folder = data_dir("sf0.01")
    out = str(tmp_path / "model_run")
    metrics = {r["metric"]: r["value"] for r in jobs.placement_model_training(spark, folder, out).collect()}
    n = jobs.placement_features(spark, folder).count()
    assert metrics["n_train"] + metrics["n_test"] == n
    assert metrics["n_test"] == math.ceil(0.2 * n)
    for m in ["f1", "roc_auc", "avg_precision", "accuracy", "threshold"]:
        assert 0.0 <= metrics[m] <= 1.0, m
    model = LogisticRegressionModel.load(f"{out}/model")
    settings = spark.read.json(f"{out}/model_settings").collect()[0]
    assert settings["threshold"] == pytest.approx(metrics["threshold"])
    assert len(settings["features"]) == model.numFeatures
    rows = jobs.placement_features(spark, folder)
    unseen = rows.limit(5).withColumn("recruiter", F.lit("nobody known"))
    scored = model.transform(PipelineModel.load(f"{out}/encoder").transform(rows.unionByName(unseen)))
    assert scored.where("probability IS NOT NULL").count() == n + 5


@pytest.mark.parametrize("scale, cutoff", [("sf0.01", "2025-01-01"), ("odd", "2024-12-01"), ("odd", "2024-01-01")])
def test_backtest_matches_all_pairs(spark, scale, cutoff):
    folder, numeric, text = data_dir(scale), ["years_experience", "salary_gap"], ["source_channel", "recruiter"]
    rows = jobs.placement_features(spark, folder).toPandas().merge(
        spark.read.parquet(f"{folder}/candidates.parquet").select("candidate_id", "date_sourced").toPandas(), on="candidate_id")
    rows["month"] = rows["date_sourced"].astype(str).str[:7]
    early = rows["date_sourced"].astype(str) < cutoff
    got = {r["month"]: r for r in jobs.placement_model_backtest(spark, folder, cutoff).collect()}
    assert set(got) == set(rows["month"][~early])
    if early.any():
        x = np.column_stack([rows[numeric]] + [rows[c] == lvl for c in text for lvl in sorted(rows[c][early].unique())[1:]]).astype(float)
        sd = x[early].std(axis=0)
        z = (x - x[early].mean(axis=0)) / np.where(sd == 0, 1, sd)
        beta = newton_fit(z[early], rows["placed"][early].to_numpy(float))
        rows["score"] = np.round(z @ beta[1:], 7)
    for month, part in rows[~early].groupby("month"):
        assert (got[month]["n_rows"], got[month]["n_placed"]) == (len(part), part["placed"].sum())
        if not early.any() or part["placed"].nunique() < 2:
            assert got[month]["roc_auc"] is None
            continue
        gap = part["score"][part["placed"] == 1].to_numpy()[:, None] - part["score"][part["placed"] == 0].to_numpy()
        assert got[month]["roc_auc"] == pytest.approx(((gap > 0) + (gap == 0) / 2).mean(), abs=2e-3)


def few_rows(spark):
    """Modelling rows of a session that has observed metrics of an earlier query."""
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    return spark.range(40).selectExpr(
        "id AS candidate_id", "if(id % 2 = 0, 'Referral', 'Agency') AS source_channel", "double(id % 7) AS years_experience",
        "double(id % 5) AS salary_gap", "if(id % 3 = 0, 'A', 'B') AS recruiter", "int(id % 4 = 0) AS placed")


def test_scores_in_a_session_with_observed_metrics(spark):
    assert placement.score_candidates(few_rows(spark)).where("probability BETWEEN 0 AND 1").count() == 40


def test_training_in_a_session_with_observed_metrics(spark, tmp_path):
    metrics = {r["metric"]: r["value"] for r in placement.placement_model_training(few_rows(spark), str(tmp_path / "run")).collect()}
    assert (metrics["n_train"], metrics["n_test"]) == (32, 8)
