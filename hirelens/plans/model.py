"""Placement model: features, encoding, stratified split, scaling, weighted logistic fit.

The model is a class-weighted, L2-penalised logistic regression fitted with
Spark ML on standardised features. Its objective is
``sum(w * logloss) + 0.5 * |beta|^2`` with balanced weights
``w = n / (2 * n_class)``; since the weights add up to ``n``, this is Spark's
objective with ``regParam = 1 / n`` and no internal standardisation.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.columns import month_text
from hirelens.operators.cleaning import clean_candidates
from hirelens.operators.enrich import first_assignment
from hirelens.operators.events import placed_candidates
from hirelens.operators.ranking import running_totals
from hirelens.sources.sinks import stored, work_path
from hirelens.sources.tables import HiringTables
from hirelens.operators.ordering import sort_small

CATEGORICAL = ["source_channel", "recruiter"]
NUMERIC = ["years_experience", "salary_gap"]


def placement_features(t: HiringTables, also: tuple[str, ...] = ()) -> DataFrame:
    """One modelling row per cleaned candidate with complete features, and ``also`` some of its other columns.

    Columns: candidate_id, source_channel, years_experience, salary_gap (expected
    salary minus the midpoint of the first vacancy's band), recruiter (of the
    first assignment) and placed (1 when the candidate was ever placed).
    """
    clean = clean_candidates(t.candidates)
    placed = placed_candidates(t.stage_events).withColumn("placed", F.lit(1))
    first = first_assignment(t).select("candidate_id", "recruiter", "salary_band_min", "salary_band_max")
    gap = F.col("expected_salary") - (F.col("salary_band_min") + F.col("salary_band_max")) / 2.0
    out = (clean.join(placed, "candidate_id", "left").join(first, "candidate_id", "left")
           .select("candidate_id", "source_channel", F.col("years_experience").cast("double").alias("years_experience"),
                   gap.cast("double").alias("salary_gap"), "recruiter",
                   F.coalesce("placed", F.lit(0)).cast("int").alias("placed"), *also))
    return out.dropna(subset=["source_channel", "years_experience", "salary_gap", "recruiter"])


def category_levels(features: DataFrame) -> dict[str, list[str]]:
    """Sorted levels of each categorical feature, from all rows.

    The distinct levels form a small vocabulary (channels, recruiters), so
    they are brought to the driver to name the dummy columns.
    """
    return {c: sorted(r[0] for r in features.select(c).distinct().collect()) for c in CATEGORICAL}


def feature_names(levels: dict[str, list[str]]) -> list[str]:
    """Feature order: the numeric features, then a dummy per level except each first level."""
    return NUMERIC + [f"{c}_{lvl}" for c in CATEGORICAL for lvl in levels[c][1:]]


def encode_features(features: DataFrame, levels: dict[str, list[str]] | None = None) -> DataFrame:
    """Numeric matrix: the numeric features plus 0/1 dummies, dropping each first level.

    Feature ``i`` of ``feature_names(levels)`` is stored in column ``f<i>``:
    levels may differ only in case, which Spark column names do not
    distinguish.
    """
    levels = category_levels(features) if levels is None else levels
    exprs = [F.col(c).cast("double") for c in NUMERIC]
    exprs += [(F.col(c) == F.lit(lvl)).cast("double") for c in CATEGORICAL for lvl in levels[c][1:]]
    return features.select("candidate_id", "placed", *[e.alias(f"f{i}") for i, e in enumerate(exprs)])


def encoded_columns(features: DataFrame, levels: dict[str, list[str]] | None = None) -> DataFrame:
    """``encode_features`` with each column named after its feature.

    Of features that differ only in case, which column names can't, the second
    and later ones are numbered: ``source_channel_career fair``,
    ``source_channel_CAREER FAIR_2``.
    """
    levels = category_levels(features) if levels is None else levels
    return encode_features(features, levels).toDF("candidate_id", "placed", *column_names(feature_names(levels)))


def column_names(names: list[str]) -> list[str]:
    """``names``, numbered where needed so that no two are equal up to case."""
    taken, out = set(), []
    for name in names:
        unique, n = name, 1
        while unique.lower() in taken:
            n += 1
            unique = f"{name}_{n}"
        taken.add(unique.lower())
        out.append(unique)
    return out


def fit_encoder(features: DataFrame, scaled_by: DataFrame | None = None) -> tuple[PipelineModel, list[str]]:
    """Transformer from modelling rows to sparse, scaled ``features`` vectors, and the name of each feature.

    Levels come from ``features``, deviations from ``scaled_by`` (default: the
    same rows). A row holds the two numbers and at most one dummy per category,
    however many levels there are; a level not seen here sets no dummy. Values
    are divided by their population deviation and not centred, which would fill
    the vectors and only moves the model's intercept.
    """
    indexes, dummies = [f"{c}_index" for c in CATEGORICAL], [f"{c}_dummies" for c in CATEGORICAL]
    # In descending order the first level comes last; the position after it is that of unseen levels.
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=indexes, stringOrderType="alphabetDesc", handleInvalid="keep").fit(features)
    encoder = OneHotEncoder(inputCols=indexes, outputCols=dummies).fit(indexer.transform(features))
    names, kept, at = list(NUMERIC), list(range(len(NUMERIC))), len(NUMERIC)
    for c, levels in zip(CATEGORICAL, indexer.labelsArray):
        names += [f"{c}_{level}" for level in levels[:-1]]
        kept += range(at, at + len(levels) - 1)
        at += len(levels)
    encode = PipelineModel([indexer, encoder, VectorAssembler(inputCols=NUMERIC + dummies, outputCol="all_levels"),
                            VectorSlicer(inputCol="all_levels", outputCol="encoded", indices=kept)])
    rows = encode.transform(features if scaled_by is None else scaled_by)
    spread = rows.select(Summarizer.metrics("variance", "count").summary(F.col("encoded")).alias("s")).first()["s"]
    n = spread["count"]
    scale = [1 / math.sqrt(v * (n - 1) / n) if v > 0 else 0.0 for v in spread["variance"]]
    return PipelineModel([encode, ElementwiseProduct(inputCol="encoded", outputCol="features", scalingVec=Vectors.dense(scale))]), names


def class_weighted(df: DataFrame) -> DataFrame:
    """Add ``w = n / (2 * n_class)`` for the row's class."""
    counts = df.groupBy("placed").agg(F.count("*").alias("_n_class"))
    total = df.agg(F.count("*").alias("_n"))
    return (df.join(F.broadcast(counts), "placed").crossJoin(total)
            .withColumn("w", F.col("_n") / (2.0 * F.col("_n_class"))).drop("_n_class", "_n"))


def fit_placement_model(train: DataFrame, max_iter: int = 1000, tol: float = 1e-10) -> LogisticRegressionModel:
    """Fit the weighted, penalised logistic regression on standardised rows.

    The model is returned as read back from the shared folder: a freshly fitted
    one holds a training summary and with it the session, which can't be sent to
    tasks once the session has observed metrics of any query.
    """
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")
    data = class_weighted(train).withColumn("label", F.col("placed").cast("double"))
    path = work_path(train.sparkSession, "placement-model")
    lr.fit(data).write().save(path)
    return LogisticRegressionModel.load(path)


def placement_odds_ratios(features: DataFrame) -> DataFrame:
    """Coefficient and odds ratio per standard deviation of each feature, model fitted on all rows.

    Like all functions here that fit a model, it reads ``features`` several
    times; give it a stored table.
    """
    encoder, names = fit_encoder(features)
    model = fit_placement_model(encoder.transform(features))
    coefs = [float(x) for x in model.coefficients.toArray()]
    out = features.sparkSession.createDataFrame(list(zip(names, coefs)), "feature string, coefficient double")
    return out.withColumn("odds_ratio", F.exp("coefficient")).transform(sort_small, F.desc("odds_ratio"), "feature")


def score_rows(model: LogisticRegressionModel, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability of placement and the prediction ``probability >= threshold``."""
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(rows).select("candidate_id", p.alias("probability"),
                                        (p >= F.lit(threshold)).cast("int").alias("prediction"))


def score_candidates(features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every modelling row with the model fitted on all rows."""
    rows = fit_encoder(features)[0].transform(features)
    return score_rows(fit_placement_model(rows), rows, threshold)


def placement_model_backtest(features: DataFrame, cutoff: str) -> DataFrame:
    """How well a model of the rows sourced before ``cutoff`` ranks those sourced later, by month.

    ``features`` also has ``date_sourced``. Levels, scaling and class weights
    come from the earlier rows alone; a channel or recruiter they lack has no
    dummy set. ``roc_auc`` is the share of pairs of a placed and an unplaced row
    of the month in which the placed one scores higher, ties counting half;
    NULL if the month or the earlier rows lack a class.
    """
    from hirelens.plans.evaluation import auc_from, curve_points

    earlier, later = features.where(F.col("date_sourced") < cutoff), features.where(F.col("date_sourced") >= cutoff)
    scores = later.select("candidate_id", F.lit(0.0).alias("probability"))
    trained = earlier.select("placed").distinct().count() == 2
    if trained:
        encoder, _ = fit_encoder(earlier)
        scores = score_rows(fit_placement_model(encoder.transform(earlier)), encoder.transform(later))
    months = later.select("candidate_id", month_text("date_sourced").alias("model_version"), F.col("placed").alias("label"))
    points = auc_from(curve_points(months.join(scores.withColumnRenamed("probability", "score"), "candidate_id")))
    return points.select(F.col("model_version").alias("month"), (F.col("P") + F.col("N")).alias("n_rows"), F.col("P").alias("n_placed"),
                         F.when(F.lit(trained), F.col("roc_auc")).alias("roc_auc")).transform(sort_small, "month")


def stratified_split(features: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Deterministic stratified train/test split.

    The test set has ``ceil(test_size * n)`` rows; each class contributes the
    floor of its share plus, by largest remainder, possibly one more. Within
    a class, rows are taken in the order of a seeded hash of the candidate
    id, ranked with bucketed running totals rather than one class-wide window.
    """
    counts = {r["placed"]: r["n"] for r in features.groupBy("placed").agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    target = math.ceil(round(test_size * n, 9))
    shares = {k: test_size * v for k, v in counts.items()}
    quota = {k: math.floor(round(s, 9)) for k, s in shares.items()}
    extra = target - sum(quota.values())
    for k in sorted(shares, key=lambda k: (-(shares[k] - quota[k]), k))[:max(extra, 0)]:
        quota[k] += 1
    keyed = features.select("candidate_id", "placed",
                            F.xxhash64(F.lit(seed), F.col("candidate_id")).alias("_h"), F.lit(1).alias("_one"))
    ranked = running_totals(keyed, ["placed"], "_h", ["_one"], descending=False, tiebreak=["candidate_id"])
    quotas = features.sparkSession.createDataFrame(list(quota.items()), "placed int, _quota long")
    return (ranked.join(F.broadcast(quotas), "placed")
            .select("candidate_id", "placed",
                    F.when(F.col("cum__one") <= F.col("_quota"), "test").otherwise("train").alias("split")))


def placement_model_training(features: DataFrame, output: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Train and evaluate the placement model end to end and save it with its threshold.

    Steps: encoding (levels from all rows), stratified split,
    scaling with training statistics, weighted fit on the training rows,
    F1-maximising threshold and evaluation on the test rows. Written below
    ``output``: ``encoder``, which turns modelling rows into the vectors that
    ``model`` takes, and the threshold and feature names in ``model_settings``.
    Returns one row per metric.
    """
    from hirelens.plans.evaluation import _pr, best_f1_from, curve_points

    split = stratified_split(features, test_size, seed).select("candidate_id", "split")
    dealt = stored(features.join(split, "candidate_id"), "placement-split")
    train, test = dealt.where("split = 'train'"), dealt.where("split = 'test'")
    encoder, names = fit_encoder(features, scaled_by=train)
    model = fit_placement_model(encoder.transform(train))
    scored = score_rows(model, encoder.transform(test)).join(test.select("candidate_id", "placed"), "candidate_id")
    evaluated = scored.select(F.lit("placement").alias("model_version"), F.col("probability").alias("score"),
                              F.col("placed").alias("label"))
    points = _pr(curve_points(evaluated))
    best = best_f1_from(points.select("model_version", "threshold", "f1")).collect()[0]
    threshold = float(best["threshold"])
    auc = points.agg(
        (F.sum(F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos")))
         / (2.0 * F.first("P") * F.first("N"))).alias("roc_auc"),
        (F.sum(F.col("pos") * F.col("precision")) / F.first("P")).alias("avg_precision")).collect()[0]
    pred = scored.withColumn("prediction", (F.col("probability") >= threshold).cast("int"))
    acc = pred.agg(F.avg((F.col("prediction") == F.col("placed")).cast("double")).alias("a")).collect()[0]["a"]
    base = output.rstrip("/")
    model.write().overwrite().save(f"{base}/model")
    encoder.write().overwrite().save(f"{base}/encoder")
    settings = features.sparkSession.createDataFrame([(threshold, names)], "threshold double, features array<string>")
    settings.write.mode("overwrite").json(f"{base}/model_settings")
    rows = [("n_train", float(train.count())), ("n_test", float(test.count())),
            ("threshold", threshold), ("f1", float(best["f1"])),
            ("roc_auc", float(auc["roc_auc"])), ("avg_precision", float(auc["avg_precision"])),
            ("accuracy", float(acc))]
    return features.sparkSession.createDataFrame(rows, "metric string, value double")
