"""Evaluation of placement scores: precision-recall and ROC curves, areas and confusion tables.

Scores are compared with the true outcome: a candidate is positive when it
has a ``Placed`` event. Curves are evaluated at every distinct score of a
model version: scores are first reduced to (version, score) rows with
positive and negative counts, and the counts at or above each threshold
come from bucketed running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.events import placed_candidates
from hirelens.operators.ranking import running_totals
from hirelens.sources.tables import HiringTables
from hirelens.operators.ordering import sort_small


def labelled_scores(t: HiringTables) -> DataFrame:
    """One score per (candidate, model version) with its 0/1 label.

    NULL scores are dropped and exact repeats count once; of several scores
    the latest ``scored_at`` wins, ties to the higher score.
    """
    s = t.placement_scores.where(F.col("score").isNotNull()).distinct()
    latest = (s.groupBy("candidate_id", "model_version")
              .agg(F.max_by("score", F.struct("scored_at", "score")).alias("score")))
    placed = placed_candidates(t.stage_events).withColumn("label", F.lit(1))
    return (latest.join(placed, "candidate_id", "left")
            .select("candidate_id", "model_version", "score", F.coalesce("label", F.lit(0)).alias("label")))


def curve_points(scored: DataFrame) -> DataFrame:
    """Per (model_version, distinct score): positives and negatives at the score and at or above it.

    Output: model_version, threshold, pos, neg, tp, fp, P, N.
    """
    per_score = scored.groupBy("model_version", F.col("score").alias("threshold")).agg(
        F.sum("label").cast("long").alias("pos"), F.sum(1 - F.col("label")).cast("long").alias("neg"))
    cum = running_totals(per_score, ["model_version"], "threshold", ["pos", "neg"])
    totals = scored.groupBy("model_version").agg(
        F.sum("label").cast("long").alias("P"), F.sum(1 - F.col("label")).cast("long").alias("N"))
    return (cum.join(totals, "model_version")
            .select("model_version", "threshold", "pos", "neg",
                    F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"), "P", "N"))


def _pr(points: DataFrame) -> DataFrame:
    precision = F.col("tp").cast("double") / (F.col("tp") + F.col("fp"))
    recall = F.when(F.col("P") == 0, F.lit(0.0)).otherwise(F.col("tp").cast("double") / F.col("P"))
    return points.withColumn("precision", precision).withColumn("recall", recall).withColumn(
        "f1", 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + 1e-9))


def pr_curve(t: HiringTables) -> DataFrame:
    """Precision, recall and F1 at every distinct score, per model version."""
    return (_pr(curve_points(labelled_scores(t)))
            .select("model_version", "threshold", "precision", "recall", "f1"))


def best_f1_from(pr: DataFrame) -> DataFrame:
    """The threshold with the highest F1 per model version, ties to the lowest threshold."""
    best = F.min_by(F.struct("threshold", "f1"), F.struct(-F.col("f1"), F.col("threshold")))
    return pr.groupBy("model_version").agg(best.alias("b")).select("model_version", "b.threshold", "b.f1")


def best_f1_threshold(t: HiringTables) -> DataFrame:
    """The F1-maximising threshold per model version."""
    return best_f1_from(pr_curve(t)).transform(sort_small, "model_version")


def roc_curve(t: HiringTables) -> DataFrame:
    """False and true positive rates at every distinct score, collinear points kept."""
    p = curve_points(labelled_scores(t))
    fpr = F.when(F.col("N") == 0, F.lit(0.0)).otherwise(F.col("fp").cast("double") / F.col("N"))
    tpr = F.when(F.col("P") == 0, F.lit(0.0)).otherwise(F.col("tp").cast("double") / F.col("P"))
    return p.select("model_version", "threshold", fpr.alias("fpr"), tpr.alias("tpr"))


def roc_auc(t: HiringTables) -> DataFrame:
    """Trapezoidal area under the ROC curve per model version; NULL without both classes."""
    return auc_from(curve_points(labelled_scores(t))).select("model_version", "roc_auc").transform(sort_small, "model_version")


def auc_from(p: DataFrame) -> DataFrame:
    """``(model_version, P, N, roc_auc)`` from curve points.

    Each point adds ``neg/N * (tp + tp - pos) / (2P)``; the numerators are
    summed exactly as decimals before the single division.
    """
    term = (F.col("neg").cast("decimal(38,0)") * (2 * F.col("tp") - F.col("pos")).cast("decimal(38,0)"))
    agg = p.groupBy("model_version").agg(F.sum(term).alias("area2PN"), F.first("P").alias("P"),
                                         F.first("N").alias("N"))
    auc = F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None).cast("double")).otherwise(
        F.col("area2PN").cast("double") / (2.0 * F.col("P").cast("double") * F.col("N").cast("double")))
    return agg.select("model_version", "P", "N", auc.alias("roc_auc"))


def average_precision(t: HiringTables) -> DataFrame:
    """Step-wise area under the precision-recall curve per model version; NULL without positives."""
    p = _pr(curve_points(labelled_scores(t)))
    agg = p.groupBy("model_version").agg(
        F.sum(F.col("pos").cast("double") * F.col("precision")).alias("s"), F.first("P").alias("P"))
    ap = F.when(F.col("P") == 0, F.lit(None).cast("double")).otherwise(F.col("s") / F.col("P"))
    return agg.select("model_version", ap.alias("avg_precision")).transform(sort_small, "model_version")


def confusion_matrix(t: HiringTables, threshold: float | None = None) -> DataFrame:
    """Counts per (actual, predicted) at a threshold, all four cells, per model version.

    Without ``threshold`` each version uses its best-F1 threshold.
    """
    return confusion_cells(t, threshold).transform(sort_small, "model_version", "actual", "predicted")


def confusion_cells(t: HiringTables, threshold: float | None = None) -> DataFrame:
    """``confusion_matrix`` unordered, for reports built on top of it."""
    scored = labelled_scores(t)
    if threshold is None:
        thr = best_f1_from(_pr(curve_points(scored)).select("model_version", "threshold", "f1"))
        thr = thr.select("model_version", F.col("threshold").alias("_thr"))
    else:
        thr = scored.select("model_version").distinct().withColumn("_thr", F.lit(float(threshold)))
    pred = scored.join(thr, "model_version").select(
        "model_version", F.col("label").alias("actual"),
        (F.col("score") >= F.col("_thr")).cast("int").alias("predicted"))
    counts = pred.groupBy("model_version", "actual", "predicted").agg(F.count("*").alias("n"))
    cells = t.spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1)], "actual int, predicted int")
    grid = thr.select("model_version").crossJoin(F.broadcast(cells))
    return (grid.join(counts, ["model_version", "actual", "predicted"], "left")
            .select("model_version", "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def classification_report(t: HiringTables, threshold: float | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and macro and weighted means."""
    cm = confusion_cells(t, threshold)
    wide = cm.groupBy("model_version").agg(*[
        F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))).alias(name)
        for a, p, name in [(1, 1, "tp"), (1, 0, "fn"), (0, 1, "fp"), (0, 0, "tn")]])

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)

    def f1(p, r):
        return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    tp, fn, fp, tn = F.col("tp"), F.col("fn"), F.col("fp"), F.col("tn")
    w = wide.select(
        "model_version",
        ratio(tp, tp + fp).alias("p1"), ratio(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
        ratio(tn, tn + fn).alias("p0"), ratio(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"),
        (tp + tn).alias("correct"), (tp + fn + fp + tn).alias("total"))
    w = w.withColumn("f1_1", f1(F.col("p1"), F.col("r1"))).withColumn("f1_0", f1(F.col("p0"), F.col("r0")))

    rows = w.selectExpr(
        "model_version",
        "stack(5, "
        "'0', p0, r0, f1_0, s0, "
        "'1', p1, r1, f1_1, s1, "
        "'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), "
        "  CASE WHEN total = 0 THEN 0.0D ELSE CAST(correct AS DOUBLE) / total END, total, "
        "'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total, "
        "'weighted avg', w_p, w_r, w_f, total) as (label, precision, recall, f1, support)"
        .replace("w_p", "CASE WHEN total = 0 THEN 0.0D ELSE (p0 * s0 + p1 * s1) / total END")
        .replace("w_r", "CASE WHEN total = 0 THEN 0.0D ELSE (r0 * s0 + r1 * s1) / total END")
        .replace("w_f", "CASE WHEN total = 0 THEN 0.0D ELSE (f1_0 * s0 + f1_1 * s1) / total END"))
    return rows.select("model_version", "label", "precision", "recall", "f1",
                       F.col("support").cast("long").alias("support")).transform(sort_small, "model_version", "label")
