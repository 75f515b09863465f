"""What a model score is worth: the placement probability behind it."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.plans.evaluation import labelled_scores
from hirelens.sources.sinks import stored
from hirelens.sources.tables import HiringTables


def calibrated_scores(t: HiringTables) -> DataFrame:
    """Placement probability at every distinct score of a model version.

    The probabilities never fall as the score rises and fit the outcomes best
    in the sense of least squares (isotonic regression), so only the order of
    the scores matters. Candidates are counted per score first; each version,
    of which there are few, is fitted on these counts.
    """
    counts = stored(labelled_scores(t).groupBy("model_version", "score").agg(
        F.count("*").alias("n_scored"), F.sum("label").cast("long").alias("n_placed")), "scores")
    counts = counts.withColumn("share", F.col("n_placed") / F.col("n_scored"))
    fitting = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n_scored", predictionCol="probability")
    fitted = [counts.limit(0).withColumn("probability", F.lit(0.0))]
    for row in counts.select("model_version").distinct().collect():
        version = counts.where(F.col("model_version") == row["model_version"])
        fitted.append(fitting.fit(version).transform(version))
    return reduce(DataFrame.unionByName, fitted).select("model_version", "score", "n_scored", "n_placed", "probability")
