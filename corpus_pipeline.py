"""From raw documents to training tokens: filter, de-duplicate, decontaminate, mix and tokenize.

``STAGES`` names the steps in order. Each takes the documents its predecessor
kept and returns documents; the last writes token files and returns one row per
document in them. ``run`` applies them to the ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm.decontaminate import drop_contaminated
from hirelens.llm.mixing import take_mix
from hirelens.llm.simhash import drop_near_duplicates
from hirelens.llm.tables import read_table, stored
from hirelens.llm.token_files import tokenized
from hirelens.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the toxicity models, learned from ``labels``, don't reject."""
    return drop_toxic(docs, read_table(spark, location, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that contain no item of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, location, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return take_mix(docs)


def token_output(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token files of the documents, and a digest of each document as read back from them."""
    return tokenized(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``location``; each result is a written table."""
    docs = read_table(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name)
    return docs
