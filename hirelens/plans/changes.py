"""Applying the candidate change feed to the candidate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.schemas import CANDIDATE_COLUMNS


def latest_changes(updates: DataFrame) -> DataFrame:
    """The winning change per candidate: greatest ``changed_at``, ties to the greatest ``change_id``.

    A max-by aggregate, merged inside each task before the shuffle, so a
    candidate with very many changes never gathers them in one place.
    """
    win = F.max_by(F.struct(*updates.columns), F.struct("changed_at", "change_id"))
    return updates.groupBy("candidate_id").agg(win.alias("w")).select("w.*")


def apply_changes(candidates: DataFrame, updates: DataFrame) -> DataFrame:
    """Candidate table after applying each candidate's winning change.

    An ``upsert`` replaces or inserts the record with the change's image as
    given; a ``delete`` removes it; candidates without changes are kept as
    they are. Applying the same feed again gives the same table.
    """
    win = latest_changes(updates)
    kept = candidates.select(*CANDIDATE_COLUMNS).join(win.select("candidate_id"), "candidate_id", "left_anti")
    upserts = win.where(F.col("op") == "upsert").select(*CANDIDATE_COLUMNS)
    return kept.unionByName(upserts)


def candidate_history(candidates: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each candidate record with its period of validity.

    The record in ``candidates`` is the first version, its start unknown
    (NULL). Each upsert starts a version that lasts until the candidate's next
    change, a delete included; NULL means that it still holds. Changes apply
    in ``changed_at`` order whatever order they arrived in; of those at one
    time only the greatest ``change_id`` counts.
    """
    image = [c for c in CANDIDATE_COLUMNS if c != "candidate_id"]
    last = F.max_by(F.struct("op", *image), F.col("change_id"))
    changes = updates.groupBy("candidate_id", F.col("changed_at").alias("valid_from")).agg(last.alias("c")).select(
        "candidate_id", "valid_from", "c.*")
    first = candidates.select("candidate_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit("upsert").alias("op"), *image)
    in_time = Window.partitionBy("candidate_id").orderBy(F.col("valid_from").asc_nulls_first())
    versions = first.unionByName(changes).select(
        "*", F.lead("valid_from").over(in_time).alias("valid_to"),
        F.count_if(F.col("op") == "upsert").over(in_time).alias("version"))
    return versions.where(F.col("op") == "upsert").select("candidate_id", "version", "valid_from", "valid_to", *image)
