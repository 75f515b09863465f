"""Candidate cleaning: channel normalisation, median imputation and de-duplication.

Medians are exact (``median`` aggregates, which merge partial value counts
across tasks). Double entries are removed with an aggregation keyed by the
record content, so even a very large set of copies is reduced inside each
task before the shuffle, never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.columns import canonical_channel
from hirelens.operators.joins import broadcast_if_small
from hirelens.schemas import CANDIDATE_COLUMNS

# Columns that make two candidate records copies of each other.
CONTENT_COLUMNS = ["source_channel", "role_applied", "years_experience", "expected_salary", "date_sourced"]


def normalise_channels(candidates: DataFrame) -> DataFrame:
    """Replace ``source_channel`` by its canonical spelling."""
    return candidates.withColumn("source_channel", canonical_channel("source_channel"))


def impute_median(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Fill NULLs of ``column`` with its exact overall median and add a ``flag`` column.

    The value becomes a double. If every value is NULL it stays NULL.
    """
    med = df.agg(F.median(column).alias("_median"))
    return (df.crossJoin(med)
            .withColumn(flag, F.col(column).isNull())
            .withColumn(column, F.coalesce(F.col(column).cast("double"), F.col("_median")))
            .drop("_median"))


def impute_group_median(df: DataFrame, column: str, by: str, flag: str, fallback: str = "overall") -> DataFrame:
    """Fill NULLs of ``column`` with the exact median of its ``by`` group.

    Rows whose group key is NULL use the overall median. A group without any
    known value keeps NULL unless ``fallback='all'``, which gives those rows
    the overall median as well. ``flag`` marks every row that was NULL.
    """
    per_group = df.where(F.col(by).isNotNull()).groupBy(by).agg(F.median(column).alias("_group_median"))
    overall = df.agg(F.median(column).alias("_overall_median"))
    # Rows stay where they are as long as there are few groups, however large one of them is.
    per_group = broadcast_if_small(per_group, sized_by=df.select(by).distinct())
    out = (df.join(per_group, by, "left").crossJoin(overall)
           .withColumn(flag, F.col(column).isNull()))
    fill = F.when(F.col(by).isNull(), F.col("_overall_median")).otherwise(F.col("_group_median"))
    if fallback == "all":
        fill = F.coalesce(fill, F.col("_overall_median"))
    return (out.withColumn(column, F.coalesce(F.col(column).cast("double"), fill))
            .drop("_group_median", "_overall_median"))


def dedupe_candidates(candidates: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep the lowest ``candidate_id`` of each set of records with equal content.

    Content is the five non-key candidate columns, compared exactly with NULL
    equal to NULL. ``keep`` names further columns carried from the kept row.
    The content is one key, so that rows already dealt by one of its columns
    are merged in their task first and then dealt by all of them.
    """
    keep = keep or []
    records = candidates.groupBy(F.struct(*CONTENT_COLUMNS).alias("_record"))
    if keep:
        kept = F.min_by(F.struct("candidate_id", *keep), F.col("candidate_id"))
        out = records.agg(kept.alias("_kept")).select("_record.*", "_kept.*")
    else:
        out = records.agg(F.min("candidate_id").alias("candidate_id")).select("_record.*", "candidate_id")
    return out.select("candidate_id", *[c for c in CANDIDATE_COLUMNS if c != "candidate_id"], *keep)


def resolve_candidates(candidates: DataFrame) -> DataFrame:
    """Canonical channels and no double entries, without imputation."""
    return dedupe_candidates(normalise_channels(candidates))


def imputed_candidates(candidates: DataFrame) -> DataFrame:
    """Every candidate with its channel normalised and missing experience and salary filled by medians.

    Output: the six candidate columns (experience and salary as doubles) plus
    ``exp_imputed`` and ``salary_imputed``.
    """
    df = normalise_channels(candidates.select(*CANDIDATE_COLUMNS))
    df = impute_median(df, "years_experience", "exp_imputed")
    return impute_group_median(df, "expected_salary", "source_channel", "salary_imputed")


def clean_candidates(candidates: DataFrame) -> DataFrame:
    """``imputed_candidates`` without double entries.

    Medians are taken before de-duplication, so they include copies.
    """
    return dedupe_candidates(imputed_candidates(candidates), keep=["exp_imputed", "salary_imputed"])


def dropped_copies(candidates: DataFrame) -> DataFrame:
    """``(candidate_id, kept_id)`` for every record that ``clean_candidates`` drops.

    Only sets with copies are joined back to their records; adaptive execution
    splits the join of a very large set.
    """
    records = imputed_candidates(candidates).select("candidate_id", F.struct(*CONTENT_COLUMNS).alias("_record"))
    sets = records.groupBy("_record").agg(F.min("candidate_id").alias("kept_id"), F.count("*").alias("_n")).where("_n > 1")
    return (records.join(sets, "_record").where(F.col("candidate_id") != F.col("kept_id"))
            .select("candidate_id", "kept_id"))
