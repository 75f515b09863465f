"""Profiling and cleaning reports over the candidate table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.columns import canonical_channel, pct
from hirelens.operators import cleaning
from hirelens.sources.tables import HiringTables
from hirelens.operators.ordering import sort_small


def missing_profile(df: DataFrame) -> DataFrame:
    """Type, NULL count and NULL share of every column, from one aggregation pass."""
    cols = df.columns
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    cells = ", ".join(f"'{c}', '{types[c]}', _m{i}" for i, c in enumerate(cols))
    rows = agg.selectExpr(f"stack({len(cols)}, {cells}) as (column_name, dtype, missing_count)", "_rows")
    return rows.select("column_name", "dtype", F.col("missing_count").cast("long").alias("missing_count"),
                       pct("missing_count", "_rows").alias("missing_pct"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per exact value of ``column``, NULL included, most frequent first."""
    return (df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
            .transform(sort_small, F.desc("n"), F.asc_nulls_last("value")))


def channel_spellings(candidates: DataFrame) -> DataFrame:
    """Every raw channel spelling with its canonical channel, row count and whether it changes."""
    counts = (candidates.where(F.col("source_channel").isNotNull())
              .groupBy(F.col("source_channel").alias("raw_value")).agg(F.count("*").alias("n")))
    canon = canonical_channel("raw_value")
    return (counts.select("raw_value", canon.alias("canonical"), "n", (canon != F.col("raw_value")).alias("changed"))
            .transform(sort_small, F.desc("n"), "raw_value"))


def impute_experience_median(candidates: DataFrame) -> DataFrame:
    """Years of experience with NULLs replaced by the overall median, flagged."""
    out = cleaning.impute_median(candidates.select("candidate_id", "years_experience"),
                                 "years_experience", "exp_imputed")
    return out.select("candidate_id", "years_experience", "exp_imputed")


def impute_salary_by_channel(candidates: DataFrame) -> DataFrame:
    """Expected salary with NULLs replaced by the median of the canonical channel, flagged."""
    df = candidates.select("candidate_id", canonical_channel("source_channel").alias("channel"), "expected_salary")
    out = cleaning.impute_group_median(df, "expected_salary", "channel", "salary_imputed")
    return out.select("candidate_id", "channel", "expected_salary", "salary_imputed")


def date_range(df: DataFrame, column: str = "date_sourced") -> DataFrame:
    """First and last date with a label such as ``Jan 2024 – Jun 2025``."""
    agg = df.agg(F.min(column).alias("date_min"), F.max(column).alias("date_max"))
    label = F.concat(F.date_format("date_min", "MMM yyyy"), F.lit(" – "), F.date_format("date_max", "MMM yyyy"))
    return agg.select("date_min", "date_max", label.alias("label"))


def cleaning_audit(candidates: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """What cleaning found and did, counted over the raw rows before anything is dropped.

    ``cleaned`` is the cleaning's result when it is already stored; without
    it the cleaning is run to count the records it keeps.
    """
    raw = candidates.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("source_channel").isNotNull()
                   & (canonical_channel("source_channel") != F.col("source_channel"))).alias("channel"),
        F.count_if(F.col("years_experience").isNull()).alias("experience"),
        F.count_if(F.col("expected_salary").isNull()).alias("salary"))
    kept = (cleaning.clean_candidates(candidates) if cleaned is None else cleaned).agg(F.count("*").alias("kept"))
    both = raw.crossJoin(kept).withColumn("dupes", F.col("n") - F.col("kept"))
    rows = both.selectExpr(
        "stack(4, 'inconsistent channel', channel, 'normalised', "
        "'missing years_experience', experience, 'imputed median', "
        "'missing expected_salary', salary, 'imputed channel median', "
        "'duplicate records', dupes, 'dropped') as (issue, rows_affected, action)", "n")
    return rows.select("issue", F.col("rows_affected").cast("long").alias("rows_affected"),
                       pct("rows_affected", "n").alias("pct_of_rows"), "action")


def duplicate_candidate_groups(t: HiringTables) -> DataFrame:
    """Sets of double-entered records: the id kept, the ids dropped, set size and records with events.

    The ids of a set are gathered into one array, as the reconciliation
    needs them together; ``duplicate_candidate_pairs`` gives the same
    information as one row per dropped record.
    """
    with_events = t.stage_events.select("candidate_id").distinct().withColumn("has_events", F.lit(1))
    cand = t.candidates.join(with_events, "candidate_id", "left")
    groups = cand.groupBy(*cleaning.CONTENT_COLUMNS).agg(
        F.min("candidate_id").alias("kept_id"),
        F.count("*").alias("n_records"),
        F.count("has_events").alias("n_with_events"),
        F.array_sort(F.collect_list("candidate_id")).alias("ids"))
    return (groups.where(F.col("n_records") >= 2)
            .select("kept_id", F.slice("ids", 2, F.size("ids")).alias("dropped_ids"),
                    "n_records", "n_with_events"))


def duplicate_candidate_pairs(t: HiringTables) -> DataFrame:
    """One row per dropped double entry with the id of the record kept in its place."""
    kept = t.candidates.groupBy(*cleaning.CONTENT_COLUMNS).agg(F.min("candidate_id").alias("kept_id"))
    return (t.candidates.join(kept, [t.candidates[c].eqNullSafe(kept[c]) for c in cleaning.CONTENT_COLUMNS])
            .where(F.col("candidate_id") != F.col("kept_id"))
            .select("kept_id", F.col("candidate_id").alias("dropped_id")))
