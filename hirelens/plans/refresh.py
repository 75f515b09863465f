"""The scheduled refresh: candidate changes merged, candidates cleaned, dashboard rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators.cleaning import clean_candidates
from hirelens.plans.changes import apply_changes
from hirelens.plans.dashboard import refresh_dashboard
from hirelens.schemas import CANDIDATE_COLUMNS
from hirelens.sources.sinks import read_dataset, write_dataset
from hirelens.sources.tables import CLEANED, load_tables


def weekly_hiring_refresh(spark: SparkSession, location: str, output: str, overrides: dict[str, int] | None = None) -> DataFrame:
    """Bring the tables below ``output`` up to date with ``location``; return cost per hire by channel.

    Writes ``candidates.parquet`` (raw records with the change feed merged),
    ``candidates_clean.parquet`` and ``dashboard/<dataset>``. ``output`` then
    works as a folder of newer tables: the dashboard finds the cleaned
    candidates there by itself. Every step starts from stored tables and
    replaces its own output, and the raw tables stay untouched, so a run that
    was stopped is simply started again and ends with the same tables.
    """
    base = output.rstrip("/")
    raw = load_tables(spark, location)
    write_dataset(apply_changes(raw.candidates, raw.candidate_updates), f"{base}/candidates.parquet")
    merged = load_tables(spark, location, newer=base).candidates
    write_dataset(clean_candidates(merged).select(*CANDIDATE_COLUMNS), f"{base}/{CLEANED}.parquet")
    refresh_dashboard(load_tables(spark, location, newer=base), f"{base}/dashboard", overrides)
    return read_dataset(spark, f"{base}/dashboard/channel_roi_scenario")
