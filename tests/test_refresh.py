"""The scheduled refresh: its tables, how reports find the cleaned one, and a stop at every step."""

from __future__ import annotations

import os

import pytest

from hirelens import jobs
from hirelens.plans import dashboard, refresh
from hirelens.sources import sinks
from hirelens.sources.tables import load_tables
from tests.compare import normalised
from tests.conftest import data_dir

DATASETS = ["headline_kpis", "funnel_table", "time_to_fill_monthly", "channel_roi_scenario", "channel_stage_rates", "recruiter_scorecard"]
TABLES = ["candidates.parquet", "candidates_clean.parquet", *[f"dashboard/{d}" for d in DATASETS]]


def contents(spark, folder) -> dict:
    return {name: normalised(spark.read.parquet(f"{folder}/{name}").collect()) for name in TABLES}


def test_a_stopped_refresh_ends_with_the_same_tables(spark, tmp_path, monkeypatch):
    folder = data_dir("odd")
    jobs.weekly_hiring_refresh(spark, folder, str(tmp_path / "whole"))
    want = contents(spark, tmp_path / "whole")
    assert want["candidates.parquet"] == normalised(jobs.candidate_upsert(spark, folder).collect())

    def stopping_after(n):
        def write(df, path, *args, **kwargs):
            nonlocal n
            if not n:
                raise InterruptedError(path)
            n -= 1
            sinks.write_dataset(df, path, *args, **kwargs)
        return write

    for n in (1, 2, 4):
        with monkeypatch.context() as patch:
            write = stopping_after(n)
            patch.setattr(refresh, "write_dataset", write)
            patch.setattr(dashboard, "write_dataset", write)
            with pytest.raises(InterruptedError):
                jobs.weekly_hiring_refresh(spark, folder, str(tmp_path / "stopped"))
    jobs.weekly_hiring_refresh(spark, folder, str(tmp_path / "stopped"))
    assert contents(spark, tmp_path / "stopped") == want


def test_reports_find_the_cleaned_table_beside_the_raw_ones(spark, tmp_path):
    for name in os.listdir(data_dir("odd")):
        os.symlink(f"{data_dir('odd')}/{name}", tmp_path / name)
    folder = str(tmp_path)
    resolved = normalised(jobs.resolve_candidates(spark, folder).collect())
    cleaned = jobs.clean_candidates(spark, folder, folder)
    columns = load_tables(spark, folder).candidates.columns
    found = normalised(jobs.resolve_candidates(spark, folder).collect())
    assert found == normalised(cleaned.select(*columns).collect()) != resolved
    # A table whose write hasn't ended doesn't count.
    os.remove(tmp_path / "candidates_clean.parquet" / "_SUCCESS")
    assert normalised(jobs.resolve_candidates(spark, folder).collect()) == resolved
