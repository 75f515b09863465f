"""Reports that group events per candidate use more tasks as the events grow."""

from __future__ import annotations

import pytest

from hirelens import jobs
from hirelens.operators import events
from hirelens.plans.sql import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_candidate_journey_uses_tasks_by_number_of_events(spark, monkeypatch, scale):
    folder = data_dir(scale)
    n = spark.read.parquet(f"{folder}/stage_events.parquet").count()
    monkeypatch.setattr(events, "EVENTS_PER_TASK", n // 20)
    journey = jobs.candidate_journey(spark, folder)
    assert journey.rdd.getNumPartitions() >= 20
    assert_same_rows(journey, folder, oracle_queries()["candidate_journey"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recruiter_mart_uses_tasks_by_number_of_events(spark, monkeypatch, capsys, scale):
    folder = data_dir(scale)
    monkeypatch.setattr(events, "EVENTS_PER_TASK", spark.read.parquet(f"{folder}/stage_events.parquet").count() // 20)
    mart = jobs.mart_recruiters(spark, folder)
    mart.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(mart, folder, oracle_queries()["mart_recruiters"])
