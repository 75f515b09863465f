"""Shortlists on a few rows built here, against picks worked out by hand."""

from __future__ import annotations

from datetime import date

from hirelens.plans.applications import vacancy_shortlist
from hirelens.sources.tables import load_tables
from tests.conftest import data_dir

DAY = date(2024, 5, 1)


def shortlist(spark, events, top):
    """Picks per open vacancy: 1 and 2 are open, 3 was closed; all have one title. ``events`` are (candidate, vacancy, stage)."""
    t = load_tables(spark, data_dir("sf0.001"))
    roles = spark.createDataFrame([(1, "Tester", None), (2, "Tester", None), (3, "Tester", DAY)],
                                  "role_id long, role_title string, date_closed date")
    rows = [(i, c, r, s, DAY, DAY) for i, (c, r, s) in enumerate(events)]
    history = spark.createDataFrame(rows, "stage_id long, candidate_id long, role_id long, stage string, stage_date date, recorded_at date")
    people = spark.range(1, 100).withColumnRenamed("id", "candidate_id")
    t = t.with_table("vacancies", roles).with_table("stage_events", history).with_table("candidates", people)
    found = {}
    for r in vacancy_shortlist(t, top).orderBy("role_id", "rank").collect():
        found.setdefault(r["role_id"], []).append((r["rank"], r["candidate_id"]))
    return found


def turned_down(candidate, stage="Interviewed"):
    return [(candidate, 3, stage), (candidate, 3, "Rejected")]


def test_places_taken_by_known_candidates_are_skipped(spark):
    events = [e for c in range(1, 9) for e in turned_down(c)]
    # Vacancy 1 already knows the first, second, fourth and last of its title.
    events += [(c, 1, "Sourced") for c in (1, 2, 4, 8)]
    assert shortlist(spark, events, 3) == {1: [(1, 3), (2, 5), (3, 6)], 2: [(1, 1), (2, 2), (3, 3)]}


def test_offers_first_and_placed_or_unknown_candidates_never(spark):
    events = turned_down(5) + turned_down(7, "Offered") + turned_down(6) + [(6, 3, "Placed")] + turned_down(500)
    assert shortlist(spark, events, 10) == {1: [(1, 7), (2, 5)], 2: [(1, 7), (2, 5)]}


def test_no_events(spark):
    assert shortlist(spark, [], 10) == {}
