"""Joins that attach dimensions to events and candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.cleaning import dropped_copies
from hirelens.operators.events import distinct_events
from hirelens.operators.joins import broadcast_if_small, vacancy_dimension
from hirelens.schemas import EVENT_COLUMNS
from hirelens.sources.tables import HiringTables


def enrich_stage_events(t: HiringTables) -> DataFrame:
    """Every distinct event with its candidate's raw channel and its vacancy's title, opening and industry.

    Left joins keep every event; the vacancy columns are NULL when the
    vacancy or its firm is missing. The vacancy side is broadcast when its
    size allows; otherwise adaptive execution splits the partition of a
    mass-hiring vacancy across tasks.
    """
    ev = distinct_events(t.stage_events).select(*EVENT_COLUMNS)
    cand = t.candidates.select("candidate_id", "source_channel")
    roles = vacancy_dimension(t.vacancies, t.hiring_firms, ["role_id", "role_title", "date_opened", "industry"])
    return (ev.join(cand, "candidate_id", "left").join(roles, "role_id", "left")
            .select(*EVENT_COLUMNS, "source_channel", "role_title", "date_opened", "industry"))


def first_assignment(t: HiringTables) -> DataFrame:
    """Each candidate's vacancy and recruiter from its Sourced event with the lowest ``stage_id``.

    The vacancy's salary band and the firm's industry are attached; they are
    NULL where the vacancy or firm is missing.
    """
    sourced = t.stage_events.where(F.col("stage") == "Sourced")
    first = (sourced.groupBy("candidate_id")
             .agg(F.min_by(F.struct("role_id", "recruiter"), F.col("stage_id")).alias("f"))
             .select("candidate_id", "f.role_id", "f.recruiter"))
    vac = t.vacancies.select("role_id", "client_id", "salary_band_min", "salary_band_max")
    firms = t.hiring_firms.select("client_id", "industry")
    roles = broadcast_if_small(vac.join(broadcast_if_small(firms), "client_id", "left").drop("client_id"),
                               sized_by=t.vacancies)
    return first.join(roles, "role_id", "left").select(
        "candidate_id", "role_id", "recruiter", "salary_band_min", "salary_band_max", "industry")


def reconciled_stage_events(t: HiringTables) -> DataFrame:
    """Every distinct event under the candidate record that cleaning keeps.

    Events of a dropped double entry move to the record kept in its place;
    ``recorded_candidate_id`` is the id they were recorded under. No event is
    dropped or merged, and those of unknown candidates keep their id.
    """
    events = distinct_events(t.stage_events)
    return (events.join(dropped_copies(t.candidates), "candidate_id", "left")
            .select("stage_id", F.coalesce("kept_id", "candidate_id").alias("candidate_id"),
                    F.col("candidate_id").alias("recorded_candidate_id"),
                    "role_id", "recruiter", "stage", "stage_date", "recorded_at"))


def open_roles_per_day(vacancies: DataFrame, first_day, last_day) -> DataFrame:
    """For every day in [first_day, last_day]: vacancies open that day and the latest opened one.

    A vacancy is open from ``date_opened`` through ``date_closed`` (no end
    when NULL). Each vacancy is expanded to the days it is open within the
    window and reduced per day in the same task, so the shuffle carries one
    row per day and task. The output has one row per calendar day, a size
    set by the date span, not by the data volume.
    """
    start = F.greatest(F.col("date_opened"), first_day)
    end = F.least(F.coalesce(F.col("date_closed"), last_day), last_day)
    days = (vacancies.select("role_id", "date_opened", start.alias("s"), end.alias("e"))
            .where(F.col("s") <= F.col("e"))
            .select("role_id", "date_opened", F.explode(F.sequence("s", "e")).alias("day")))
    return days.groupBy("day").agg(
        F.count("*").alias("n_open_roles"),
        F.max(F.struct("date_opened", "role_id")).getField("role_id").alias("latest_opened_role_id"))


def open_roles_per_candidate(t: HiringTables) -> DataFrame:
    """Per candidate record: vacancies open on its sourcing date and the latest opened of them.

    Ties on the opening date go to the highest ``role_id``. Rather than
    pairing every candidate with every open vacancy, vacancies are reduced
    to one row per day (``open_roles_per_day``) and candidates join that
    day table on their sourcing date.
    """
    bounds = t.candidates.agg(F.min("date_sourced").alias("lo"), F.max("date_sourced").alias("hi"))
    vac = t.vacancies.select("role_id", "date_opened", "date_closed").crossJoin(bounds)
    per_day = open_roles_per_day(vac, F.col("lo"), F.col("hi"))
    cand = t.candidates.select("candidate_id", F.col("date_sourced").alias("day"))
    # One row per calendar day of the sourcing span: bounded by the calendar,
    # not by the data, so it is always broadcast.
    out = cand.join(F.broadcast(per_day), "day", "left")
    return out.select("candidate_id",
                      F.coalesce("n_open_roles", F.lit(0)).cast("long").alias("n_open_roles"),
                      "latest_opened_role_id")
