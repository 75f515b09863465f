"""Recruiter performance: conversion, time to fill and placements per recruiter.

Recruiters are few and skewed (one recruiter may handle a large share of the
events), so nothing here partitions raw events by recruiter alone: counts are
reduced per (recruiter, candidate) or per (recruiter, vacancy, date) first
and summed afterwards, which partial aggregation does inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.columns import month_text, pct, ratio_round, strip_white, upper_channel
from hirelens.operators.events import candidate_stage_flags, distinct_events, sum_flags
from hirelens.operators.joins import broadcast_if_small, vacancy_dimension
from hirelens.plans.time_to_fill import floored
from hirelens.sources.tables import HiringTables
from hirelens.operators.ordering import sort_small


def placement_days(t: HiringTables, keys: list[str], floor_days: int | None = None) -> DataFrame:
    """Sum and count of days from vacancy opening to each distinct Placed event, per ``keys``.

    Placed events are counted once per ``stage_id`` and only where the
    vacancy exists. They are first reduced to counts per (keys, vacancy,
    date), so the vacancy join sees one row per distinct date, not per event.
    """
    placed = (t.stage_events.where(F.col("stage") == "Placed")
              .select(*keys, "stage_id", "role_id", "stage_date").distinct()
              .groupBy(*keys, "role_id", "stage_date").agg(F.count("*").alias("events")))
    vac = t.vacancies.select("role_id", "date_opened")
    days = floored(F.datediff("stage_date", "date_opened").cast("long"), floor_days)
    return (placed.join(vac, "role_id")
            .groupBy(*keys).agg(F.sum(days * F.col("events")).alias("day_sum"),
                                F.sum("events").alias("day_count")))


def recruiter_scorecard(t: HiringTables, floor_days: int | None = None) -> DataFrame:
    """Per recruiter: distinct candidates sourced and placed, rate and mean days to each placement."""
    reach = sum_flags(candidate_stage_flags(t.stage_events, ["recruiter"]), ["recruiter"])
    days = placement_days(t, ["recruiter"], floor_days)
    return (reach.join(days, "recruiter", "left")
            .select("recruiter",
                    F.col("n_sourced").alias("total_sourced"),
                    F.col("n_placed").alias("total_placed"),
                    pct("n_placed", "n_sourced").alias("placement_rate_pct"),
                    ratio_round("day_sum", "day_count").alias("avg_days_to_fill"))
            .transform(sort_small, F.desc("total_placed"), "recruiter"))


def recruiter_leaderboard(t: HiringTables, floor_days: int | None = 1) -> DataFrame:
    """Recruiters by placement rate, every recruiter tied for the best rate flagged."""
    card = recruiter_scorecard(t, floor_days).where(F.col("placement_rate_pct").isNotNull())
    best = card.agg(F.max("placement_rate_pct").alias("best"))
    return (card.crossJoin(best)
            .select("recruiter", "placement_rate_pct", "total_placed",
                    (F.col("placement_rate_pct") == F.col("best")).alias("is_best"))
            .transform(sort_small, F.desc("placement_rate_pct"), "recruiter"))


def recruiter_by_channel(t: HiringTables) -> DataFrame:
    """Sourced, placed and placement rate per (recruiter, upper-cased channel)."""
    flags = candidate_stage_flags(t.stage_events, ["recruiter"])
    cand = t.candidates.select("candidate_id", upper_channel("source_channel").alias("channel"))
    per = sum_flags(flags.join(cand, "candidate_id"), ["recruiter", "channel"], ["Sourced", "Placed"])
    return (per.select("recruiter", "channel", F.col("n_sourced").alias("sourced"),
                       F.col("n_placed").alias("placed"),
                       pct("n_placed", "n_sourced").alias("placement_rate_pct"))
            .transform(sort_small, "recruiter", F.desc_nulls_last("placement_rate_pct"), "channel"))


def recruiter_monthly(t: HiringTables) -> DataFrame:
    """Distinct candidates placed per recruiter and month of the Placed event."""
    placed = t.stage_events.where(F.col("stage") == "Placed")
    return (placed.groupBy("recruiter", month_text("stage_date").alias("month"))
            .agg(F.countDistinct("candidate_id").alias("placements"))
            .transform(sort_small, "recruiter", "month"))


def recruiter_by_industry(t: HiringTables) -> DataFrame:
    """Distinct candidates placed per recruiter and industry of the vacancy's firm."""
    placed = (t.stage_events.where(F.col("stage") == "Placed")
              .select("recruiter", "role_id", "candidate_id").distinct())
    roles = vacancy_dimension(t.vacancies, t.hiring_firms, ["role_id", "industry"])
    return (placed.join(roles, "role_id")
            .groupBy("recruiter", "industry").agg(F.countDistinct("candidate_id").alias("placements"))
            .transform(sort_small, "recruiter", F.desc("placements"), "industry"))


def recruiter_workload_monthly(t: HiringTables) -> DataFrame:
    """Events, active candidates, vacancies and placed candidates per recruiter and month.

    The three distinct counts are computed as three separate two-level
    aggregations joined on (recruiter, month), instead of one aggregation
    that would copy every event once per distinct count.
    """
    ev = t.stage_events.withColumn("month", month_text("stage_date"))
    events = (ev.select("recruiter", "month", "stage_id").distinct()
              .groupBy("recruiter", "month").agg(F.count("*").alias("n_events")))
    cands = (ev.groupBy("recruiter", "month", "candidate_id")
             .agg(F.max((F.col("stage") == "Placed").cast("int")).alias("placed"))
             .groupBy("recruiter", "month")
             .agg(F.count("*").alias("n_candidates"), F.sum("placed").cast("long").alias("n_placed")))
    roles = (ev.select("recruiter", "month", "role_id").distinct()
             .groupBy("recruiter", "month").agg(F.count("*").alias("n_roles")))
    return (events.join(cands, ["recruiter", "month"]).join(roles, ["recruiter", "month"])
            .select("recruiter", "month", "n_events", "n_candidates", "n_roles", "n_placed")
            .transform(sort_small, "recruiter", "month"))


def recruiter_mix_adjusted(t: HiringTables) -> DataFrame:
    """Each recruiter's placements against those expected from the channels of their candidates.

    A case is a candidate sourced by the recruiter; it is placed if the same
    recruiter placed that candidate. Every case is expected to be placed as
    often as cases of its channel are over all recruiters, so a ratio above 1
    means more placements than the mix of channels explains. Channels are
    compared without case and surrounding white space; NULL is one of its own.
    """
    flags = candidate_stage_flags(distinct_events(t.stage_events), ["recruiter"], ["Sourced", "Placed"]).where("has_sourced = 1")
    channels = t.candidates.select("candidate_id", F.lower(strip_white("source_channel")).alias("channel"))
    # One row per recruiter and channel is left.
    mix = sum_flags(flags.join(channels, "candidate_id"), ["recruiter", "channel"], ["Sourced", "Placed"])
    channel = Window.partitionBy("channel")
    rate = F.sum("n_placed").over(channel) / F.sum("n_sourced").over(channel)
    per = (mix.withColumn("expected", F.col("n_sourced") * rate).groupBy("recruiter")
           .agg(F.sum("n_sourced").alias("n_sourced"), F.sum("n_placed").alias("n_placed"), F.sum("expected").alias("expected_placed")))
    return (per.withColumn("placed_ratio", F.try_divide("n_placed", "expected_placed"))
            .transform(sort_small, F.desc_nulls_last("placed_ratio"), "recruiter"))
